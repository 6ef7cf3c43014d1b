"""Source table schemas. All columns except ``loaded_at`` are nullable, and none is guaranteed to be unique."""

from __future__ import annotations

from pyspark.sql import DataFrame

LOADED_AT = "loaded_at"

SCHEMAS: dict[str, dict[str, str]] = {
    "vehicle_orders": {
        "id": "bigint",
        "user_id": "bigint",
        "car_id": "bigint",
        "grand_total": "decimal(18,2)",
        "created_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "cars": {"id": "bigint", "model_id": "bigint"},
    "car_models": {"id": "bigint", "name_en": "string"},
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
        "loaded_at": "timestamp_ntz",
    },
    "retail_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_approved_at": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "decimal(18,2)",
        "loaded_at": "timestamp_ntz",
    },
}


class SchemaError(ValueError):
    """Raised when a table or any of its required columns is missing."""


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match the declared schema of table ``name``.

    Missing columns raise ``SchemaError`` instead of being filled with nulls. Only ``loaded_at`` is optional:
    the warehouse adds it, and jobs that do not use load timestamps can run without it.
    """
    input_columns = {column.lower() for column in df.columns}
    missing = [
        column
        for column in SCHEMAS[name]
        if column not in input_columns and column != LOADED_AT
    ]
    if missing:
        raise SchemaError(
            f"Source {name} lacks the declared columns {', '.join(missing)}."
        )
    expected_dtypes = [
        (column, dtype)
        for column, dtype in SCHEMAS[name].items()
        if column in input_columns
    ]
    if df.dtypes == expected_dtypes:
        return df
    return df.selectExpr(
        *(f"CAST({column} AS {dtype}) AS {column}" for column, dtype in expected_dtypes)
    )
