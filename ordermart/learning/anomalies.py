"""Detect orders whose payments are anomalous relative to the customer's other orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import all_present, money_sum, ratio
from ordermart.models.retail import distinct_customer_ids, valid_orders
from ordermart.operators.ranking import with_row_number
from ordermart.operators.skew import broadcast_if_small, skew_join
from ordermart.session import checkpoint
from ordermart.sources import Source, read_tables

# Inclusive upper bounds of the installment count buckets. Larger counts fall into a final, unbounded bucket.
_INSTALLMENT_BOUNDS = [1, 3, 6]
_CATEGORICAL_FEATURES = ("type", "installment")

# Prior weights, as pseudo-counts of orders, for shrinking a customer's mean, variance and category
# frequencies towards the global values.
_LEVEL_PRIOR = 1
_SPREAD_PRIOR = 5
_HABIT_PRIOR = 2
_MIN_VARIANCE = 0.01


def payment_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the paid orders of known customers by anomaly score, for finance review.

    The score sums the surprisal, in nats, of the amount, payment type and installment count. Each order is
    compared with a leave-one-out baseline of the customer's orders, so an outlier cannot mask itself. The
    fewer orders a customer has, the more that baseline is shrunk towards the global statistics.
    """
    customers, orders, payments = read_tables(
        spark, source, "customers", "retail_orders", "order_payments"
    )
    paid = skew_join(
        _paid_orders(orders, payments),
        distinct_customer_ids(customers),
        "customer_id",
        "left_semi",
        orders,
    )
    paid = checkpoint(paid)
    profiles = checkpoint(_build_customer_profiles(paid))
    enriched = skew_join(paid, profiles, "customer_id", probe=orders).withColumn(
        "everyone", _global_stats(profiles)
    )
    for feature in _CATEGORICAL_FEATURES:
        enriched = _with_category_counts(enriched, paid, feature)
    scored = checkpoint(_score_orders(enriched)).withColumn(
        "worst_first", -F.col("anomaly_score")
    )
    return with_row_number(
        scored, ["worst_first", "order_id", "customer_id"], "review_rank"
    ).drop("worst_first")


def _paid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the total value, largest payment's type and maximum installment count per order and customer."""
    largest_payment = F.max(F.struct("payment_value", "payment_type"))
    per_order = (
        payments.filter(all_present("order_id", "payment_value"))
        .groupBy("order_id")
        .agg(
            money_sum("payment_value").alias("order_value"),
            # Wrap the payment type in a struct so that joins on it are null-safe.
            F.struct(largest_payment["payment_type"].alias("name")).alias("type"),
            F.greatest(F.max("payment_installments"), F.lit(1)).alias("installments"),
        )
    )
    value = F.col("order_value")
    features = {
        # Signed log transform, cast to decimal so that sums, and therefore ranks, do not depend on row order.
        "size": (F.signum(value) * F.log1p(F.abs(value))).cast("decimal(6,4)"),
        "installment": sum(
            (F.col("installments") > bound).cast("int") for bound in _INSTALLMENT_BOUNDS
        ),
    }
    order_keys = valid_orders(orders).select("order_id", "customer_id")
    return skew_join(order_keys, per_order, "order_id").distinct().withColumns(features)


def _build_customer_profiles(paid: DataFrame) -> DataFrame:
    """Compute the count, sum and sum of squares of each customer's log order values, for the mean and variance."""
    log_value = F.col("size").cast("decimal(9,4)")
    return paid.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.sum(log_value).alias("sizes"),
        F.sum(log_value * log_value).alias("squares"),
    )


def _with_category_counts(df: DataFrame, paid: DataFrame, feature: str) -> DataFrame:
    """Add per-customer and global order counts for each row's category. Categories are inferred from the data."""
    customer_counts = checkpoint(
        paid.groupBy("customer_id", feature).agg(F.count("*").alias(f"{feature}_own"))
    )
    global_counts = checkpoint(
        customer_counts.groupBy(feature).agg(
            F.sum(f"{feature}_own").alias(f"{feature}_overall")
        )
    )
    return df.join(customer_counts, ["customer_id", feature]).join(
        broadcast_if_small(global_counts), feature
    )


def _global_stats(profiles: DataFrame) -> Column:
    """Return a struct of the global mean log order value, pooled within-customer variance and order count."""
    order_count = F.sum("orders")
    sum_sq_dev = F.sum(
        (F.col("squares") - F.pow("sizes", 2) / F.col("orders")).cast("decimal(28,6)")
    )
    variance = ratio(sum_sq_dev + 1, order_count - F.count("*") + 1)
    mean = ratio(F.sum("sizes"), order_count)
    return profiles.select(
        F.struct(
            mean.alias("size"), variance.alias("variance"), order_count.alias("orders")
        )
    ).scalar()


def _score_orders(enriched: DataFrame) -> DataFrame:
    log_value = F.col("size").cast("double")
    other_count = F.col("orders") - 1
    other_sum = F.col("sizes") - log_value
    other_sum_sq = F.col("squares") - log_value * log_value
    mean = (other_sum + _LEVEL_PRIOR * F.col("everyone.size")) / (
        other_count + _LEVEL_PRIOR
    )
    sum_sq_dev = F.greatest(
        other_sum_sq - F.try_divide(other_sum * other_sum, other_count), F.lit(0.0)
    )
    degrees_of_freedom = F.greatest(other_count - 1, F.lit(0))
    variance = (sum_sq_dev + _SPREAD_PRIOR * F.col("everyone.variance")) / (
        degrees_of_freedom + _SPREAD_PRIOR
    )
    # Inflate the variance to account for uncertainty in the estimated mean, which is greater with fewer orders.
    predictive_variance = F.greatest(variance, F.lit(_MIN_VARIANCE)) * (
        1 + 1 / (other_count + _LEVEL_PRIOR)
    )
    scores = {
        "amount_score": F.pow(log_value - mean, 2) / (2 * predictive_variance),
        **{
            f"{feature}_score": _category_surprisal(feature, other_count)
            for feature in _CATEGORICAL_FEATURES
        },
    }
    return enriched.select(
        "order_id",
        "customer_id",
        "order_value",
        F.col("type.name").alias("main_payment_type"),
        "installments",
        other_count.alias("other_orders"),
        (F.signum(mean) * F.expm1(F.abs(mean))).alias("usual_value"),
        *(score.alias(name) for name, score in scores.items()),
    ).withColumn("anomaly_score", sum(map(F.col, scores)))


def _category_surprisal(feature: str, other_count: Column) -> Column:
    smoothed_count = (
        F.col(f"{feature}_own")
        - 1
        + _HABIT_PRIOR * ratio(f"{feature}_overall", "everyone.orders")
    )
    return F.log((other_count + _HABIT_PRIOR) / smoothed_count)
