"""Customer value segments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum order count for each segment, from the highest tier to the lowest.
SEGMENT_TIERS = {"High Value": 5, "Medium Value": 2, "Low Value": 1}
NO_ORDERS = "No Orders"


def segment_of(
    order_count: Column | str,
    tiers: Mapping[str, int] = SEGMENT_TIERS,
    default: str = NO_ORDERS,
) -> Column:
    """Return the first tier whose minimum ``order_count`` meets, or ``default`` if it meets none or is null."""
    order_count = F.col(order_count) if isinstance(order_count, str) else order_count
    return F.coalesce(
        *(
            F.when(order_count >= min_orders, name)
            for name, min_orders in tiers.items()
        ),
        F.lit(default),
    )
