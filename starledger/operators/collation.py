"""String matching with a case- and accent-insensitive collation.

The rest of the library uses exact string comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, struct

COLLATION = "UNICODE_CI_AI_RTRIM"


def collated(column: str) -> Column:
    """Apply a collation that ignores case, accents and trailing spaces. Leading spaces are significant."""
    return collate(column, COLLATION)


def find_collation_matches(
    sales: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Map each sales key (``spelling``) that matches the dimension only under collation to its dimension row.

    Ties are broken by the lowest id in code point order, giving one row per spelling. The expensive
    collated comparison runs once per distinct unmatched id instead of once per sale.
    """
    sales_keys = sales.select(col(key).alias("spelling")).distinct()
    unmatched = sales_keys.join(dimension, col("spelling") == col(key), "left_anti")
    match = struct(key, *[name for name in dimension.columns if name != key])
    join_condition = collated("spelling") == collated(key)
    best_matches = (
        dimension.join(unmatched, join_condition, "left_semi")
        .groupBy(collated(key))
        .agg(F.min(match).alias("match"))
    )
    return unmatched.join(best_matches.select("match.*"), join_condition)
