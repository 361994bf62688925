"""Summary statistics for manually sanity-checking loaded tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit, zeroifnull

from starledger.operators.star import Star


def transaction_profile(sales: DataFrame) -> DataFrame:
    """Return one row with the sales count, date range and exact distinct counts.

    Four distinct counts in one aggregation would expand every sale into five rows. To avoid that, the sales
    are first pre-aggregated in three scans over disjoint columns.
    """
    by_region_channel = sales.groupBy("region", "sales_channel").agg(
        count("*").alias("sales"),
        F.min("sale_date").alias("earliest"),
        F.max("sale_date").alias("latest"),
    )
    product_ids, customer_ids = (
        sales.select(column).distinct() for column in ("product_id", "customer_id")
    )
    combined = by_region_channel.unionByName(
        product_ids, allowMissingColumns=True
    ).unionByName(customer_ids, allowMissingColumns=True)
    return combined.agg(
        zeroifnull(F.sum("sales")).alias("total_rows"),
        F.min("earliest").alias("earliest_date"),
        F.max("latest").alias("latest_date"),
        count_distinct("region").alias("regions"),
        count_distinct("sales_channel").alias("channels"),
        count("product_id").alias("products"),
        count("customer_id").alias("customers"),
    )


def product_profile(products: DataFrame) -> DataFrame:
    """Return one row with the product, category and subcategory counts and the range of non-null costs."""
    return products.agg(
        count("*").alias("total_products"),
        count_distinct("product_category").alias("categories"),
        count_distinct("product_subcategory").alias("subcategories"),
        *_cost_range_aggs(),
    )


def category_cost_range(products: DataFrame) -> DataFrame:
    """Return the product count and range of non-null costs for each category."""
    categories = products.groupBy("product_category").agg(
        count("*").alias("products"), *_cost_range_aggs()
    )
    return categories.orderBy("product_category")


def customer_profile(customers: DataFrame) -> DataFrame:
    """Return one row with the customer, segment and country counts."""
    return customers.agg(
        count("*").alias("total_customers"),
        count_distinct("customer_segment").alias("segments"),
        count_distinct("country").alias("countries"),
    )


def segment_countries(customers: DataFrame) -> DataFrame:
    """Return the customer count and distinct countries for each segment."""
    return (
        customers.groupBy("customer_segment", "country")
        .count()
        .groupBy("customer_segment")
        .agg(
            F.sum("count").alias("customers"),
            _concat_sorted("country", ", ").alias("countries"),
        )
        .orderBy("customer_segment")
    )


def dimension_values(star: Star) -> DataFrame:
    """List the distinct values of the four categorical filter columns to reveal inconsistent spellings."""
    filter_sources = {
        "Regions": (star.sales, "region"),
        "Channels": (star.sales, "sales_channel"),
        "Segments": (star.customers, "customer_segment"),
        "Categories": (star.products, "product_category"),
    }
    summary_dfs = [
        df.select(column)
        .distinct()
        .agg(
            lit(name).alias("dimension_name"),
            _concat_sorted(column, " | ").alias("value_list"),
            count(column).alias("value_count"),
        )
        for name, (df, column) in filter_sources.items()
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def _cost_range_aggs() -> list[Column]:
    return [
        F.min("cost_price").alias("min_cost"),
        F.max("cost_price").alias("max_cost"),
    ]


def _concat_sorted(column: str, separator: str) -> Column:
    """Concatenate already deduplicated values in code point order, or return null if all are null."""
    return expr(f"listagg({column}, '{separator}') WITHIN GROUP (ORDER BY {column})")
