"""Run the eight post-load validation checks as a single job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from starledger.operators.star import Star, DenormalizedSource
from starledger.quality import integrity, profiles, totals, volumes
from starledger.quality.volumes import VolumeExpectations
from starledger.reports.products import top_products
from starledger.reports.profit import region_profit_with_total
from starledger.schema import CUSTOMERS, PRODUCTS, TOTAL_MONEY_TYPE
from starledger.session import map_concurrently
from starledger.sources.datasets import write_datasets
from starledger.sources.scratch import Staging

# Checks in report order, each mapped to the SQL aggregate that summarizes its stored result.
_HEADLINE_EXPRS = {
    "row_counts": "sum(row_count)",
    "date_coverage": "max(span_days)",
    "quarter_distribution": "count_if(band_status != 'OK')",
    "dimension_values": "sum(value_count)",
    "join_integrity": "sum(orphan_count)",
    "totals_proof": "sum(correct_profit)",
    "region_profit_with_total": "sum(gross_sales) FILTER (WHERE is_total)",
    "top_products": "sum(gross_sales)",
}

# Grouping columns and measures for the three pre-aggregations shared by the checks.
_AGGREGATION_SPECS = (
    (
        ["sale_date", "sale_year", "sale_quarter", "region", "sales_channel"],
        ["transactions"],
    ),
    (["sold_customer_id"], ["transactions"]),
    (
        ["region", "sold_product_id", "product_name", "product_category"],
        ["transactions", "gross_sales", *totals.PROOF_MEASURES],
    ),
)


def validate_star(
    star: Star, output_dir: str, expectations: VolumeExpectations = VolumeExpectations()
) -> DataFrame:
    """Write each check's full result to ``output_dir`` and return one summary row per check.

    Three concurrent scans, each reading different columns, aggregate the sales by day, customer and
    product. Failed checks are reported as result rows rather than raised, so they do not stop the job.
    """
    spark = star.sales.sparkSession
    with Staging(spark) as staging:
        aggregates = map_concurrently(
            spark, lambda spec: staging.store(star.totals(*spec)), _AGGREGATION_SPECS
        )
        by_day, by_customer, by_product = map(DenormalizedSource, aggregates)
        checks = {
            "row_counts": volumes.row_counts(star, expectations, by_day),
            "date_coverage": volumes.date_coverage(by_day, expectations),
            "quarter_distribution": volumes.quarter_distribution(by_day, expectations),
            "dimension_values": profiles.dimension_values(
                star.with_sales(by_day.facts(["region", "sales_channel"], []))
            ),
            "join_integrity": integrity.join_integrity(
                star, {PRODUCTS: by_product, CUSTOMERS: by_customer}
            ),
            "totals_proof": totals.totals_proof(by_product).where("is_total"),
            "region_profit_with_total": region_profit_with_total(by_product),
            "top_products": top_products(by_product),
        }
        results = write_datasets(spark, checks, output_dir)

    summary_dfs = [
        results[name].selectExpr(
            f"{section_no} AS section_no",
            f"'{name}' AS section_name",
            "count(*) AS result_rows",
            f"CAST({headline_expr} AS {TOTAL_MONEY_TYPE}) AS headline",
        )
        for section_no, (name, headline_expr) in enumerate(
            _HEADLINE_EXPRS.items(), start=1
        )
    ]
    return reduce(DataFrame.unionByName, summary_dfs)
