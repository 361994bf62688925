from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starledger.functions.dates import date_part, period_start
from starledger.functions.measures import growth_pct, rounded_percent
from starledger.functions.parsing import get_rule_violation, cast_field
from starledger.schema import SALES
from starledger.sources.tables import create_local_df
from tests.support import collect_rows

AMOUNTS = st.decimals(-(10**20), 10**20, places=2)


def _compute_rounded_percents(spark, pairs):
    amounts_df = create_local_df(
        spark,
        [tuple(map(Decimal, pair)) for pair in pairs],
        "a decimal(38,2), b decimal(38,2)",
    )
    return [row[0] for row in amounts_df.select(rounded_percent("a", "b")).collect()]


def test_percentages_are_rounded_once_and_half_away_from_zero(spark):
    pairs = [
        ("12.35", "100"),
        ("-12.35", "100"),
        ("12.35", "-100"),
        ("12349999.96", "100000000"),
        ("1", "0"),
    ]
    assert _compute_rounded_percents(spark, pairs) == [
        *map(Decimal, ["12.4", "-12.4", "-12.4", "12.3"]),
        None,
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS.filter(bool)), min_size=1, max_size=30))
def test_rounded_percentages_match_exact_arithmetic(spark, pairs):
    with localcontext(prec=80):
        expected = [
            (100 * part / total).quantize(Decimal("0.1"), ROUND_HALF_UP)
            for part, total in pairs
        ]
    assert _compute_rounded_percents(spark, pairs) == expected


def test_growth_pct_handles_negative_zero_and_null_base(spark):
    periods_df = create_local_df(
        spark,
        [(50, -100), (50, 100), (50, 0), (50, None)],
        "gross_sales int, previous_sales int",
    )
    assert collect_rows(periods_df.select(growth_pct())) == [
        (150.0,),
        (-50.0,),
        (None,),
        (None,),
    ]


def test_date_parts_use_full_english_names(spark):
    leap_day_df = create_local_df(spark, [(date(2024, 2, 29),)], "sale_date date")
    parts_df = leap_day_df.select(
        *map(date_part, ["quarter_label", "month_name", "day_of_week", "month_start"])
    )
    assert collect_rows(parts_df) == [("Q1 2024", "February", "Thursday", "2024-02-01")]


def test_unknown_granularity_defaults_to_month(spark):
    rows = [
        (date(2024, 8, 20), granularity)
        for granularity in ("Year", "Quarter", "Month", "year", "Week", None)
    ]
    starts_df = create_local_df(spark, rows, "day date, setting string").select(
        period_start("day", col("setting"))
    )
    assert (
        collect_rows(starts_df)
        == [("2024-01-01",), ("2024-07-01",)] + [("2024-08-01",)] * 4
    )


@pytest.mark.parametrize(
    ("name", "cases"),
    [
        (
            "quantity",
            {
                "+007": (7, None),
                "1.5": (None, "integer"),
                "1\n": (None, "integer"),
                None: (None, "required"),
            },
        ),
        (
            "unit_price",
            {
                "1.005": ("1.01", None),
                "-1.005": ("-1.01", None),
                "99999999.995": (None, "decimal"),
            },
        ),
        (
            "sale_date",
            {
                "2024-1-5": ("2024-01-05", None),
                "2024-02-30": (None, "date"),
                "2024": (None, "date"),
            },
        ),
        ("product_id", {"🧭" * 10: ("🧭" * 10, None), "P012345678 ": (None, "width")}),
        ("region", {None: (None, None), " North ": (" North ", None)}),
    ],
)
def test_field_is_cast_or_reports_rule_violation(spark, name, cases):
    column = SALES.columns[SALES.column_names.index(name)]
    raw_df = create_local_df(spark, [(text,) for text in cases], "text string")
    typed_df = raw_df.withColumn("value", cast_field("text", column))
    assert collect_rows(
        typed_df.select("value", get_rule_violation("text", "value", column))
    ) == [(value, rule and f"{name}:{rule}") for value, rule in cases.values()]
