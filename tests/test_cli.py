"""End-to-end CLI tests for the daily jobs, using synthetic input files."""

import pyarrow.parquet as pq
import pytest

from starledger.cli import main
from starledger.schema import SALES
from tests.support import change, published, collect_rows, write_data_dir, write_files

LANDING_FILES = {
    "sales_transactions/a.csv": "header\n1,P01,C01,2024-01-05,2,10.00,North,Web\n2,P01,C01,2024-02-05,1,10.00,,Web",
    "product_master/a.csv": "header\nP01,Saw,Tools,Hand,4.00",
    "customer_demographics/a.json": '[{"CustomerID": "C01"}]',
}


def test_pipeline_runs_from_landing_files_to_dashboard_panels(warehouse, tmp_path):
    database = warehouse.database
    extract_dir = str(tmp_path / "extract")
    late_files = {
        "sales_transactions/b.csv": "header\n3,P01,C01,2024-03-05,5,10.00,,Online"
    }
    changes = {
        "transaction_feed": [change(7, 1, region=None)],
        "product_revisions": [
            (1, "P01", "Saw", "Tools", "Hand", "6.00", "2026-01-01T00:00Z")
        ],
    }
    main(["load", write_files(tmp_path / "landing", LANDING_FILES), database])
    main(["extract", database, extract_dir])
    main(["append", write_files(tmp_path / "late", late_files), database])
    main(["merge", write_data_dir(tmp_path / "changes", changes), database])
    main(["optimize", database])
    main(["validate", database, str(tmp_path / "checks")])
    main(["extract", database, extract_dir, "--only-stale"])
    main(["statistics", database])
    main(["panel", extract_dir, "delta", "--sales-channels", "Online"])
    main(
        [
            "dashboard",
            extract_dir,
            str(tmp_path),
            "--regions",
            "\\N",
            "--sale-years",
            "2024",
        ]
    )

    (kpi_card,) = pq.read_table(
        published(warehouse.spark, tmp_path, "panels") / "panel=kpi"
    ).to_pylist()
    assert (kpi_card["gross_sales"], kpi_card["profit"]) == (70, 28)
    assert collect_rows(
        warehouse.read_stored(SALES).select("transaction_id", "change_id").dropna()
    ) == [(1, 7)]


def test_shared_views_reflect_reloaded_data(spark, warehouse, tmp_path):
    main(["load", write_files(tmp_path, LANDING_FILES), warehouse.database])
    main(["share", warehouse.database, f"{warehouse.database}_bi"])
    landing_dir = write_files(
        tmp_path, {"product_master/a.csv": "header\nP02,Axe,Tools,Hand,9.00"}
    )
    main(["reload", landing_dir, warehouse.database, "product_master"])
    assert collect_rows(spark.table(f"{warehouse.database}_bi.product_master")) == [
        ("P02", "Axe", "Tools", "Hand")
    ]


def test_rejected_load_exits_with_error(warehouse, tmp_path):
    landing_dir = write_files(
        tmp_path, {**LANDING_FILES, "product_master/b.csv": "header\nbroken"}
    )
    with pytest.raises(SystemExit, match="refused"):
        main(["load", landing_dir, warehouse.database, "--all-or-nothing"])
    assert not warehouse.has(SALES)


def test_lists_named_queries_and_writes_results(spark, shop_dir, tmp_path, capsys):
    main(["list"])
    assert "kpi_cards" in capsys.readouterr().out
    main(["query", "kpi_cards", shop_dir, "--output", str(tmp_path)])
    assert pq.read_table(published(spark, tmp_path, "kpi_cards"))[
        "transactions"
    ].to_pylist() == [8]
    main(
        [
            "query",
            "kpi_cards",
            shop_dir,
            "--output",
            str(tmp_path),
            "--regions",
            "Asia",
            "\\N",
        ]
    )
    assert pq.read_table(published(spark, tmp_path, "kpi_cards"))[
        "transactions"
    ].to_pylist() == [3]


def test_folder_option_is_accepted_only_by_queries_that_write_files(
    spark, shop_dir, tmp_path
):
    main(["query", "sampled_extract", shop_dir, "--folder", str(tmp_path)])
    assert pq.read_table(published(spark, tmp_path, "sampled_sales")).num_rows == 8
    with pytest.raises(SystemExit):
        main(["query", "kpi_cards", shop_dir, "--folder", str(tmp_path)])


def test_stream_rerun_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        main(["stream", awkward_dir, str(tmp_path), "enriched_changes"])
    assert pq.read_table(tmp_path / "enriched_changes" / "change_log").num_rows == 19
