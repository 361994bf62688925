"""Tests that streaming results are unaffected by arrival order, micro-batch boundaries and crashes."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starledger.operators.star import Star
from starledger.sources.pointer import Pointer
from starledger.sources.tables import stream_table
from starledger.streaming import queries_sql
from starledger.streaming.feed import EnrichedChangeLog, FeedHealth
from starledger.streaming.ingest import CsvIngest
from starledger.streaming.live_figures import MonthlyKpis, TopProducts
from starledger.streaming.outputs import StreamTable
from tests.support import create_arrow_table, assert_matches_sql, change, collect_rows

FEED_TABLE = "transaction_feed"


def write_input_batch(rows, input_dir: Path, table: str) -> None:
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, input_dir / "unfinished")
    (input_dir / "unfinished").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize(
    ("job_type", "table", "sql"),
    [
        pytest.param(
            CsvIngest,
            "transaction_csv_lines",
            queries_sql.STREAM_CSV_INGEST_SQL,
            id="ingest",
        ),
        pytest.param(
            EnrichedChangeLog,
            FEED_TABLE,
            queries_sql.STREAM_ENRICH_SALES_SQL,
            id="change log",
        ),
        pytest.param(
            FeedHealth, FEED_TABLE, queries_sql.STREAM_FEED_HEALTH_SQL, id="health"
        ),
        pytest.param(
            MonthlyKpis, FEED_TABLE, queries_sql.STREAM_MONTHLY_KPIS_SQL, id="kpis"
        ),
        pytest.param(
            TopProducts, FEED_TABLE, queries_sql.STREAM_TOP_PRODUCTS_SQL, id="ranking"
        ),
    ],
)
def test_result_matches_sql_after_out_of_order_batches_and_crash(
    spark, sample_dir, tmp_path, job_type, table, sql
):
    rows = pq.read_table(f"{sample_dir}/{table}.parquet")
    shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
    input_batches = [rows.take(shuffled_indices[start::3]) for start in range(3)]

    def create_job():
        dimensions = (
            [Star.from_folder(spark, sample_dir)] if table == FEED_TABLE else []
        )
        return job_type(spark, str(tmp_path / "job"), *dimensions)

    def stream_one_file_per_batch():
        return stream_table(spark, str(tmp_path), table, max_batch_bytes=1)

    write_input_batch(input_batches[0], tmp_path, table)
    assert not create_job().catch_up(stream_one_file_per_batch()).isEmpty()

    def write_then_crash(batch_df, batch_id):
        create_job().write_batch(batch_df, batch_id)
        raise RuntimeError("crashed before the commit")

    for input_batch in (input_batches[1], rows.slice(0, 0), input_batches[2]):
        write_input_batch(input_batch, tmp_path, table)
    failing_job = create_job()
    failing_job.write_batch = write_then_crash
    with pytest.raises(StreamingQueryException, match="crashed before the commit"):
        failing_job.catch_up(stream_one_file_per_batch())

    assert_matches_sql(
        create_job().catch_up(stream_one_file_per_batch()), sql, sample_dir
    )
    assert (tmp_path / "job" / job_type.name / "checkpoint" / "commits" / "3").exists()


def test_log_deduplicates_batches_bounds_partitions_and_survives_failed_compaction(
    spark, tmp_path
):
    def read_logged_ids():
        return sorted(
            row.id
            for row in StreamTable(spark, str(tmp_path), "id bigint").read().collect()
        )

    log = StreamTable(spark, str(tmp_path), "id bigint")
    for batch_id in sorted([*range(24), 3, 7]):
        log.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert len(list(tmp_path.glob("part=*"))) < 16

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Pointer, "write", lambda *args: 1 / 0)
        StreamTable(spark, str(tmp_path), "id bigint").compact()
    assert read_logged_ids() == list(range(24))

    pre_compaction_df = log.read()
    log.compact()
    assert pre_compaction_df.count() == 24
    log.release()
    assert read_logged_ids() == list(range(24)) and len(log.read().inputFiles()) == 1
    assert len(list(tmp_path.glob("part=*"))) == 1 + len(log.superseded_folders()) == 2


def test_kpi_state_reads_and_output_partitions_do_not_grow_with_history(
    spark, shop, tmp_path
):
    for batch_id in range(20):
        new_sales = [
            change(100 * batch_id + n, 1000 * batch_id + n) for n in range(1, 6)
        ]
        write_input_batch(
            create_arrow_table(
                FEED_TABLE, [*new_sales, change(100 * batch_id, 0, quantity=batch_id)]
            ),
            tmp_path,
            FEED_TABLE,
        )
    job = MonthlyKpis(spark, str(tmp_path / "job"), shop)
    query = job.start(
        stream_table(spark, str(tmp_path), FEED_TABLE, max_batch_bytes=1),
        state_partitions=1,
    )
    query.awaitTermination()

    assert collect_rows(job.result().select("gross_sales", "transactions")) == [
        ("1190.00", 101)
    ]
    state_reads = [
        progress.stateOperators[0].customMetrics["rocksdbGetCount"]
        for progress in query.recentProgress
    ]
    assert len(state_reads) == 20 and max(state_reads) <= 2
    assert len(list(tmp_path.glob("job/monthly_kpis/*/part=*"))) == 5


def test_running_stream_updates_result_as_files_arrive(spark, shop, tmp_path):
    job = TopProducts(spark, str(tmp_path / "job"), shop)
    write_input_batch(
        create_arrow_table(FEED_TABLE, [change(1, 7)]), tmp_path, FEED_TABLE
    )
    query = job.start(
        stream_table(spark, str(tmp_path), FEED_TABLE), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_rows(job.result()) == [("Online", "P01", "10.00", 1)]
        write_input_batch(
            create_arrow_table(FEED_TABLE, [change(2, 7, product_id="unknown")]),
            tmp_path,
            FEED_TABLE,
        )
        query.processAllAvailable()
        assert collect_rows(job.result()) == [("Online", None, "10.00", 1)]
    finally:
        query.stop()


def test_kpis_apply_correction_and_ignore_late_stale_versions(spark, shop, tmp_path):
    def apply_changes(*changes):
        write_input_batch(create_arrow_table(FEED_TABLE, changes), tmp_path, FEED_TABLE)
        kpis_df = MonthlyKpis(spark, str(tmp_path / "job"), shop).catch_up(
            stream_table(spark, str(tmp_path), FEED_TABLE)
        )
        return collect_rows(
            kpis_df.select("month_start", "region", "gross_sales", "transactions")
        )

    assert apply_changes(change(1, 7)) == [("2024-01-01", "North", "10.00", 1)]
    assert apply_changes(
        change(3, 7, sale_date="2024-02-02", region=None, quantity=0)
    ) == [("2024-02-01", None, "0.00", 1)]
    assert apply_changes(change(2, 7), change(1, 7)) == [
        ("2024-02-01", None, "0.00", 1)
    ]
