"""Tests that sort and aggregation tasks have a bounded input size, using synthetic data."""

from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.support import make_lines_df, make_line, rows, settings
from tillroll.cluster import get_max_partition_bytes
from tillroll.operators import star
from tillroll.plans import gold, history, silver
from tillroll.quality.checks import score_batches
from tillroll.sources.layout import small_scans
from tillroll.sources.tables import user_purchase
from tillroll.sources.versioned_table import VersionedTable

LINE_COUNT = 48_000


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory) -> str:
    """Return a directory with one batch of about 48 MB, in which every line occurs twice."""
    data_dir = tmp_path_factory.mktemp("large")
    detail = F.rpad((F.col("id") % (LINE_COUNT // 2)).cast("string"), 1000, ".")
    lines_df = spark.range(0, LINE_COUNT, 1, 12).crossJoin(
        F.broadcast(make_lines_df(spark, [make_line()]))
    )
    lines_df = lines_df.withColumn("detail", detail).drop("id")
    lines_df.write.parquet(str(data_dir / "user_purchase.parquet"), compression="none")
    return str(data_dir)


@pytest.fixture(autouse=True)
def full_splits(spark):
    """Fill input partitions to the session's size limit, as when a table outgrows the cluster."""
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield


@pytest.fixture
def one_core(monkeypatch):
    """Set default parallelism to 1 so that ordered input is not shuffled to use idle cores."""
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)


@pytest.fixture
def guarded_lines(spark, large_dir):
    """Return the large batch with an assertion that fails any task reading over half its rows."""
    partition_row_index = F.monotonically_increasing_id() % 2**33
    return user_purchase(spark, large_dir).filter(
        F.assert_true(partition_row_index < LINE_COUNT // 2).isNull()
    )


def assert_written_by_small_tasks(df) -> None:
    """Check rows sorted per task using file row counts, as each task writes one file per batch."""
    paths = (unquote(urlsplit(uri).path) for uri in df.inputFiles())
    row_counts = [pq.read_metadata(path).num_rows for path in paths]
    assert sum(row_counts) == LINE_COUNT and max(row_counts) <= LINE_COUNT // 2


def test_overlapping_small_scans_restore_config_after_last_exit(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1g"}):
        first_context = small_scans(spark)
        second_context = small_scans(spark)
        first_context.__enter__()
        with second_context:
            first_context.__exit__(None, None, None)
            assert get_max_partition_bytes(spark) == 2**24
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def test_stable_ids_are_generated_by_small_tasks(guarded_lines):
    sales_df = star.sales(star.enrich(guarded_lines), "stable")
    assert rows(sales_df.agg(F.count("*"), F.count_distinct("id"))) == [
        (LINE_COUNT, LINE_COUNT)
    ]


def test_batches_are_scored_by_small_tasks(lake, guarded_lines):
    scores_df = score_batches(lake, guarded_lines)
    columns = ("line_count", "repeated_lines", "date_violations", "detail_violations")
    assert rows(scores_df, *columns) == [(LINE_COUNT, LINE_COUNT // 2, 0, 1)]


def test_silver_and_gold_are_written_by_small_tasks(spark, lake, large_dir):
    with settings(spark, {"spark.sql.parquet.compression.codec": "none"}):
        lake.silver.replace(
            star.enrich(user_purchase(spark, large_dir)), clustered=True
        )
    gold.build_gold(lake)

    assert_written_by_small_tasks(lake.silver.read())
    assert_written_by_small_tasks(lake.sales.read())
    assert rows(gold.describe_gold(lake).drop("batch_date")) == [
        ("customers", 1, 1, None),
        ("invoices", 1, 1, None),
        ("sales", LINE_COUNT, LINE_COUNT, LINE_COUNT * 2.5),
    ]


def test_monthly_partitions_are_written_without_sort(spark, lake, monkeypatch):
    spark.sql(
        "CREATE TABLE months (id bigint, month bigint) USING parquet PARTITIONED BY (month)"
    )
    plans = []
    original_replace = VersionedTable.replace

    def capture_plan_and_replace(table, *args, **options):
        plans.extend(
            rows(
                spark.sql("EXPLAIN INSERT INTO months SELECT id, id % 3 FROM range(12)")
            )
        )
        original_replace(table, *args, **options)

    monkeypatch.setattr(VersionedTable, "replace", capture_plan_and_replace)
    silver.publish_typed_lines(
        lake,
        make_lines_df(spark, [make_line(), make_line(invoice_date=None), make_line()]),
    )
    history.compact_by_month(lake)

    (plan,) = plans
    assert "WriteFiles" in plan and "Sort" not in plan
    assert rows(
        history.monthly_table(lake).read().groupBy("sale_month").count(), "count"
    ) == [1, 2]


def test_sales_are_written_by_small_tasks(spark, large_dir, one_core):
    assert_written_by_small_tasks(gold.gold_sales(spark, large_dir))


def test_resent_batch_is_written_by_small_tasks(spark, large_dir, tmp_path, one_core):
    make_lines_df(spark, [make_line()]).write.parquet(
        str(tmp_path / "user_purchase.parquet")
    )
    resend_df = user_purchase(spark, large_dir).withColumn("resend_no", F.lit(1))
    with small_scans(spark):
        resend_df.write.parquet(
            str(tmp_path / "purchase_resends.parquet"), compression="none"
        )
    assert_written_by_small_tasks(silver.republish_resent_days(spark, str(tmp_path)))
