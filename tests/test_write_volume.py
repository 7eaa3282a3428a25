"""Tests that daily table writes avoid unnecessary shuffles and storage, using synthetic data."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.support import (
    DAY_1,
    DAY_3,
    make_lines_df,
    make_line,
    physical_plan,
    make_resends_df,
    rows,
    settings,
)
from tillroll.operators import star
from tillroll.plans import gold, silver
from tillroll.sources.layout import cluster_stored_rows
from tillroll.sources.tables import user_purchase

SHOPS, DAYS, RUN = 6, 5, 12_000
LINE_COUNT = SHOPS * DAYS * RUN


def make_shop_lines_df(spark, run: int = RUN):
    """Build one partition per shop, with one unique customer and `run` consecutive rows per day."""
    row_id = F.col("id")
    ids_df = spark.range(0, SHOPS * DAYS * run, 1, SHOPS)
    column_exprs = {
        "detail": F.rpad(row_id.cast("string"), 40, "."),
        "customer_id": F.floor(row_id / (DAYS * run)),
        "batch_date": F.date_add(
            "batch_date", (F.floor(row_id / run) % DAYS).cast("int")
        ),
    }
    return (
        ids_df.crossJoin(F.broadcast(make_lines_df(spark, [make_line()])))
        .withColumns(column_exprs)
        .drop("id")
    )


@pytest.fixture(scope="module")
def shops_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("shops")
    make_shop_lines_df(spark).write.parquet(
        str(data_dir / "user_purchase.parquet"), compression="none"
    )
    return str(data_dir)


@pytest.fixture(autouse=True)
def a_task_for_each_file(spark, monkeypatch):
    """Simulate a table that outgrows the cluster: one shop's file per task and no idle cores."""
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    with settings(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        yield


def list_input_files(df) -> list[Path]:
    return [Path(unquote(urlsplit(uri).path)) for uri in df.inputFiles()]


def count_shops_per_file(df) -> list[int]:
    """Count the distinct shops in each file. More than one means the rows were shuffled."""
    customer_tables = (
        pq.ParquetFile(path).read(["customer_id"]) for path in list_input_files(df)
    )
    return [len(table["customer_id"].unique()) for table in customer_tables]


def get_compression_codecs(df) -> set[str]:
    return {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in list_input_files(df)
    }


def test_sales_already_clustered_by_date_are_not_shuffled(spark, shops_dir):
    sales_df = gold.gold_sales(spark, shops_dir)

    assert count_shops_per_file(sales_df) == [1] * (SHOPS * DAYS)
    agg_exprs = (
        F.count_distinct("id"),
        F.count_distinct("detail"),
        F.sum("total_amount"),
    )
    rows_per_day = SHOPS * RUN
    assert rows(sales_df.groupBy("batch_date").agg(*agg_exprs)) == [
        (DAY_1 + timedelta(day), rows_per_day, rows_per_day, rows_per_day * 2.5)
        for day in range(DAYS)
    ]


def test_rows_poorly_clustered_by_date_are_shuffled(spark, tmp_path):
    make_shop_lines_df(spark, run=100).write.parquet(
        str(tmp_path / "user_purchase.parquet")
    )
    lines_df = user_purchase(spark, str(tmp_path))
    assert "Exchange" in physical_plan(
        cluster_stored_rows(lines_df, "batch_date", small_bytes=0)
    )


def test_clustering_handles_large_files_with_no_matching_rows(spark, shops_dir):
    returns_df = user_purchase(spark, shops_dir).filter("quantity < 0")
    assert rows(cluster_stored_rows(returns_df, "batch_date")) == []


def test_stored_sale_uses_fewer_bytes_than_its_id_string(spark, lake, shops_dir):
    lake.sales.replace(
        star.sales(star.enrich(user_purchase(spark, shops_dir))), clustered=True
    )
    assert (
        sum(path.stat().st_size for path in list_input_files(lake.sales.read()))
        < 30 * LINE_COUNT
    )


def test_write_respects_session_compression_codec(spark, lake):
    with settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        lake.sales.replace(star.sales(star.enrich(make_lines_df(spark, [make_line()]))))
    assert get_compression_codecs(lake.sales.read()) == {"GZIP"}


def test_clustered_batches_and_resends_are_written_compressed_without_shuffle(
    spark, shops_dir
):
    corrections = {"batch_date": F.date_add("batch_date", 2), "quantity": F.lit(3)}
    latest_df = make_shop_lines_df(spark).withColumns(
        corrections | {"resend_no": F.lit(2)}
    )
    superseded_df = make_resends_df(spark, [make_line(batch_date=DAY_3, quantity=2)])
    resends_df = latest_df.unionByName(superseded_df)
    resends_df.write.parquet(
        f"{shops_dir}/purchase_resends.parquet", compression="none"
    )

    result_df = silver.republish_resent_days(spark, shops_dir)

    assert count_shops_per_file(result_df) == [1] * (SHOPS * (DAYS + 2))
    assert get_compression_codecs(result_df) == {"ZSTD"}
    assert rows(result_df.groupBy("batch_date", "quantity").count()) == [
        (DAY_1 + timedelta(day), 1 if day < 2 else 3, SHOPS * RUN)
        for day in range(DAYS + 2)
    ]
