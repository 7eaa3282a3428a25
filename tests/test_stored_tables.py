"""Tests for partitioned tables, versioned tables and scratch space."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_lines_df,
    make_line,
    outage,
    rows,
    settings,
)
from tillroll.cluster import run_concurrently, create_small_df
from tillroll.errors import MissingBatchError
from tillroll.plans.silver import publish_typed_lines
from tillroll.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    shared_folder,
)
from tillroll.sources.storage import Storage

COLUMNS = {"name": "string", "amount": "int"}


@pytest.fixture
def table(lake):
    return lake.versioned("amounts", COLUMNS, key=["name"], changes_per_rewrite=3)


def make_amounts_df(spark, *pairs):
    return create_small_df(spark, pairs, COLUMNS)


def test_empty_batch_clears_partition_and_counts_as_published(spark, lake):
    publish_typed_lines(
        lake, make_lines_df(spark, [make_line(), make_line(batch_date=DAY_2)])
    )
    with pytest.raises(MissingBatchError, match=str(DAY_3)):
        lake.silver.read([DAY_1, DAY_3])
    publish_typed_lines(lake, make_lines_df(spark, []), [DAY_2, DAY_3])

    assert lake.silver.partitions() == [DAY_1, DAY_2, DAY_3]
    assert rows(lake.silver.read(), "batch_date") == [DAY_1]
    assert rows(lake.silver.read([DAY_3])) == []


def test_failed_write_task_preserves_existing_partition(spark, lake):
    publish_typed_lines(lake, make_lines_df(spark, [make_line(quantity=7)]))
    lines_df = make_lines_df(
        spark, [make_line(quantity=quantity) for quantity in range(8)]
    ).repartition(4)
    failing_expr = F.when(F.col("quantity") == 5, F.raise_error("lost")).otherwise(1)
    with pytest.raises(PySparkException):
        lake.silver.replace(
            lines_df.withColumn("quantity", failing_expr), [DAY_1], clustered=True
        )
    assert rows(lake.silver.read(), "quantity") == [7]


def test_merge_upserts_and_deletes_across_compaction(spark, table):
    assert rows(table.read()) == []
    steps = [
        ([("a", 1), (None, 2), ("b", 0)], [(None, 2), ("a", 1)]),
        ([("a", 0), (None, 3)], [(None, 3)]),
        ([("b", 4)], [(None, 3), ("b", 4)]),
        ([("a", 5), ("b", 0)], [(None, 3), ("a", 5)]),
        ([(None, 0)], [("a", 5)]),
    ]
    for step, (changes, expected) in enumerate(steps):
        table.merge(
            make_amounts_df(spark, *changes),
            withdraw=F.col("amount") == 0,
            note=str(step),
        )
        assert rows(table.read()) == expected
        assert table.note() == str(step)

    active_dirs = {Path(path).parent.name for path in table.read().inputFiles()}
    superseded_dirs = {Path(path).name for path in table.superseded_folders()}
    assert len(superseded_dirs) == 4
    assert not superseded_dirs & active_dirs


def test_small_deltas_are_compacted_without_rewriting_base_files(spark, table):
    table.replace(spark.range(50_000).selectExpr("string(id) AS name", "1 AS amount"))
    base_files = set(table.read().inputFiles())
    for step in range(7):
        changes_df = make_amounts_df(spark, (str(step), 0), ("new", step))
        table.merge(changes_df, withdraw=F.col("amount") == 0)
        active_files = set(table.read().inputFiles())
        assert (
            base_files <= active_files
            and len({Path(path).parent for path in active_files}) <= 3
        )

    assert table.read().count() == 50_000 - 7 + 1
    assert rows(table.read().filter("amount != 1")) == [("new", 6)]


def test_write_without_commit_marker_is_never_visible(spark, table):
    table.replace(make_amounts_df(spark, ("a", 1)))
    with outage(Storage, "move", lambda *_: True):
        table.merge(make_amounts_df(spark, ("a", 2)))
    assert rows(table.read()) == [("a", 1)]

    table.merge(make_amounts_df(spark, ("b", 3)))
    assert rows(table.read()) == [("a", 1), ("b", 3)]


def override_checkpoint_dir(spark, path: str):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    return settings(spark, allow_core_confs | {"spark.checkpoint.dir": path})


def test_scratch_scope_removes_only_its_own_folders(spark, tmp_path):
    (tmp_path / "not ours").mkdir()
    with override_checkpoint_dir(spark, str(tmp_path)):
        outer_dir = create_scratch_folder(spark, "outer")
        with scratch_scope():
            materialized_dfs = run_concurrently(
                spark, materialize, [spark.range(1), spark.range(2)]
            )
            assert [rows(df) for df in materialized_dfs] == [[0], [0, 1]]
            assert materialize(materialized_dfs[0]) is materialized_dfs[0]
            assert len(list(tmp_path.iterdir())) == 4
    assert set(tmp_path.iterdir()) == {tmp_path / "not ours", Path(outer_dir)}


def test_checkpoint_dir_is_optional_only_in_local_mode(spark, monkeypatch):
    with override_checkpoint_dir(spark, ""):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="checkpoint.dir"
        ):
            patch.setattr(spark.sparkContext, "master", "yarn")
            patch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
            shared_folder(spark)
        assert rows(materialize(spark.range(2))) == [0, 1]
