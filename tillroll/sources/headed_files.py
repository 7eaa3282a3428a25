"""Write multiple named text files, each with its own header, in one Spark job."""

import shutil
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cluster import estimate_size_bytes, shuffle_width, create_small_df
from tillroll.operators.skew import lookup_join
from tillroll.scratch import materialize
from tillroll.sources.layout import cluster_for_write, small_scans
from tillroll.sources.storage import Storage

PART_BYTES = 4 * 1024 * 1024

_TASKS_PER_SLOT = 4


def write_parts_with_headers(
    headers_df: DataFrame,
    lines_df: DataFrame,
    key: str,
    folder: str,
    part_bytes: int = PART_BYTES,
) -> None:
    """Write each file to ``<folder>/<key>=<value>/`` as parts that each start with its header.

    ``lines_df`` is a stored table with ``line_id`` and ``raw_line``. ``headers_df`` has one row per
    file, with its ``header_line`` and, if the header is also in ``lines_df``, its ``header_id``.
    A file gets one part per ``part_bytes`` it occupies in the table, capped at the task count.
    Parts are ``line_id`` ranges, and their names sort in that order.
    """
    num_tasks = shuffle_width(lines_df.sparkSession)
    line_stats_df = lines_df.groupBy(key).agg(
        F.count("*").alias("lines"),
        F.min("line_id").alias("low"),
        F.max("line_id").alias("high"),
    )
    parts_per_line = (
        estimate_size_bytes(lines_df) / part_bytes / max(lines_df.count(), 1)
    )
    num_parts = F.least(
        F.greatest(F.ceil(F.col("lines") * parts_per_line), F.lit(1)), F.lit(num_tasks)
    )
    # Assign a file's parts to consecutive tasks, as Spark names part files by partition ID.
    task_columns = {
        "parts": num_parts,
        "first_task": F.pmod(F.hash(key), num_tasks - num_parts + 1),
    }
    files_df = materialize(
        headers_df.join(line_stats_df, key, "left").withColumns(task_columns)
    )

    task_ids = F.sequence("first_task", F.col("first_task") + F.col("parts") - 1)
    body_df = lookup_join(lines_df, files_df.drop("header_line"), [key])
    body_df = body_df.filter(~F.col("line_id").eqNullSafe(F.col("header_id")))
    min_id = F.col("low").cast("double")
    part_index = F.floor(
        (F.col("line_id") - min_id) / (F.col("high") - min_id + 1) * F.col("parts")
    )
    body_df = body_df.withColumn(
        "task", F.col("first_task") + F.least(part_index, F.col("parts") - 1)
    )
    _write_files_by_key(
        files_df.withColumn("task", F.explode(task_ids)),
        body_df,
        key,
        folder,
        num_tasks,
    )


def write_single_files(
    headers: Mapping[int, str],
    lines_df: DataFrame,
    folder: str,
    *,
    clustered: bool = False,
) -> dict[int, str]:
    """Write exactly one file per entry in ``headers`` and return the paths by file number.

    ``lines_df`` has ``file_no`` and ``raw_line``. If the storage supports concatenation, tasks
    write a file's parts in parallel. Otherwise each file has a single writer that only streams
    preformatted lines. Files are assigned to tasks round-robin, so number the large ones first.
    Pass ``clustered`` to skip shuffling the parts when each task has lines for only a few files.
    """
    spark = lines_df.sparkSession
    storage = Storage(spark, folder)
    folders = {file_no: f"{folder}/file_no={file_no}" for file_no in headers}
    if not storage.can_splice(folder):
        headers_df = create_small_df(
            spark, headers.items(), {"file_no": "int", "header_line": "string"}
        )
        num_tasks = min(max(headers) + 1, _TASKS_PER_SLOT * shuffle_width(spark))
        task_id = F.col("file_no") % num_tasks
        body_df = lines_df.withColumns({"task": task_id, "line_id": F.lit(0)})
        _write_files_by_key(
            headers_df.withColumn("task", task_id),
            body_df,
            "file_no",
            folder,
            num_tasks,
        )
        return {
            file_no: f"{path}/{storage.names(path)[0]}"
            for file_no, path in folders.items()
        }

    def write_parts(root: str) -> None:
        if len(headers) == 1:
            lines_df.select("raw_line").write.text(
                f"{root}/file_no={min(headers)}", "none"
            )
            return
        parts_df = lines_df.select("file_no", "raw_line")
        if not clustered:
            parts_df = cluster_for_write(parts_df, "file_no")
        with small_scans(spark):
            parts_df.write.partitionBy("file_no").text(root, compression="none")

    if mounted_dir := storage.mounted_path(folder):
        with storage.temporary_folder(folder, "_pieces") as staging:
            root = f"{staging.path}/lines"
            write_parts(root)
            _concatenate_parts_in_parallel(
                spark, headers, storage.mounted_path(root), mounted_dir
            )
        return {file_no: f"{path}/whole" for file_no, path in folders.items()}

    write_parts(folder)
    for file_no, path in folders.items():
        part_names = ["header", *storage.names(path)]
        storage.create(f"{path}/header", headers[file_no] + "\n")
        storage.splice([f"{path}/{name}" for name in part_names], f"{path}/whole")
    return {file_no: f"{path}/whole" for file_no, path in folders.items()}


def _concatenate_parts_in_parallel(
    spark: SparkSession, headers: Mapping[int, str], parts_dir: Path, output_dir: Path
) -> None:
    """Create each output file at its final size, then copy parts to their offsets in parallel.

    Task retries are idempotent: they write the same bytes at the same offset.
    """
    copy_specs = []
    for file_no, header in headers.items():
        output_path = output_dir / f"file_no={file_no}" / "whole"
        output_path.parent.mkdir()
        with output_path.open("xb") as file:
            size = file.write(f"{header}\n".encode())
            for part_path in sorted((parts_dir / f"file_no={file_no}").glob("part-*")):
                copy_specs.append((str(part_path), str(output_path), size))
                size += part_path.stat().st_size
            file.truncate(size)

    def copy_part(copy_spec: tuple[str, str, int]) -> None:
        part_path, output_path, offset = copy_spec
        with open(part_path, "rb") as source, open(output_path, "r+b") as target:
            target.seek(offset)
            shutil.copyfileobj(source, target)

    if copy_specs:
        num_tasks = min(len(copy_specs), shuffle_width(spark))
        spark.sparkContext.parallelize(copy_specs, num_tasks).foreach(copy_part)


def _write_files_by_key(
    headers_df: DataFrame, body_df: DataFrame, key: str, folder: str, num_tasks: int
) -> None:
    """Repartition by ``task`` and write one file per key in each task, with the header first."""
    lines_df = body_df.select(key, "task", "line_id", "raw_line").union(
        headers_df.select(key, "task", F.lit(None), "header_line")
    )
    repartitioned_df = lines_df.repartitionById(num_tasks, F.col("task").cast("int"))
    sorted_df = repartitioned_df.sortWithinPartitions(key, "line_id")
    writer = sorted_df.select(key, "raw_line").write.option("maxRecordsPerFile", 0)
    writer.partitionBy(key).text(folder, compression="none")
