"""Helpers for running vectorised Python in Spark tasks with bounded memory."""

import io
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillroll.scratch import shared_folder
from tillroll.sources.storage import Storage

_SLICE_BYTES = 2 * 1024 * 1024

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute Tillroll to the Python workers so they can import it without installing it."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, module in _iter_modules(files("tillroll"), "tillroll"):
            archive.writestr(name, module.read_bytes())
    shared_dir = shared_folder(spark)
    storage = Storage(spark, shared_dir)
    path = f"{storage.temporary_folder(shared_dir, 'tillroll-code').path}/tillroll-modules.zip"
    storage.create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(storage.uri(path))
    _shipped_contexts.add(spark.sparkContext)


def _iter_modules(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``slice_bytes`` of ``text`` each. Longer texts are not split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, starts = np.unique(np.cumsum(sizes) // slice_bytes, return_index=True)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
