"""Streaming deduplication across micro-batches."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_CHUNK_BYTES = 32 * 1024 * 1024


def deduplicate_stream(stream: DataFrame, chunk_bytes: int = _CHUNK_BYTES) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike a batch ``distinct``, a streaming ``dropDuplicates`` does no map-side aggregation and
    would shuffle every duplicate of a hot key to the one task that holds its state. To limit this
    skew, each task first deduplicates its input locally in chunks of ``chunk_bytes``.
    """

    def deduplicate_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(chunk)
        return (
            table.group_by(table.column_names, use_threads=False)
            .aggregate([])
            .to_batches()
        )

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, buffered_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield from deduplicate_chunk(chunk)
                chunk, buffered_bytes = [], 0
        if chunk:
            yield from deduplicate_chunk(chunk)

    return stream.mapInArrow(deduplicate_locally, stream.schema).dropDuplicates()
