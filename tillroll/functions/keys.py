"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType


def random_uuid() -> Column:
    """Generate a random UUID for each row as a 36-character lowercase string."""
    return F.uuid()


def content_digest(schema: StructType) -> Column:
    """Hash the schema's columns with SHA-256 and return the first 128 bits as a hex string.

    Each value is prefixed with its column name and byte length, so nulls differ from empty strings
    and field boundaries are unambiguous. Reordering columns or adding null columns does not change
    the hash.
    """
    parts = []
    for name in sorted(schema.names):
        is_map = isinstance(schema[name].dataType, MapType)
        text = F.to_json(name) if is_map else F.col(name).cast("string")
        parts.append(
            F.concat(F.lit(f"{name}:"), F.octet_length(text), F.lit(":"), text)
        )
    return F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 32)
