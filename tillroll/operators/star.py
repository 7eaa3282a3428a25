"""Silver enrichment and the gold star schema.

No data cleaning is applied: duplicates, returns, zero prices and guest lines all reach gold.
``batch_date`` is preserved when present, so each daily batch is self-contained.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of_week
from tillroll.functions.keys import content_digest, random_uuid
from tillroll.functions.money import line_total
from tillroll.operators.skew import expand_row_counts
from tillroll.schema import (
    CUSTOMERS_SCHEMA,
    INVOICES_SCHEMA,
    PURCHASE_SCHEMA,
    Columns,
    require_columns,
)
from tillroll.scratch import materialize
from tillroll.sources.layout import small_tasks

SalesKeyStrategy = Literal["random", "stable"]

# The declared and inferred column names of a file's unnamed row index.
_ROW_INDEX_COLUMNS = ("row_index", "_c0")
_DIMENSION_ATTRIBUTES = ("invoice_date", "country", "day_of_week")


def enrich(lines: DataFrame) -> DataFrame:
    """Append ``total_amount`` and ``day_of_week`` for silver, keeping all rows and columns."""
    require_columns(lines, ("quantity", "unit_price", "invoice_date"), "silver")
    with_total = lines.withColumn("total_amount", line_total())
    return with_total.withColumn("day_of_week", day_of_week("invoice_date"))


def sales(silver: DataFrame, key: SalesKeyStrategy = "random") -> DataFrame:
    """Build the fact table: one row per line, with a surrogate ``id`` and no dimension attributes.

    A ``random`` id is a UUID and needs no shuffle. A ``stable`` id is the row's digest plus its
    sequence number among duplicates, so it survives reruns and additions to the batch. Duplicate
    counts are computed eagerly and materialized in scratch space.
    """
    _require_silver_columns(silver)
    facts = silver.drop("id", *_ROW_INDEX_COLUMNS, *_DIMENSION_ATTRIBUTES)
    if key == "random":
        return facts.select(random_uuid().alias("id"), "*")
    if key != "stable":
        raise ValueError(f"a sales key is 'random' or 'stable', not {key!r}")
    # Nearly all lines are distinct, so each aggregation task holds its entire input.
    with small_tasks(silver):
        row_counts = materialize(facts.groupBy(*facts.columns).count())
    expanded = expand_row_counts(
        row_counts.withColumn("id", content_digest(facts.schema))
    )
    return expanded.select(F.concat_ws("-", "id", "copy").alias("id"), *facts.columns)


def invoices(silver: DataFrame) -> DataFrame:
    """Build the invoice dimension. An invoice number gets one row per distinct timestamp."""
    return _build_dimension(silver, INVOICES_SCHEMA)


def customers(silver: DataFrame) -> DataFrame:
    """Return distinct customer and country pairs. Guests get one null-customer row per country."""
    return _build_dimension(silver, CUSTOMERS_SCHEMA)


def build_star_schema(
    silver: DataFrame, key: SalesKeyStrategy = "random"
) -> dict[str, DataFrame]:
    """Return the three gold tables, keyed by name."""
    return {
        "sales": sales(silver, key),
        "invoices": invoices(silver),
        "customers": customers(silver),
    }


def _build_dimension(silver: DataFrame, columns: Columns) -> DataFrame:
    _require_silver_columns(silver)
    return silver.select(
        *(name for name in columns if name in silver.columns)
    ).distinct()


def _require_silver_columns(df: DataFrame) -> None:
    require_columns(df, (*PURCHASE_SCHEMA, "total_amount", "day_of_week"), "gold")
