"""Dimension tables with one row per key across all days, unlike the daily gold tables.

Merges read only the given batches and the stored rows for their keys, and write only those keys.
They are idempotent and accept batches in any order or grouping. Each row stores per-batch partial
aggregates in ``parts``, so merging a corrected batch replaces only that batch's entry.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.csv_fields import is_blank
from tillroll.functions.dates import date_constant, interval_since_epoch
from tillroll.functions.money import revenue
from tillroll.operators.batches import split_into_date_ranges, collect_batch_dates
from tillroll.schema import MONEY_TYPE, PURCHASE_SCHEMA, Columns, to_ddl, build_schema
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources import tables
from tillroll.sources.lake import Lake
from tillroll.sources.versioned_table import VersionedTable

PRODUCT_SCHEMA = {
    **build_schema("stock_code", "detail"),
    "current_price": PURCHASE_SCHEMA["unit_price"],
    "first_seen": "timestamp_ntz",
    "last_seen": "timestamp_ntz",
    "units_sold": "bigint",
    "units_returned": "bigint",
}
CUSTOMER_SCHEMA = {
    **build_schema("customer_id", "country"),
    "first_batch": "date",
    "last_batch": "date",
}
INVOICE_HEADER_SCHEMA = {
    **build_schema("invoice_number"),
    "opened_at": "timestamp_ntz",
    "closed_at": "timestamp_ntz",
    "line_count": "bigint",
    "batch_count": "bigint",
    "revenue": MONEY_TYPE,
}


def products_table(lake: Lake) -> VersionedTable:
    return lake.versioned("dimensions/products", PRODUCT_SCHEMA)


def build_product_dimension(lines: DataFrame) -> DataFrame:
    """Return each stock code's most frequent description, latest positive price, dates and units."""
    units = F.col("quantity").cast("long")
    # The first pass aggregates only numbers and timestamps, which Spark can do without sorting.
    grouped = lines.dropna(subset=["stock_code"]).groupBy(
        "stock_code", "detail", "unit_price"
    )
    by_price_df = grouped.agg(
        F.count("*").alias("lines"),
        F.min("invoice_date").alias("first_seen"),
        F.max("invoice_date").alias("last_seen"),
        F.sum(F.greatest(units, F.lit(0))).alias("units_sold"),
        F.sum(F.greatest(-units, F.lit(0))).alias("units_returned"),
    )
    has_valid_price = (F.col("unit_price") > 0) & F.col("last_seen").isNotNull()
    priced_df = by_price_df.withColumn(
        "priced", F.when(has_valid_price, F.struct("last_seen", "unit_price"))
    )
    agg_exprs = [
        F.max("priced").alias("priced"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("units_returned").alias("units_returned"),
    ]
    by_detail_df = priced_df.groupBy("stock_code", "detail").agg(
        F.sum("lines").alias("n"), *agg_exprs
    )
    most_frequent_detail = F.min(
        F.when(~is_blank("detail"), F.struct(-F.col("n"), "detail"))
    )["detail"]
    products_df = by_detail_df.groupBy("stock_code").agg(
        most_frequent_detail.alias("detail"), *agg_exprs
    )
    return products_df.withColumn("current_price", F.col("priced.unit_price")).select(
        *PRODUCT_SCHEMA
    )


def refresh_products(lake: Lake, lines: DataFrame) -> None:
    """Overwrite the products table with the dimension built from ``lines``."""
    products_table(lake).replace(build_product_dimension(lines))


def customers_table(lake: Lake) -> VersionedTable:
    """Return the customers table. ``parts`` holds the latest sale's country and time per batch."""
    return _dimension_table(
        lake, "customers", CUSTOMER_SCHEMA, build_schema("country", "invoice_date")
    )


@scratch_scope()
def merge_customers(
    lake: Lake, lines: DataFrame, batch_dates: Collection[date] = ()
) -> None:
    """Merge complete batches into the customers table.

    A date in ``batch_dates`` with no lines is treated as an empty batch. A customer's country comes
    from their latest sale by event time, not arrival time, so a late-arriving older sale never
    overwrites it. Ties are broken by the later batch, then by the country that sorts first.
    """
    precedence = F.struct(
        F.col("country").isNull(),
        F.col("invoice_date").isNull(),
        -interval_since_epoch("invoice_date"),
        -F.unix_date("batch_date"),
        "country",
    )
    latest_exprs = {
        name: F.min_by(name, precedence).alias(name)
        for name in ("country", "invoice_date")
    }
    partials_df = (
        lines.groupBy("customer_id", "batch_date", "country")
        .agg(F.max("invoice_date").alias("invoice_date"))
        .groupBy("customer_id", "batch_date")
        .agg(*latest_exprs.values())
    )
    agg_exprs = [latest_exprs["country"], F.min("batch_date").alias("first_batch")]
    _merge_partial_aggregates(
        customers_table(lake), partials_df, batch_dates, agg_exprs
    )


def invoice_headers_table(lake: Lake) -> VersionedTable:
    """Return the invoice headers table. ``parts`` holds the header metrics per batch."""
    metrics = ("opened_at", "closed_at", "line_count", "revenue")
    partial_schema = {name: INVOICE_HEADER_SCHEMA[name] for name in metrics}
    return _dimension_table(
        lake, "invoice_headers", INVOICE_HEADER_SCHEMA, partial_schema
    )


@scratch_scope()
def merge_invoice_headers(
    lake: Lake, lines: DataFrame, batch_dates: Collection[date] = ()
) -> None:
    """Merge complete batches into the invoice headers table.

    A date in ``batch_dates`` with no lines is treated as an empty batch.
    """
    partials_df = lines.groupBy("invoice_number", "batch_date").agg(
        F.min("invoice_date").alias("opened_at"),
        F.max("invoice_date").alias("closed_at"),
        F.count("*").alias("line_count"),
        revenue().alias("revenue"),
    )
    agg_exprs = [
        F.min("opened_at").alias("opened_at"),
        F.max("closed_at").alias("closed_at"),
        F.sum("line_count").alias("line_count"),
        F.count("batch_date").alias("batch_count"),
        revenue("revenue").alias("revenue"),
    ]
    _merge_partial_aggregates(
        invoice_headers_table(lake), partials_df, batch_dates, agg_exprs
    )


def _dimension_table(
    lake: Lake, name: str, schema: Columns, partial_schema: Columns
) -> VersionedTable:
    """Return a dimension table keyed on its first column."""
    parts_type = f"array<struct<{to_ddl(build_schema('batch_date') | partial_schema)}>>"
    schema, key = {**schema, "last_batch": "date", "parts": parts_type}, list(schema)[
        :1
    ]
    return lake.versioned(f"dimensions/{name}", schema, key=key, sort_by=key)


def _merge_partial_aggregates(
    table: VersionedTable,
    partials_df: DataFrame,
    batch_dates: Collection[date],
    agg_exprs: list[Column],
) -> None:
    """Replace the partial aggregates for the incoming dates and re-aggregate each affected key.

    This includes keys no longer present in a corrected batch. A key with no partial aggregates left
    is deleted.
    """
    (key,), partials_df = table.key, materialize(partials_df)
    date_literals = list(
        map(date_constant, collect_batch_dates(partials_df, batch_dates))
    )
    if not date_literals:
        return
    # For a new day this filter prunes every stored file. It may also match outdated row versions,
    # but only their keys are used.
    has_replaced_batch = F.exists(
        "parts", lambda part: part["batch_date"].isin(date_literals)
    )
    replaced_df = table.read(
        lambda df: df.filter(
            (F.col("last_batch") >= date_literals[0]) & has_replaced_batch
        )
    )
    incoming_df = partials_df.dropna(subset=[key]).select(
        key, F.struct(*partials_df.drop(key).columns)
    )
    existing_df = table.read_keys(
        incoming_df.select(key).union(replaced_df.select(key))
    )

    retained_parts = F.filter(
        "parts", lambda part: ~part["batch_date"].isin(date_literals)
    )
    # At most one row per key and batch date.
    combined_df = existing_df.select(
        key, F.explode_outer(retained_parts).alias("part")
    ).union(incoming_df)
    aggregated_df = (
        combined_df.select("*", "part.*")
        .groupBy(key)
        .agg(
            *agg_exprs,
            F.max("batch_date").alias("last_batch"),
            F.sort_array(F.collect_list("part")).alias("parts"),
        )
    )
    table.merge(aggregated_df, withdraw=F.col("last_batch").isNull())


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per product, with a single description and the current price."""
    lake = Lake.temporary(spark)
    refresh_products(lake, tables.user_purchase(spark, data_dir))
    return products_table(lake).read()


def customer_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches in two runs and return one row per customer."""
    lake = Lake.temporary(spark)
    for batches_df in split_into_date_ranges(tables.user_purchase(spark, data_dir), 2):
        merge_customers(lake, batches_df)
    return customers_table(lake).read().select(*CUSTOMER_SCHEMA)


def invoice_header_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches in two runs that overlap by one batch and return one row per invoice."""
    lake = Lake.temporary(spark)
    for batches_df in split_into_date_ranges(
        tables.user_purchase(spark, data_dir), 2, overlap=1
    ):
        merge_invoice_headers(lake, batches_df)
    return invoice_headers_table(lake).read().select(*INVOICE_HEADER_SCHEMA)
