"""Daily job with schema inference, floating-point amounts and CSV output.

Use this for files that have no agreed schema yet. Bronze is read twice: once to infer the types
and once to cast the values. Types can change between days, so each day is written by a separate
job. ``quality.schema_drift`` reports those changes, and ``quality.reconciliation`` measures the
floating-point error.
"""

from collections.abc import Collection
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cluster import run_concurrently, create_small_df
from tillroll.functions.csv_fields import Escape, field_at, parse_header, split_fields
from tillroll.functions.dates import date_constant, day_of_week
from tillroll.functions.money import line_total, revenue
from tillroll.functions.values import (
    YEAR_FIRST_DATE_PATTERN,
    parse_double,
    matches_pattern,
)
from tillroll.operators.inference import infer_types
from tillroll.operators.records import filter_data_records
from tillroll.operators.star import build_star_schema
from tillroll.plans.bronze import ingest, read_stored_headers
from tillroll.plans.gold import BUSINESS_KEYS
from tillroll.schema import DERIVED_SCHEMA, MONEY_TYPE, PURCHASE_SCHEMA
from tillroll.sources.archive import restore_landing
from tillroll.sources.csv_files import read_csv, write_csv
from tillroll.sources.lake import Lake
from tillroll.sources.landing import (
    LandingFolder,
    format_date_stamp,
    format_upload_name,
)

_OPTIONAL_TIME_PATTERN = r"(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?"


def run_batch_inferred(
    spark: SparkSession,
    landing: str,
    lake: str,
    batch_date: date,
    *,
    escape: Escape = '"',
    single_file: bool = False,
) -> None:
    """Ingest one day's file into bronze, then write silver and gold CSV with inferred types.

    Pass a backslash as ``escape`` for a file that was written with Spark's default quoting.
    """
    target_lake = Lake(spark, lake)
    ingest(LandingFolder(spark, landing), target_lake, [batch_date])
    silver_by_date = write_silver_csv(
        target_lake, [batch_date], escape=escape, single_file=single_file
    )
    write_gold_csv(
        target_lake, batch_date, silver_by_date[batch_date], single_file=single_file
    )


def write_silver_csv(
    lake: Lake,
    batch_dates: Collection[date],
    *,
    escape: Escape = '"',
    single_file: bool = False,
) -> dict[date, DataFrame]:
    """Overwrite each date's ``silver/csv/<file name>`` from bronze and read it back.

    The output has all source columns plus the two derived columns. The landed file is not needed.
    """
    headers = read_stored_headers(lake, batch_dates)
    type_rows = infer_types(lake.bronze.read(batch_dates), escape).collect()
    inferred_types = {
        (batch_date, index): dtype for batch_date, index, dtype in type_rows
    }
    fields = split_fields(F.col("raw_line"), escape).alias("fields")
    build_columns_cached = cache(_build_silver_columns)

    def write_batch(batch_date: date) -> DataFrame:
        names = tuple(parse_header(headers[batch_date]))
        dtypes = tuple(
            inferred_types.get((batch_date, index), "string")
            for index in range(len(names))
        )
        fields_df = filter_data_records(lake.bronze.read([batch_date])).select(fields)
        path = lake.path(f"silver/csv/{format_upload_name(batch_date)}")
        return _write_and_read_csv(
            fields_df.select(*build_columns_cached(names, dtypes)), path, single_file
        )

    return dict(
        zip(headers, run_concurrently(lake.spark, write_batch, headers), strict=True)
    )


def write_gold_csv(
    lake: Lake, batch_date: date, silver: DataFrame, *, single_file: bool = False
) -> dict[str, DataFrame]:
    """Overwrite ``gold/csv/<table>_<ddMMyyyy>.csv`` for the three tables and read them back."""
    gold_tables = build_star_schema(silver)

    def write_table(name: str) -> DataFrame:
        path = lake.path(f"gold/csv/{name}_{format_date_stamp(batch_date)}.csv")
        return _write_and_read_csv(gold_tables[name], path, single_file)

    return dict(
        zip(
            gold_tables,
            run_concurrently(lake.spark, write_table, gold_tables),
            strict=True,
        )
    )


def _build_silver_columns(
    header: tuple[str, ...], dtypes: tuple[str, ...]
) -> list[Column]:
    """Build the source columns, nulls for missing purchase columns, the total and the weekday."""
    raw_columns = {
        name: field_at("fields", index)
        for index, name in enumerate(_resolve_column_names(header))
    }
    # Point-of-sale timestamps have no time zone, so session DST transitions must not shift them.
    typed_columns = [
        value.try_cast("timestamp_ntz" if dtype == "timestamp" else dtype).alias(name)
        for (name, value), dtype in zip(raw_columns.items(), dtypes, strict=True)
    ]
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in PURCHASE_SCHEMA
        if name not in raw_columns
    }
    raw_columns |= missing_columns
    total = line_total(
        parse_double(raw_columns["quantity"]), parse_double(raw_columns["unit_price"])
    )
    has_date_format = matches_pattern(
        raw_columns["invoice_date"], YEAR_FIRST_DATE_PATTERN + _OPTIONAL_TIME_PATTERN
    )
    invoice_ts = F.when(
        has_date_format, raw_columns["invoice_date"].try_cast("timestamp_ntz")
    )
    return [
        *typed_columns,
        *(value.alias(name) for name, value in missing_columns.items()),
        total.alias("total_amount"),
        day_of_week(invoice_ts).alias("day_of_week"),
    ]


def _resolve_column_names(header: tuple[str, ...]) -> list[str]:
    """Return unique column names. Each purchase column maps to its first exact header match."""
    names = []
    reserved_names = {*PURCHASE_SCHEMA, *DERIVED_SCHEMA}
    for index, name in enumerate(header):
        if name not in PURCHASE_SCHEMA or name in names:
            name = name or f"_c{index}"
            while name.lower() in reserved_names:
                name += f"_{index}"
        names.append(name)
        reserved_names.add(name.lower())
    return names


def _write_and_read_csv(df: DataFrame, path: str, single_file: bool) -> DataFrame:
    write_csv(df, path, single_file=single_file)
    return read_csv(df.sparkSession, path, df.schema)


def _build_all_silver_csv(
    spark: SparkSession, data_dir: str
) -> tuple[Lake, dict[date, DataFrame]]:
    landing = restore_landing(spark, data_dir)
    lake = Lake.temporary(spark)
    return lake, write_silver_csv(lake, ingest(landing, lake, landing.batch_dates()))


def silver_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all landed batches as silver CSV; return quantity, price, total and weekday by line."""
    numeric_columns = dict.fromkeys(("quantity", "unit_price"), "string")
    columns = {**numeric_columns, "total_amount": "double", "day_of_week": "int"}
    daily_dfs = (
        silver.selectExpr(
            f"DATE '{day}'", *(f"{dtype}({name})" for name, dtype in columns.items())
        )
        for day, silver in _build_all_silver_csv(spark, data_dir)[1].items()
    )
    lines = reduce(
        DataFrame.union,
        daily_dfs,
        create_small_df(spark, [], {"batch_date": "date", **columns}),
    )
    return lines.withColumns(
        {name: parse_double(F.col(name)) for name in numeric_columns}
    )


def gold_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all landed batches as silver and gold CSV; summarise the three gold tables by date."""
    lake, silver_by_date = _build_all_silver_csv(spark, data_dir)

    def publish_batch(day: date) -> list[DataFrame]:
        return [
            df.select(
                date_constant(day),
                F.lit(name),
                F.lit(True),
                F.col(BUSINESS_KEYS[name]).cast("string"),
                (
                    F.col("total_amount").try_cast(MONEY_TYPE)
                    if name == "sales"
                    else F.lit(None)
                ),
            )
            for name, df in write_gold_csv(lake, day, silver_by_date[day]).items()
        ]

    group_columns = {"batch_date": "date", "gold_table": "string"}
    placeholders = create_small_df(
        spark,
        [
            (day, name, False, None, None)
            for day in silver_by_date
            for name in BUSINESS_KEYS
        ],
        {
            **group_columns,
            "is_stored": "boolean",
            "key": "string",
            "amount": MONEY_TYPE,
        },
    )
    gold_dfs = (
        df
        for batch_dfs in run_concurrently(spark, publish_batch, silver_by_date)
        for df in batch_dfs
    )
    return (
        reduce(DataFrame.union, gold_dfs, placeholders)
        .groupBy(*group_columns)
        .agg(
            F.count_if("is_stored").alias("row_count"),
            F.count_distinct("key").alias("key_count"),
            F.when(F.col("gold_table") == "sales", revenue("amount")).alias("revenue"),
        )
    )
