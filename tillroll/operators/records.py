"""Parse raw lines into typed purchase lines.

Fields of landed files are mapped by header name, so column order does not matter; fields of
exports are mapped by position. Permissive parsing turns unparseable values into nulls, while
strict parsing reports each record's first validation error in ``fault``.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv_fields import field_at, parse_header, is_blank, split_fields
from tillroll.functions.values import cast_to_declared_type, whole_number
from tillroll.schema import DERIVED_SCHEMA, PURCHASE_SCHEMA, SILVER_SCHEMA, TEXT_WIDTHS

_MISSING_INDEX = -1
_FILE_KEY_COLUMNS = ("batch_date", "upload_id", "header_of")


def filter_data_records(lines: DataFrame) -> DataFrame:
    """Drop blank lines and one header per file from bronze lines.

    A header repeated later in its file is kept as a malformed record. The input is scanned twice,
    which is cheap for Parquet because one scan only looks for headers.
    A null line is a record whose text was removed, and is returned as an empty string.
    """
    matches_header = F.col("header_of").isNotNull()
    data_lines = lines.filter(~matches_header).withColumn("copies", F.lit(1))
    repeated_headers = (
        lines.filter(matches_header)
        .groupBy(*(name for name in _FILE_KEY_COLUMNS if name in lines.columns))
        .agg(F.first(F.struct("*")).alias("line"), F.count("*").alias("count"))
        .select("line.*", (F.col("count") - 1).cast("int").alias("copies"))
    )
    with_counts = data_lines.unionByName(repeated_headers).filter(
        ~is_blank("raw_line").eqNullSafe(True)
    )
    expanded = with_counts.withColumn(
        "copies", F.explode(F.array_repeat(F.lit(0), "copies"))
    )
    return expanded.drop("header_of", "copies").fillna("", "raw_line")


def extra_names(header_line: str) -> list[str]:
    """Return the header's column names outside the purchase and derived schemas, in order."""
    names = dict.fromkeys(parse_header(header_line))
    return [
        name
        for name in names
        if name and name not in PURCHASE_SCHEMA and name not in DERIVED_SCHEMA
    ]


def bind_by_name(records: DataFrame, header_lines: Collection[str]) -> DataFrame:
    """Use each row's header to add the purchase columns as strings, ``row_index`` and ``extras``.

    ``header_lines`` lists the headers in the input. For duplicate column names, the first is used.
    ``row_index`` is an unnamed first column. ``extras`` maps additional columns to their raw text,
    so batches with different columns can share one schema; it is null for files without any.
    """

    def get_positions(names: list[str]) -> list[int]:
        positions = [
            names.index(name) if name in names else _MISSING_INDEX
            for name in PURCHASE_SCHEMA
        ]
        return [*positions, 0 if names[:1] == [""] else _MISSING_INDEX]

    with_fields = records.withColumns(
        {
            "fields": split_fields(F.col("raw_line")),
            "positions": _lookup_by_header(header_lines, get_positions),
        }
    )
    raw_columns = {
        name: field_at("fields", F.col("positions")[index])
        for index, name in enumerate([*PURCHASE_SCHEMA, "row_index"])
    }
    return with_fields.withColumns(
        raw_columns | {"extras": _extra_fields(header_lines)}
    ).drop("positions")


def _extra_fields(header_lines: Collection[str]) -> Column:
    extras = F.lit(None).cast(SILVER_SCHEMA["extras"])
    for header_line in sorted(filter(extra_names, set(header_lines))):
        names = parse_header(header_line)
        entries = [
            part
            for name in extra_names(header_line)
            for part in (F.lit(name), field_at("fields", names.index(name)))
        ]
        has_header = F.col("header_line") == header_line
        extras = F.when(has_header, F.create_map(*entries)).otherwise(extras)
    return extras


def parse_permissive(records: DataFrame, header_lines: Collection[str]) -> DataFrame:
    """Parse landed records without dropping any or enforcing string length limits."""
    typed_columns = {
        name: cast_to_declared_type(name, F.col(name), loose=True)
        for name in PURCHASE_SCHEMA
    }
    typed_columns["row_index"] = whole_number(F.col("row_index"), loose=True)
    return bind_by_name(records, header_lines).withColumns(typed_columns).drop("fields")


def parse_strict(records: DataFrame, header_lines: Collection[str]) -> DataFrame:
    """Parse and validate landed records, adding a ``fault`` column that is null for valid ones."""
    has_required_columns = _lookup_by_header(
        header_lines, lambda names: set(PURCHASE_SCHEMA) <= set(names)
    )
    field_count_fault = _field_count_error(_lookup_by_header(header_lines, len))
    structural_fault = F.when(has_required_columns, field_count_fault).otherwise(
        "header"
    )
    validated = _cast_and_validate(
        bind_by_name(records, header_lines), structural_fault
    )
    return validated.withColumn(
        "row_index", whole_number(F.col("row_index"), loose=True)
    )


def parse_by_position(lines: DataFrame) -> DataFrame:
    """Parse lines whose fields are in purchase schema order, adding a ``fault`` column."""
    with_fields = lines.withColumn("fields", split_fields(F.col("raw_line")))
    raw_columns = {
        name: field_at("fields", position)
        for position, name in enumerate(PURCHASE_SCHEMA)
    }
    return _cast_and_validate(
        with_fields.withColumns(raw_columns), _field_count_error(len(PURCHASE_SCHEMA))
    )


def parse_split_fields(records: DataFrame, fields: Column) -> DataFrame:
    """Parse pre-split fields like ``parse_by_position``, without treating empty strings as null."""
    raw_columns = {
        name: F.get("fields", position) for position, name in enumerate(PURCHASE_SCHEMA)
    }
    with_fields = records.withColumn("fields", fields)
    return _cast_and_validate(
        with_fields.withColumns(raw_columns), _field_count_error(len(PURCHASE_SCHEMA))
    )


def _field_count_error(expected: Column | int) -> Column:
    return F.when(F.size("fields") != expected, "field_count")


def _cast_and_validate(records: DataFrame, structural_fault: Column) -> DataFrame:
    """Cast the columns and set ``fault`` to the structural fault, else the first invalid column."""
    typed_columns = {
        f"{name}_value": cast_to_declared_type(name, F.col(name))
        for name in PURCHASE_SCHEMA
    }

    def is_invalid(name: str) -> Column:
        if name in TEXT_WIDTHS:
            return F.length(name) > TEXT_WIDTHS[name]
        return F.col(name).isNotNull() & F.col(f"{name}_value").isNull()

    fault = F.coalesce(
        structural_fault, *(F.when(is_invalid(name), name) for name in PURCHASE_SCHEMA)
    )
    validated = (
        records.withColumns(typed_columns)
        .withColumn("fault", fault)
        .drop("fields", *PURCHASE_SCHEMA)
    )
    return validated.withColumnsRenamed(
        {f"{name}_value": name for name in PURCHASE_SCHEMA}
    )


def _lookup_by_header(
    header_lines: Collection[str], value_fn: Callable[[list[str]], object]
) -> Column:
    """Return the result of ``value_fn`` for the column names in each row's ``header_line``.

    A map lookup keeps the generated code small regardless of the number of headers.
    """
    headers = sorted({"", *header_lines})
    values = [value_fn(parse_header(header_line)) for header_line in headers]
    return F.map_from_arrays(F.lit(headers), F.lit(values))[F.col("header_line")]
