"""Create the purchase table in the catalog and bulk load CSV exports into it.

The table's files also record each row's source export. Load state is therefore derived from the
data itself and cannot get out of sync with it after a failure.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.errors import TableConflictError
from tillroll.operators import exports
from tillroll.schema import PURCHASE_SCHEMA, TEXT_WIDTHS, to_ddl
from tillroll.scratch import materialize, create_scratch_folder
from tillroll.sources import tables
from tillroll.sources.archive import restore_exports
from tillroll.sources.export_folder import read_export_lines
from tillroll.sources.storage import Storage

PURCHASE_TABLE = "retail.user_purchase"

# Table property that marks a trial load table, whose files are temporary.
_TRIAL_TABLE_PROPERTY = "tillroll.trial"


def create_purchase_table(
    spark: SparkSession, location: str, table: str = PURCHASE_TABLE
) -> None:
    """Create ``table`` as an external Parquet table at ``location``, and its namespace, if missing.

    An existing trial table is dropped first. Raises ``TableConflictError`` if a non-trial table
    with this name exists at a different location.
    """
    storage = Storage(spark, location)
    if _is_trial_table(spark, table):
        spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})
    if spark.catalog.tableExists(table):
        if (existing_location := _get_table_location(spark, table)) != unquote(
            storage.uri(location)
        ):
            raise TableConflictError(
                f"{table} is stored in {existing_location}, not in {location}"
            )
        return
    namespace, _, _ = table.rpartition(".")
    if namespace:
        spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace}
        )
    columns = {
        **PURCHASE_SCHEMA,
        **{name: f"varchar({width})" for name, width in TEXT_WIDTHS.items()},
    }
    storage.make_folder(location)
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:table) ({to_ddl(columns)}) USING parquet LOCATION :location",
        {"table": table, "location": unquote(storage.uri(location))},
    )


def load_exports(
    spark: SparkSession, folder: str, table: str = PURCHASE_TABLE
) -> DataFrame:
    """Append to the table every export in the folder whose records are all valid.

    All files are parsed once into a staging table and validated before any row is visible.
    Returns the rejected exports, each with its first error and the offending line. An export whose
    name is already in the table is rejected as ``already_loaded``, so reruns are idempotent.
    """
    return load_validated_records(_stage_and_validate_exports(spark, folder), table)


def load_validated_records(validated_df: DataFrame, table: str) -> DataFrame:
    """Like ``load_exports``, but for materialized records in ``exports.mark_records`` format."""
    if _is_trial_table(validated_df.sparkSession, table):
        raise TableConflictError(
            f"{table} is a trial in temporary storage; create it anew first"
        )
    return _load_valid_exports(validated_df, table)


def _stage_and_validate_exports(spark: SparkSession, folder: str) -> DataFrame:
    staged_df = materialize(exports.parse_exports(read_export_lines(spark, folder)))
    return exports.mark_records(staged_df, "part")


def _load_valid_exports(validated_df: DataFrame, table: str) -> DataFrame:
    spark = validated_df.sparkSession
    location = _get_table_location(spark, table)
    loaded_df = spark.read.schema("export_name string").parquet(location).distinct()
    duplicate_df = (
        validated_df.select("export_name")
        .distinct()
        .join(loaded_df, "export_name", "left_semi")
    )
    invalid_df = exports.find_rejected_exports(validated_df).join(
        loaded_df, "export_name", "left_anti"
    )
    duplicate_df = duplicate_df.withColumns(
        {"bad_records": F.lit(0), "fault": F.lit("already_loaded")}
    )
    rejected_df = materialize(
        invalid_df.unionByName(duplicate_df, allowMissingColumns=True)
    )
    exports.get_accepted_records(validated_df, rejected_df).write.mode(
        "append"
    ).parquet(location)
    spark.catalog.refreshTable(table)
    return rejected_df


def _is_trial_table(spark: SparkSession, table: str) -> bool:
    if not spark.catalog.tableExists(table):
        return False
    properties_df = spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:table)", {"table": table})
    return _TRIAL_TABLE_PROPERTY in dict(properties_df.collect())


def _get_table_location(spark: SparkSession, table: str) -> str:
    metadata_df = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": table}
    )
    location = next(
        value for name, value, _ in metadata_df.collect() if name == "Location"
    )
    return unquote(Storage(spark, location).uri(location))


def typed_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived exports into a new trial ``retail.user_purchase`` table and return it."""
    folder = create_scratch_folder(spark, "bulk-load")
    create_purchase_table(spark, f"{folder}/user_purchase")
    spark.sql(
        f"ALTER TABLE {PURCHASE_TABLE} SET TBLPROPERTIES ('{_TRIAL_TABLE_PROPERTY}' = 'true')"
    )
    validated_df = _stage_and_validate_exports(
        spark, restore_exports(tables.export_lines(spark, data_dir))
    )
    _load_valid_exports(validated_df, PURCHASE_TABLE).write.json(f"{folder}/refused")
    return spark.table(PURCHASE_TABLE)


def bulk_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dry-run report of whether each archived export would load, with any errors."""
    parsed_df = exports.parse_exports(tables.export_lines(spark, data_dir))
    return exports.summarize_validation(exports.mark_records(parsed_df))
