"""Table locations for the data lake's daily bronze, silver and gold layers."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from tillroll import schema
from tillroll.schema import Columns
from tillroll.scratch import create_scratch_folder
from tillroll.sources.partitioned_table import PartitionedTable
from tillroll.sources.versioned_table import VersionedTable


@dataclass(frozen=True)
class Lake:
    """A root folder for the bronze, silver and gold layers, on any Spark-accessible storage."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty lake for temporary results in the cluster's shared scratch folder."""
        return cls(spark, create_scratch_folder(spark, "lake"))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def partitioned(
        self,
        name: str,
        columns: Columns,
        by: str = "batch_date",
        codec: str | None = None,
    ) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path(name), columns, by, codec)

    def versioned(
        self, name: str, columns: Columns, **layout_options
    ) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), columns, **layout_options)

    @property
    def bronze(self) -> PartitionedTable:
        """All raw lines from each daily file."""
        return self.partitioned("bronze/purchases", schema.BRONZE_SCHEMA)

    @property
    def silver(self) -> PartitionedTable:
        """All records, typed and enriched with line total and weekday."""
        return self.partitioned("silver/purchases", schema.SILVER_SCHEMA, codec="zstd")

    @property
    def sales(self) -> PartitionedTable:
        # The fact table is mostly hexadecimal IDs, which Snappy cannot compress.
        return self.partitioned("gold/sales", schema.SALES_SCHEMA, codec="zstd")

    @property
    def invoices(self) -> PartitionedTable:
        return self.partitioned("gold/invoices", schema.INVOICES_SCHEMA)

    @property
    def customers(self) -> PartitionedTable:
        return self.partitioned("gold/customers", schema.CUSTOMERS_SCHEMA)

    @property
    def gold(self) -> dict[str, PartitionedTable]:
        """The fact table and both dimension tables, keyed by name."""
        return {
            "sales": self.sales,
            "invoices": self.invoices,
            "customers": self.customers,
        }
