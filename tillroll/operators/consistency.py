"""Consistency checks that each key maps to exactly one value (a functional dependency).

Null values are not counted: a key with only nulls violates the rule with a count of 0, while a key
with one distinct value plus nulls passes. Lines with a null key are checked as a single group.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Schema of a stored rule violation.
VIOLATION_SCHEMA = {
    "check_name": "string",
    "key_value": "string",
    "distinct_values": "bigint",
}


@dataclass(frozen=True)
class ConsistencyRule:
    """A rule requiring each ``key`` to map to exactly one ``value``."""

    name: str
    key: str
    value: str

    def violations(
        self, lines: DataFrame, *, within: tuple[str, ...] = (), **extra_aggs: Column
    ) -> DataFrame:
        """Return the keys that violate the rule, with their ``distinct_values`` count.

        The rule is checked separately for each group of the ``within`` columns. ``extra_aggs`` adds
        named aggregates over a key's distinct values. Key-value pairs are deduplicated first, which
        distributes even a heavily skewed key across all tasks.
        """
        pairs = lines.select(*within, self.key, self.value).distinct()
        counts = pairs.groupBy(*within, self.key).agg(
            F.count(self.value).alias("distinct_values"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        return counts.filter(is_violation())


def is_violation() -> Column:
    return F.col("distinct_values") != 1


ONE_TIME_PER_INVOICE = ConsistencyRule(
    "invoice_date", key="invoice_number", value="invoice_date"
)
ONE_DETAIL_PER_CODE = ConsistencyRule("stock_detail", key="stock_code", value="detail")
RULES = (ONE_TIME_PER_INVOICE, ONE_DETAIL_PER_CODE)
