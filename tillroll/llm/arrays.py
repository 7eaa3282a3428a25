"""Building blocks for array expressions that must stay fast on very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for every element, and the optimiser may
    inline a column's expression into the lambda.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(items: Column, value_fn: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum the integer results of applying ``value_fn`` to each array element."""
    return F.aggregate(items, F.lit(0).cast("long"), lambda acc, x: acc + value_fn(x))


def running_totals(amounts: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so the sums are computed in blocks of about sqrt(n) elements,
    where n is the array length.
    """

    def prefix_sums(values: Column, initial: Column) -> Column:
        def append_sum(acc: Column, x: Column) -> Column:
            return F.array_append(acc, F.element_at(acc, -1) + x)

        return F.aggregate(values, F.array(initial.cast("long")), append_sum)

    def split_into_blocks(values: Column) -> Column:
        block_size = F.sqrt(F.size(values)).cast("int") + 1
        block_starts = F.sequence(F.lit(1), F.size(values) + 1, block_size)
        return F.transform(
            block_starts, lambda start: F.slice(values, start, block_size)
        )

    def accumulate_blocks(blocks: Column) -> Column:
        offsets = prefix_sums(F.transform(blocks, lambda block: total(block)), F.lit(0))
        return F.flatten(
            F.zip_with(
                blocks,
                F.slice(offsets, 1, F.size(blocks)),
                lambda block, offset: F.slice(
                    prefix_sums(block, offset), 2, F.size(block)
                ),
            )
        )

    return let(let(amounts, split_into_blocks), accumulate_blocks)
