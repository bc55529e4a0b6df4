"""Array column expressions with no built-in Spark equivalent."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    element_at,
    lit,
    sequence,
    size,
    transform,
)

_BLOCK_SIZE = 256


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often it is referenced, even inside lambdas."""
    return transform(F.array(value), lambda x: func(x))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the running totals of an integer array with a leading zero, so element i aggregates values before index i.

    Appending to an array copies it, so totals are accumulated in blocks and appended one block at a time.
    """

    def append_value(acc: Column, value: Column) -> Column:
        return concat(acc, F.array(combine(element_at(acc, -1), value)))

    def scan_array(array: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            block = aggregate(
                F.slice(array, start, _BLOCK_SIZE),
                F.array(element_at(acc, -1)),
                append_value,
            )
            return concat(acc, F.slice(block, 2, _BLOCK_SIZE))

        block_starts = sequence(lit(1), size(array) + 1, lit(_BLOCK_SIZE))
        return aggregate(block_starts, F.array(lit(0).cast("long")), append_block)

    return let(values, scan_array)
