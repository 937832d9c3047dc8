"""Array expressions that scale to texts with a very large number of lines or matches."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    get,
    lit,
    log2,
    reverse,
    sequence,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` references it for every element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of `values` in O(log n) passes (Hillis and Steele, 1986)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = _power_of_two(step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(values, lambda array: aggregate(_log2_steps(array), array, scan_step))


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether an ascending array contains `value` using binary search. A null array yields false."""

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            probe = index + _power_of_two(step)
            return when(get(sorted_array, probe) <= target, probe).otherwise(index)

        return get(
            sorted_array, aggregate(reverse(_log2_steps(sorted_array)), lit(0), advance)
        ).eqNullSafe(target)

    return let(value, binary_search)


def _log2_steps(array: Column) -> Column:
    return sequence(lit(0), log2(array_size(array) + 1).cast("int"))


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1), exponent)
