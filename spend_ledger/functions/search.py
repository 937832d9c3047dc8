"""Binary search as a column expression, for as-of lookups without a join."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    lit,
    transform,
    try_element_at,
    when,
)


def count_at_most(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count elements <= `value` in an ascending array of at most `max_size` elements. Returns 0 for null input."""
    strides = lit(
        [2**power for power in reversed(range(max(max_size, 1).bit_length()))]
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return when(
                try_element_at(sorted_array, next_index) <= target, next_index
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    # Wrap the value in an array so it is evaluated once instead of at every step.
    return get(transform(array(value), binary_search), 0)
