"""Search functions for array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array using binary search."""
    highest_bit = F.log2(F.greatest(F.size(sorted_array), F.lit(1)) + 0.5).cast("int")

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)
