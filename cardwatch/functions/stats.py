"""Aggregate expressions whose results do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact scale for money sums: amounts carry at most this many decimals.
MONEY_DECIMAL = "decimal(28,8)"


def exact_mean(col: str) -> Column:
    """Mean of a money column from an exact decimal sum and one division.

    Summing doubles in partition order gives results that change with the
    partitioning; the decimal sum is associative, so the mean is the same on
    any cluster layout.
    """
    total = F.sum(F.col(col).cast(MONEY_DECIMAL)).cast("double")
    return total / F.count(col).cast("double")
