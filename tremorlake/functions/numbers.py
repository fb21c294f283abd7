"""Numeric predicates and conversions. Spark sorts NaN above all numbers, so ``NaN > 0`` is true."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, isnan, lit, nanvl, try_divide


def is_finite(column: str) -> Column:
    return F.abs(column) < math.inf


def is_positive(column: str) -> Column:
    return (col(column) > 0) & ~isnan(column)


def is_finite_at_least(column: str, minimum: float) -> Column:
    """Check that a value is finite and at least ``minimum``, as a range for Parquet pushdown."""
    return (col(column) >= minimum) & (col(column) < math.inf)


def nan_to_null(column: str) -> Column:
    return nanvl(column, lit(None))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even, tolerating floating-point error caused by summation order."""
    return bround(F.round(value, 10), decimals)


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return an aggregate expression for the mean of ``value_col`` weighted by ``weight_col``."""
    return try_divide(F.sum(col(value_col) * col(weight_col)), F.sum(weight_col))
