"""Numeric column expressions shared across operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this tolerance are treated as floating-point noise.
EPSILON = 1e-9


def as_column(value: str | Column) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def null_to_zero(value: str | Column) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(as_column(value), F.lit(0))


def total(value: str | Column) -> Column:
    """Sum a group's values, returning 0 if there are no non-null values."""
    return null_to_zero(F.sum(value))


def clip_negative(value: str | Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(as_column(value) < 0, 0.0).otherwise(as_column(value))


def log_units(units: str | Column) -> Column:
    """Compute ``ln(1 + units)``, clipping negative units (product returns) to 0."""
    return F.log1p(clip_negative(units))


def ratio(numerator: Column, denominator: str | Column) -> Column:
    """Divide two columns, returning null where the denominator is within ``EPSILON`` of 0."""
    return F.when(F.abs(denominator) > EPSILON, F.try_divide(numerator, denominator))


def relative_change(value: str, base: str) -> Column:
    """Return ``(value - base) / base``, or null where the base is within ``EPSILON`` of 0."""
    return ratio(F.col(value) - F.col(base), base)


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant (where ``corr`` fails)."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
