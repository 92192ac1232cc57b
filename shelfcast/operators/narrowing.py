"""Downcasting of numeric columns to smaller data types."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Signed integer types from the smallest to the largest, with their widths in bits.
INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}

Bounds = Mapping[str, tuple[float | None, float | None]]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def compute_value_bounds(df: DataFrame, columns: Sequence[str]) -> Bounds:
    """Compute each column's min and max in a single scan. Both are None if it has no non-null values."""
    if not columns:
        return {}
    bounds_row = df.agg(
        *[F.struct(F.min(name), F.max(name)) for name in columns]
    ).first()
    return {name: tuple(min_max) for name, min_max in zip(columns, bounds_row)}


def downcast_numeric_types(
    df: DataFrame, exclude: Collection[str] = (), bounds: Bounds | None = None
) -> DataFrame:
    """Cast integers to the smallest type that fits every value, and doubles to ``float``.

    Pass precomputed ``bounds`` to avoid a scan.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in exclude}
    integer_columns = [name for name, dtype in dtypes.items() if dtype in INTEGER_BITS]
    bounds = bounds or compute_value_bounds(df, integer_columns)
    target_types = {
        name: _smallest_integer_type(*bounds[name]) for name in integer_columns
    }
    target_types |= {
        name: "float" for name, dtype in dtypes.items() if dtype == "double"
    }
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in target_types.items()}
    )


def _smallest_integer_type(low: int | None, high: int | None) -> str:
    limits = {dtype: 2 ** (bits - 1) for dtype, bits in INTEGER_BITS.items()}
    return next(
        dtype
        for dtype, limit in limits.items()
        if low is None or -limit <= low <= high < limit
    )
