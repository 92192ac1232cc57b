"""Tail probabilities for significance tests, which Spark does not provide natively."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTINUED_FRACTION_TERMS = 200

# At or above this threshold, Stirling's series is more accurate than subtracting two log-gamma values.
_STIRLING_THRESHOLD = 1000


def f_upper_tail(
    statistic: Column, df_numerator: Column, df_denominator: Column
) -> Column:
    """Return the upper-tail probability of an F statistic, or null if the statistic is null."""

    @F.pandas_udf("double")
    def f_tail_udf(f: pd.Series, df1: pd.Series, df2: pd.Series) -> pd.Series:
        is_valid = f.notna() & (df1 > 0) & (df2 > 0)
        probability = _f_tail(
            f[is_valid].to_numpy(), df1[is_valid].to_numpy(), df2[is_valid].to_numpy()
        )
        return pd.Series(probability, index=f.index[is_valid], dtype=float).reindex(
            f.index
        )

    return f_tail_udf(
        *(
            argument.cast("double")
            for argument in (statistic, df_numerator, df_denominator)
        )
    )


def t_two_sided(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic, using the F distribution of its square."""
    return f_upper_tail(statistic * statistic, F.lit(1), degrees_of_freedom)


def _f_tail(f: np.ndarray, df1: np.ndarray, df2: np.ndarray) -> np.ndarray:
    x = df2 / (df2 + df1 * f)
    one_minus_x = df1 * f / (df2 + df1 * f)
    a, b = df2 / 2, df1 / 2
    # The continued fraction converges quickly below the mean; use the symmetry relation above it.
    use_direct = x < (a + 1) / (a + b + 2)
    beta_cdf = _incomplete_beta(
        *np.where(use_direct, [a, b, x, one_minus_x], [b, a, one_minus_x, x])
    )
    return np.where(use_direct, beta_cdf, 1 - beta_cdf)


def _incomplete_beta(
    a: np.ndarray, b: np.ndarray, x: np.ndarray, one_minus_x: np.ndarray
) -> np.ndarray:
    """Evaluate the regularized incomplete beta function using the DiDonato and Morris (1992) continued fraction.

    This form never subtracts ``x`` from 1, so it remains accurate for any degrees of freedom.
    """
    lambda_plus_one = a * one_minus_x - b * x + 1
    tail = np.zeros_like(x)
    for m in range(_CONTINUED_FRACTION_TERMS, 0, -1):
        common_term = m * (b - m) * x / (a + 2 * m - 1)
        numerator = common_term * (a + m - 1) * (a + b + m - 1) * x / (a + 2 * m - 1)
        tail = numerator / (
            m
            + common_term
            + (a + m) * (lambda_plus_one + m * (1 + one_minus_x)) / (a + 2 * m + 1)
            + tail
        )
    log_powers = a * _log_proportion(x, one_minus_x) + b * _log_proportion(
        one_minus_x, x
    )
    return np.exp(log_powers - np.vectorize(_log_beta, otypes=[float])(a, b)) / (
        a * lambda_plus_one / (a + 1) + tail
    )


def _log_proportion(proportion: np.ndarray, complement: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.where(
            proportion < complement, np.log(proportion), np.log1p(-complement)
        )


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < _STIRLING_THRESHOLD:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    log_gamma_ratio = (large - 0.5) * math.log1p(small / large) + small * (
        math.log(a + b) - 1
    )
    return math.lgamma(small) - log_gamma_ratio + small / (12 * large * (a + b))
