"""Forecast accuracy metrics as aggregate expressions. Rows with a null actual or prediction are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import log_units, ratio


def _error(actual: str, predicted: str) -> Column:
    return F.col(actual) - F.col(predicted)


def _scored_actual(actual: str, predicted: str) -> Column:
    return F.when(F.col(predicted).isNotNull(), F.col(actual))


def _square(value: Column) -> Column:
    return value * value


def squared_log_error(actual: str = "sales", predicted: str = "prediction") -> Column:
    """Per-row squared error on the ``ln(1 + x)`` scale, with negative values clipped to 0."""
    return _square(log_units(actual) - log_units(predicted))


def rmsle(actual: str = "sales", predicted: str = "prediction") -> Column:
    """Root mean squared logarithmic error, the primary metric because it weights low- and high-volume series alike."""
    return F.sqrt(F.avg(squared_log_error(actual, predicted)))


def rmse(actual: str = "sales", predicted: str = "prediction") -> Column:
    """Root mean squared error, in sales units."""
    return F.sqrt(F.avg(_square(_error(actual, predicted))))


def mae(actual: str = "sales", predicted: str = "prediction") -> Column:
    """Mean absolute error, in sales units."""
    return F.avg(F.abs(_error(actual, predicted)))


def mape(actual: str = "sales", predicted: str = "prediction") -> Column:
    """Mean absolute percentage error, over rows with a positive actual value."""
    return 100 * F.avg(
        F.when(
            F.col(actual) > 0, F.try_divide(F.abs(_error(actual, predicted)), actual)
        )
    )


def r2(actual: str = "sales", predicted: str = "prediction") -> Column:
    """Coefficient of determination. Null for fewer than two rows; for constant actuals, 1 if exact and 0 otherwise."""
    scored_actual = _scored_actual(actual, predicted)
    mse = F.avg(_square(_error(actual, predicted)))
    return (
        F.when(F.count(scored_actual) < 2, None)
        .when(F.min(scored_actual) == F.max(scored_actual), (mse == 0).cast("double"))
        .otherwise(1 - F.try_divide(mse, F.var_pop(scored_actual)))
    )


def mean_residual(actual: str = "sales", predicted: str = "prediction") -> Column:
    """Mean of actual minus predicted; positive when the forecast is too low."""
    return F.avg(_error(actual, predicted))


def bias_pct(actual: str = "sales", predicted: str = "prediction") -> Column:
    """Mean residual as a percentage of the mean actual value; null if the mean actual is 0."""
    return ratio(
        100 * mean_residual(actual, predicted), F.avg(_scored_actual(actual, predicted))
    )


def headline_metrics(
    actual: str = "sales", predicted: str = "prediction"
) -> list[Column]:
    """Return the ``rmsle``, ``rmse``, ``mape`` and ``r2`` aggregate columns."""
    return [
        metric(actual, predicted).alias(metric.__name__)
        for metric in (rmsle, rmse, mape, r2)
    ]
