"""Regression evaluation metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt, try_divide, var_pop, when


def r_squared(squared_error: float, total_variation: float) -> float:
    """Return the coefficient of determination. Constant targets give 1 if fitted exactly, otherwise 0."""
    return (
        1 - squared_error / total_variation
        if total_variation > 0
        else float(squared_error == 0)
    )


def regression_errors(
    df: DataFrame, target: Column, prediction: Column, *group_keys: str
) -> DataFrame:
    """Compute ``n``, ``mean_error``, ``mae``, ``rmse`` and ``r2``, overall or per group, in one aggregation."""
    error = prediction - target
    mse = avg(error * error)
    r2 = when(F.min(target) == F.max(target), (mse == 0).cast("double"))
    return df.groupBy(*group_keys).agg(
        count("*").alias("n"),
        avg(error).alias("mean_error"),
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        r2.otherwise(1 - try_divide(mse, var_pop(target))).alias("r2"),
    )
