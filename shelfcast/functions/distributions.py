"""Tail probabilities computed with the Commons Math library bundled with Spark."""

from pyspark.sql import Column
from pyspark.sql.functions import cbrt, lit, reflect, sqrt, when

MIN_PROBABILITY = 1e-300
# Above this, the gamma series loses precision and the normal approximation is accurate to 1e-8.
NORMAL_APPROX_MIN_DOF = 1e7


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    return reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method), *args
    ).cast("double")


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-square upper-tail probability, or 1 if ``dof`` is 0. Results below 1e-300 become 0."""
    dof = dof.cast("double")
    variance = 2 / (9 * dof)
    wilson_hilferty = (cbrt(statistic / dof) - (1 - variance)) / sqrt(2 * variance)
    p_value = (
        when(dof == 0, 1.0)
        .when(
            dof < NORMAL_APPROX_MIN_DOF,
            _call_special_function(
                "Gamma", "regularizedGammaQ", dof / 2, statistic / 2
            ),
        )
        .otherwise(_call_special_function("Erf", "erfc", wilson_hilferty) / 2)
    )
    return when(p_value < MIN_PROBABILITY, 0.0).otherwise(p_value)
