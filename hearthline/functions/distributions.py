"""Student's t and F tail probabilities, evaluated in the JVM with Spark's bundled Commons Math."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    java_method,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

# Beyond this many degrees of freedom the distributions change by less than 1e-8, while the argument
# of the beta function starts to lose precision.
MAX_DEGREES_OF_FREEDOM = 1e8
BISECTION_STEPS = 80


def _incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    result = java_method(
        lit("org.apache.commons.math3.special.Beta"), lit("regularizedBeta"), x, a, b
    )
    return when(x.isNotNull() & (a > 0) & (b > 0), result.cast("double"))


def _clamp_degrees_of_freedom(dof: Column) -> Column:
    return when(dof > 0, least(dof.cast("double"), lit(MAX_DEGREES_OF_FREEDOM)))


def f_test_p_value(
    f_value: Column, numerator_dof: int, denominator_dof: Column
) -> Column:
    """Return the upper-tail p-value of an F statistic."""
    dof = _clamp_degrees_of_freedom(denominator_dof)
    x = dof / (dof + numerator_dof * f_value)
    return _incomplete_beta(x, dof / 2, lit(numerator_dof / 2))


def t_test_p_value(t_value: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic."""
    return f_test_p_value(t_value * t_value, 1, dof)


def t_critical(confidence: float, dof: Column) -> Column:
    """Return the critical t value for a two-sided confidence interval."""
    dof = _clamp_degrees_of_freedom(dof)

    def bisect(low: Column, step: Column) -> Column:
        midpoint = low + F.pow(lit(0.5), step)
        coverage = _incomplete_beta(midpoint, lit(0.5), dof / 2)
        return when(coverage < confidence, midpoint).otherwise(low)

    steps = sequence(lit(1), lit(BISECTION_STEPS))
    return aggregate(steps, lit(0.0), bisect, lambda x: sqrt(dof * x / (1 - x)))
