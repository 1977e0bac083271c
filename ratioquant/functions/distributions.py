"""Tail probabilities, evaluated in the JVM with the Commons Math functions that ship with Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = F.reflect(
        F.lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), F.lit(method), *double_args
    )
    return F.when(sum(double_args).isNotNull(), result.cast("double"))


def student_t_two_sided(t_value: Column, dof: Column) -> Column:
    """Return the two-sided p-value of Student's t statistic with ``dof`` degrees of freedom."""
    return _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_value * t_value), dof / 2, F.lit(0.5)
    )


def _log_choose(n: Column, k: Column) -> Column:
    log_fact_n, log_fact_k, log_fact_n_minus_k = (
        _call_special_function("Gamma", "logGamma", x + 1) for x in (n, k, n - k)
    )
    return log_fact_n - log_fact_k - log_fact_n_minus_k


def hypergeometric_pmf(
    k: Column, population: Column, successes: Column, draws: Column
) -> Column:
    """Return the probability of exactly ``k`` successes in ``draws`` draws without replacement."""
    return F.exp(
        _log_choose(successes, k)
        + _log_choose(population - successes, draws - k)
        - _log_choose(population, draws)
    )


def order_statistic_cdf(fraction: Column, rank: Column, draws: Column) -> Column:
    """Return the probability that at least ``rank`` of ``draws`` values fall in a given fraction of a population.

    Far from the expected count, Hoeffding's bound puts the result within 1e-13 of 0 or 1, so evaluation is skipped.
    """
    deviation = fraction * draws - rank
    cutoff = 4 * F.sqrt(draws) + 1
    exact_cdf = _call_special_function(
        "Beta", "regularizedBeta", fraction, rank, draws - rank + 1
    )
    return (
        F.when(deviation < -cutoff, 0.0)
        .when(deviation > cutoff, 1.0)
        .otherwise(exact_cdf)
    )
