"""Column expressions for rates and statistical significance."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log, sqrt, when


def percentage(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Compute a percentage in double precision, rounded half up (6.25 becomes 6.3 at one decimal place)."""
    return F.round(numerator / denominator * 100, decimals)


def smoothed_rate(events: Column, trials: Column) -> Column:
    """Compute the Laplace-smoothed rate, which stays strictly between 0 and 1 for any sample size."""
    return (events + 1) / (trials + 2)


def shrink_rate(
    events: Column, trials: Column, towards: Column, prior_trials: int = 20
) -> Column:
    """Apply Bayesian shrinkage to `events / trials`, with prior rate `towards` weighted as `prior_trials` trials."""
    return (events + towards * prior_trials) / (trials + prior_trials)


def binomial_z_score(events: Column, trials: Column, rate: Column) -> Column:
    """Compute the z-score of `events` under a Binomial(`trials`, `rate`) distribution."""
    return (events - trials * rate) / sqrt(trials * rate * (1 - rate))


def poisson_log_likelihood_ratio(observed: Column, expected: Column) -> Column:
    """Compute the one-sided Poisson log-likelihood ratio, or 0 if `observed` does not exceed `expected`.

    `expected` must be positive. Unlike a z-score, this does not overstate the significance of a few events when
    the expected count is near zero.
    """
    return when(
        observed > expected, observed * log(observed / expected) - (observed - expected)
    ).otherwise(0.0)
