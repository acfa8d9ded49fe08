"""Empirical Bayes shrinkage: estimate how strongly per-group rates shrink toward their prior."""

from pyspark.sql import DataFrame

# A prior counts as at least one document, and never outweighs a site with thousands of them.
_WEAKEST, _STRONGEST = 1.0, 1000.0


def fit_prior_strength(group_stats: DataFrame) -> float:
    """Estimate a beta prior's strength, in documents, across all groups by the method of moments.

    Each row summarizes ``n`` values between 0 and 1 with sum ``total``, sum of squares ``squares``
    and expected mean ``prior``. The within-group covariance estimates the variance of the groups'
    true rates; a lower variance gives a stronger prior. Groups are weighted by size rather than by
    number of pairs, so that one very large site does not dominate the estimate.
    """
    squared_deviations = "squares - 2 * prior * total + n * prior * prior"
    between_variance, max_variance = group_stats.selectExpr(
        f"sum((pow(total - n * prior, 2) - ({squared_deviations})) / n)",
        "sum((n - 1) * prior * (1 - prior))",
    ).first()
    if not max_variance or between_variance <= 0:
        return _STRONGEST
    return min(max(max_variance / between_variance - 1, _WEAKEST), _STRONGEST)
