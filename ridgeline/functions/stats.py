"""Statistics as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson_r(x: str, y: str) -> Column:
    """Pearson correlation of ``x`` and ``y``; NULL for fewer than two rows or a
    constant ``x`` or ``y``.

    Built from population covariance and standard deviations, whose partial
    states merge with pairwise updates instead of raw power sums, so large
    counts keep their precision. ``try_divide`` returns NULL on a zero
    denominator where plain ``corr`` raises under ANSI mode.
    """
    # Merged partial means leave a constant column a tiny variance, so its range decides.
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    ratio = F.try_divide(F.covar_pop(F.col(x), F.col(y)), F.stddev_pop(F.col(x)) * F.stddev_pop(F.col(y)))
    return F.when(varies, ratio)
