"""Aggregate expressions: clipped statistics and the log error score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values further than this many sample standard deviations from the group
# mean are clipped when the group's minimum and maximum are reported.
CLIP_SIGMAS = 2.0

# Groups up to this size get an exact median from the approximate variant.
EXACT_MEDIAN_MAX_ROWS = 100


def clipped_stats_aggs(value: str, exact_median: bool = True,
                       sigmas: float = CLIP_SIGMAS) -> tuple[list[Column], list[Column]]:
    """Aggregates and the projection that turns them into clipped statistics.

    Returns ``(aggs, outputs)``: pass ``aggs`` to ``agg`` and select
    ``outputs`` from its result. The median is exact, or approximate with a
    rank error bounded by the sketch's relative accuracy (exact below
    ``EXACT_MEDIAN_MAX_ROWS`` values). The minimum is ``max(min, m - k*s)``
    and the maximum ``min(max, m + k*s)`` with the sample deviation ``s``; a
    one-value group has no deviation and keeps its value.
    """
    v = F.col(value).cast("double")
    aggs = [
        F.avg(v).alias("_m"),
        F.stddev_samp(v).alias("_s"),
        F.min(v).alias("_lo"),
        F.max(v).alias("_hi"),
    ]
    if exact_median:
        aggs.append(F.median(v).alias("_median"))
        median = F.col("_median")
    else:
        # The sketch holds every value of a small group, so the lower and
        # upper middle values are exact there; a big group takes the lower
        # middle value, which is a value of the group.
        aggs.append(F.count(v).alias("_n"))
        aggs.append(F.percentile_approx(v, F.array(F.lit(0.5), F.lit(0.5 + 1e-9)), 10000).alias("_q"))
        lower, upper = F.col("_q")[0], F.col("_q")[1]
        median = F.when(F.col("_n") <= EXACT_MEDIAN_MAX_ROWS, (lower + upper) / 2).otherwise(lower)
    k = F.lit(sigmas)
    outputs = [
        median.alias("median_weekofyear"),
        F.greatest(F.col("_lo"), F.col("_m") - k * F.col("_s")).alias("min_weekofyear"),
        F.least(F.col("_hi"), F.col("_m") + k * F.col("_s")).alias("max_weekofyear"),
    ]
    return aggs, outputs


def msle_terms(actual: Column | str, predicted: Column | str) -> Column:
    """Squared log error of one pair; raises on a negative value.

    ``log1p`` of a negative number is null in Spark and ``avg`` would skip
    it silently, so negatives fail the job instead.
    """
    y = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    y, p = y.cast("double"), p.cast("double")
    checked_y = F.when(y < 0, F.raise_error(F.lit("msle: negative actual value"))).otherwise(y)
    checked_p = F.when(p < 0, F.raise_error(F.lit("msle: negative predicted value"))).otherwise(p)
    return F.pow(F.log1p(checked_y) - F.log1p(checked_p), 2)
