"""Features of the weekly series: lags, seasonal statistics, trends, cycles.

All series windows share one specification (partition by series, order by
week), so Spark sorts each partition once for all of them. The series are
gap-free, so a lag of k rows is exactly k weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.stats import clipped_stats_aggs
from weekcast.operators.weeks import SERIES, series_window
from weekcast.session import materialize

DEMAND_LAGS = {"y_lag_pre_oneweek": 1, "y_lag_pre_twoweek": 2, "y_lag_pre_year": 52}
STAT_COLUMNS = ["median_weekofyear", "min_weekofyear", "max_weekofyear"]
STAT_LAGS = {"lag_median_pre_weekofyear": "median_weekofyear",
             "lag_min_pre_weekofyear": "min_weekofyear",
             "lag_max_pre_weekofyear": "max_weekofyear"}
SEASON_ROWS = 52
SMA_ROWS = 7
EWM_SPAN = 7
LAG_FEATURES = ["y_lag_pre_year", "y_lag_pre_oneweek", "y_lag_pre_twoweek",
                "lag_median_pre_weekofyear", "lag_min_pre_weekofyear", "lag_max_pre_weekofyear"]
CYCLIC_FEATURES = ["sin_year", "cos_year", "sin_weekofyear", "cos_weekofyear"]


def demand_lags(series: DataFrame, lags: dict[str, int] | None = None) -> DataFrame:
    """Each series' demand 1, 2 and 52 rows earlier; null before the series starts."""
    w = series_window()
    lags = lags or DEMAND_LAGS
    return series.select("*", *[F.lag("order_demand", k).over(w).cast("double").alias(name)
                                for name, k in lags.items()])


def clipped_stats(daily: DataFrame, keys: list[str], exact_median: bool = True) -> DataFrame:
    """Median and outlier-clipped minimum and maximum of daily demand per group."""
    aggs, outputs = clipped_stats_aggs("order_demand", exact_median=exact_median)
    return daily.groupBy(*keys).agg(*aggs).select(*keys, *outputs)


def attach_period_stats(series: DataFrame, stats: DataFrame) -> DataFrame:
    """Left-join product-week statistics onto the series rows.

    Filled weeks have no daily lines and get nulls; both series of a product
    under two categories get the same product-week values.
    """
    return series.join(stats.select("product_code", "week_end", *STAT_COLUMNS),
                       ["product_code", "week_end"], "left")


def seasonal_stat_lags(with_stats: DataFrame, rows: int = SEASON_ROWS) -> DataFrame:
    """Last year's statistics (52 rows earlier) as features; this week's are dropped."""
    w = series_window()
    lagged = [F.lag(src, rows).over(w).alias(name) for name, src in STAT_LAGS.items()]
    return with_stats.select("*", *lagged).drop(*STAT_COLUMNS)


def stats_a_year_earlier(windowed: DataFrame, stats: DataFrame, rows: int = SEASON_ROWS,
                         index: str = "_t") -> DataFrame:
    """Attach the statistics of the row ``rows`` weeks back, without a second window.

    The series are gap-free, so the row 52 rows back is the week 364 days
    earlier whenever the row's index in its series (``index``, from 0) is
    at least 52. The statistics are re-keyed 364 days later and joined on
    (product, week); rows too early in their series get nulls.
    """
    shifted = stats.select("product_code", F.date_add("week_end", 7 * rows).alias("week_end"),
                           *[F.col(src).alias(name) for name, src in STAT_LAGS.items()])
    joined = windowed.join(shifted, ["product_code", "week_end"], "left")
    early = F.col(index) < rows
    return joined.select(*[c for c in joined.columns if c not in STAT_LAGS],
                         *[F.when(~early, F.col(name)).alias(name) for name in STAT_LAGS])


def _full_window_mean(value: str, frame: Window, size: int) -> Column:
    return F.when(F.count(value).over(frame) == size, F.avg(value).over(frame))


def moving_average(series: DataFrame, align: str = "centred", name: str | None = None) -> DataFrame:
    """Mean of seven weeks of each series' demand.

    ``centred``: the row, three before and three after; ``trailing``: the
    seven rows before, leaving the current week out. Null unless all seven
    rows exist.
    """
    w = series_window()
    if align == "centred":
        frame = w.rowsBetween(-3, 3)
        name = name or "y_avg_sma"
    elif align == "trailing":
        frame = w.rowsBetween(-SMA_ROWS, -1)
        name = name or "y_avg_trailing"
    else:
        raise ValueError(f"align must be 'centred' or 'trailing', not {align!r}")
    return series.withColumn(name, _full_window_mean("order_demand", frame, SMA_ROWS))


def category_trend(series: DataFrame, align: str = "centred") -> DataFrame:
    """Mean of the series' seven-week averages per category and week, ignoring nulls."""
    averaged = moving_average(series, align=align, name="_sma")
    return (averaged.groupBy("product_category", "week_end")
            .agg(F.avg("_sma").alias("y_avg_sma")))


def attach_category_trend(series: DataFrame, trend: DataFrame) -> DataFrame:
    """Give every series row its category's trend for that week (left join).

    The trend has one row per category and week, far fewer than the series
    rows; adaptive execution broadcasts it when its measured size allows.
    The keys are compared null-safely (they are never null here), which
    keeps the optimizer from adding a filter to the trend's input; when the
    trend is aggregated from the same frame as the series rows, both then
    share one shuffle of that frame.
    """
    keys = ["product_category", "week_end"]
    other = trend.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "y_avg_sma")
    same = [series[k].eqNullSafe(other[f"_t_{k}"]) for k in keys]
    return series.join(other, same, "left").drop(*[f"_t_{k}" for k in keys])


def running_offsets(df: DataFrame, group: str, order: str, size: str, name: str,
                    parts: int | None = None) -> DataFrame:
    """Per ``group``, the sum of ``size`` over the rows before each row in
    ``order`` (0 for the first), without putting a whole group in one task.

    Rows are range-partitioned on (group, order), so partitions follow the
    order. Each partition sums its own rows; each partition's total per group
    is then offset by the totals of the earlier partitions, a table of at
    most one row per partition and group. The range partitioning is
    materialized so both uses see the same partitions.
    """
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(parts, group, order)
                         .withColumn("_pid", F.spark_partition_id()))
    before = Window.unboundedPreceding
    local = ranged.withColumn(
        "_local", F.coalesce(F.sum(size).over(Window.partitionBy("_pid", group).orderBy(order)
                                              .rowsBetween(before, -1)), F.lit(0)))
    totals = ranged.groupBy("_pid", group).agg(F.sum(size).alias("_total"))
    bases = totals.select("_pid", group, F.coalesce(
        F.sum("_total").over(Window.partitionBy(group).orderBy("_pid").rowsBetween(before, -1)),
        F.lit(0)).alias("_base"))
    joined = local.join(bases, ["_pid", group])
    return joined.select(*[c for c in df.columns if c != size],
                         (F.col("_base") + F.col("_local")).alias(name))


def category_scope_trend(series: DataFrame, half: int = 3, block: int = 1 << 16) -> DataFrame:
    """Rolling mean over a whole category that runs across product boundaries.

    Within a category all rows are ordered by (product, week) as one
    sequence; a row's value is the mean of itself and ``half`` rows on either
    side of that sequence, null unless all exist; the result is the mean per
    category and week of the non-null values.

    Rows well inside their series get their window from the series alone.
    Only the ``2 * half`` rows at each end of a series can reach into a
    neighbour, so only those rows, positioned by the running row count of
    the preceding series, are windowed over the category sequence, in
    blocks of ``block`` positions. The running row count is one row per
    series, ordered by product within its category.
    """
    size = 2 * half + 1
    w = series_window()
    rows = (series.select(*SERIES, "week_end", "order_demand")
            .withColumn("_t", F.row_number().over(w) - 1)
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*SERIES)))
            .withColumn("_inner", _full_window_mean("order_demand", w.rowsBetween(-half, half), size)))
    lengths = rows.groupBy(*SERIES).agg(F.max("_n").alias("_n"))
    offsets = running_offsets(lengths, "product_category", "product_code", "_n", "_offset")
    reach = 2 * half
    edges = (rows.where((F.col("_t") < reach) | (F.col("_t") >= F.col("_n") - reach))
             .join(offsets, SERIES)
             .withColumn("_g", F.col("_offset") + F.col("_t")))
    # The category sequence is cut into blocks of ``block`` positions; a row
    # within ``half`` positions of a block edge is copied into the
    # neighbouring block as context, so every window sees all its rows while
    # no window partition holds more than one block.
    start = F.col("_g") - F.pmod(F.col("_g"), F.lit(block))
    own = F.floor(F.col("_g") / F.lit(block))
    copies = F.array(
        F.struct(own.alias("_block"), F.lit(True).alias("_own")),
        F.when(F.col("_g") - start < half, F.struct((own - 1).alias("_block"), F.lit(False).alias("_own"))),
        F.when(start + block - 1 - F.col("_g") < half,
               F.struct((own + 1).alias("_block"), F.lit(False).alias("_own"))))
    placed = edges.select("*", F.inline(F.filter(copies, lambda c: c.isNotNull())))
    frame = Window.partitionBy("product_category", "_block").orderBy("_g").rangeBetween(-half, half)
    boundary = (placed.withColumn("_edge", _full_window_mean("order_demand", frame, size))
                .where(F.col("_own") & ((F.col("_t") < half) | (F.col("_t") >= F.col("_n") - half)))
                .select(*SERIES, "week_end", F.col("_edge").alias("_value")))
    inner = (rows.where((F.col("_t") >= half) & (F.col("_t") < F.col("_n") - half))
             .select(*SERIES, "week_end", F.col("_inner").alias("_value")))
    return (inner.unionByName(boundary)
            .groupBy("product_category", "week_end")
            .agg(F.avg("_value").alias("y_avg_sma")))


def ewm_average(series: DataFrame, span: int = EWM_SPAN) -> DataFrame:
    """Exponentially weighted mean of each series' demand (span 7, weights normalised).

    With ``a = 1 - 2 / (span + 1)`` the value at row t is
    ``sum(a^i * y[t-i]) / sum(a^i)`` over all rows up to t. Both sums follow
    from those of the row before, so one pass over a series' weeks gives them.
    """
    a = F.lit(1.0 - 2.0 / (span + 1))
    weeks = F.array_sort(F.collect_list(F.struct("week_end", F.struct("*").alias("row"))))

    def step(done: Column, week: Column) -> Column:
        total = done["total"] * a + week["row"]["order_demand"].cast("double")
        weight = done["weight"] * a + 1.0
        return F.struct(total.alias("total"), weight.alias("weight"),
                        F.array_append(done["means"], total / weight).alias("means"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("weight"),
                     F.array().cast("array<double>").alias("means"))
    folded = series.groupBy(*SERIES).agg(weeks.alias("weeks")).select(
        "weeks", F.aggregate("weeks", start, step)["means"].alias("means"))
    return (folded.select("means", F.posexplode("weeks").alias("at", "week"))
            .select("week.row.*", F.get("means", F.col("at")).alias("y_ewm")))


def cyclic_periods(series: DataFrame) -> DataFrame:
    """One row with the largest year digit and ISO week over the series rows."""
    return series.agg(F.max(F.year("week_end") % 10).alias("p_year"),
                      F.max(F.weekofyear("week_end")).alias("p_week"))


def _cycle(x: Column, period: Column, fn) -> Column:
    angle = F.try_divide(F.lit(2 * 3.141592653589793) * x, period)
    return F.when(period == 0, F.lit(0.0)).otherwise(fn(angle))


def cyclic_features(df: DataFrame, p_year: Column | None = None,
                    p_week: Column | None = None, date_col: str = "week_end") -> DataFrame:
    """Sine and cosine of the year's last digit and of the ISO week.

    The periods default to the largest values in ``df`` itself; pass the
    history's periods when encoding future rows. A zero period gives 0 for
    both sine and cosine.
    """
    if p_year is None or p_week is None:
        periods = cyclic_periods(df.withColumnRenamed(date_col, "week_end") if date_col != "week_end" else df)
        p_year = p_year if p_year is not None else periods.select("p_year").scalar()
        p_week = p_week if p_week is not None else periods.select("p_week").scalar()
    x_year = (F.year(date_col) % 10).cast("double")
    x_week = F.weekofyear(date_col).cast("double")
    return df.select(
        "*",
        _cycle(x_year, p_year, F.sin).alias("sin_year"),
        _cycle(x_year, p_year, F.cos).alias("cos_year"),
        _cycle(x_week, p_week, F.sin).alias("sin_weekofyear"),
        _cycle(x_week, p_week, F.cos).alias("cos_weekofyear"),
    )


def fill_missing(df: DataFrame, columns: list[str], value: float = 0.0) -> DataFrame:
    """Replace nulls of the given feature columns by ``value``; rows unchanged."""
    return df.fillna(value, subset=columns)
