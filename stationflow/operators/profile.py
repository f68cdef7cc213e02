"""Completeness checks, summary statistics and distributions of the loaded readings.

Every statistic is one grouped aggregate that Spark computes partially on the
map side; wide per-measure statistics unpivot the measures first so that each
measure's final aggregate runs in its own task.  Small fixed dimensions (the
list of measures, the histogram bins, the density grid) are built as literal
rows whose size is a parameter, never the data's.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.schemas import MEASURES, NUMERIC_MEASURES


def _measure_list(names: list[str]) -> Column:
    return F.array(*[F.lit(n) for n in names])


def measure_values(readings: DataFrame, measures: list[str] = NUMERIC_MEASURES) -> DataFrame:
    """Long form ``(measure, value)`` of numeric measures as doubles, nulls kept."""
    return readings.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in measures])).alias("mv")).select("mv.measure", "mv.value")


def _all_measures(readings: DataFrame, measures: list[str]) -> DataFrame:
    spark = readings.sparkSession
    return spark.range(1).select(
        F.posexplode(_measure_list(measures)).alias("measure_order", "measure"))


def null_counts(readings: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """One row with the number of nulls of each measure, ``<measure>_nulls``."""
    return readings.agg(*[
        F.coalesce(F.count_if(F.col(m).isNull()), F.lit(0)).cast("bigint").alias(f"{m}_nulls")
        for m in measures])


def missing_report(readings: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Missing values per measure, count and percentage, worst first (rank 1)."""
    counts = readings.agg(
        F.count("*").alias("n"),
        *[F.count_if(F.col(m).isNull()).alias(m) for m in measures])
    long = counts.select("n", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(m), F.lit(0)).alias("missing"))
        for m in measures])).alias("r")).select("n", "r.measure", "r.missing")
    pct = F.when(F.col("n") > 0, F.round(
        (F.col("missing").cast("decimal(38,10)") * 100 / F.col("n")), 2).cast("double"))
    w = Window.orderBy(F.desc("missing"), F.asc("measure"))
    return long.select("measure", F.col("missing").cast("bigint").alias("missing"),
                       pct.alias("percent"),
                       F.row_number().over(w).cast("int").alias("rank"))


def describe_measures(readings: DataFrame, measures: list[str] = NUMERIC_MEASURES,
                      approximate: bool = False, accuracy: int = 100_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric measure.

    Quartiles are exact and interpolated linearly at position ``(n - 1) q`` by
    default.  ``approximate=True`` uses a mergeable quantile sketch instead, for
    inputs too large to sort; its rank error is about ``1 / accuracy``.
    """
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    v = F.col("value")
    quart = (F.percentile_approx(v, qs, accuracy) if approximate else F.percentile(v, qs))
    stats = (measure_values(readings, measures).groupBy("measure")
             .agg(F.count(v).alias("count"), F.avg(v).alias("mean"),
                  F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                  quart.alias("q"), F.max(v).alias("max")))
    full = _all_measures(readings, measures).join(stats, "measure", "left")
    return (full.orderBy("measure_order").select(
        "measure", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("q")[0].cast("double").alias("q25"), F.col("q")[1].cast("double").alias("q50"),
        F.col("q")[2].cast("double").alias("q75"), "max"))


def _bounds(values: DataFrame, group: list[str]) -> DataFrame:
    return (values.where(F.col("value").isNotNull()).groupBy(*group)
            .agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                 F.count("value").alias("n"), F.stddev_samp("value").alias("sd")))


def equal_width_histogram(values: DataFrame, group: list[str], bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins between each group's min and max.

    A value falls in bin ``floor((x - min) / w) + 1``; the maximum falls in the
    last bin; a constant group puts everything in bin 1.  Every bin appears,
    empty ones with count 0.  The per-group bounds are one row per group, so
    the join that brings them to the values is a broadcast of a small table.
    """
    bounds = _bounds(values, group).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    binned = (values.where(F.col("value").isNotNull())
              .join(F.broadcast(bounds.select(*group, "lo", "w")), group)
              .withColumn("bin", F.when(F.col("w") > 0, F.least(
                  F.floor((F.col("value") - F.col("lo")) / F.col("w")) + 1,
                  F.lit(bins))).otherwise(F.lit(1)).cast("int")))
    counts = binned.groupBy(*group, "bin").agg(F.count("*").alias("count"))
    grid = bounds.select(*group, "lo", "w",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, group + ["bin"], "left")
            .select(*group, "bin",
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def histogram_bins(readings: DataFrame, measures: list[str] = NUMERIC_MEASURES,
                   bins: int = 60) -> DataFrame:
    """Distribution of each numeric measure in ``bins`` equal-width bins."""
    return equal_width_histogram(measure_values(readings, measures), ["measure"], bins)


def kernel_density(readings: DataFrame, measures: list[str] = NUMERIC_MEASURES,
                   points: int = 200) -> DataFrame:
    """Gaussian kernel density of each numeric measure on ``points`` grid points.

    Bandwidth ``h = s n^(-1/5)`` (Scott's rule with the sample deviation).  The
    values are first counted per distinct value, so the work is distinct values
    times grid points, and the grid is joined per measure as a broadcast of
    ``points`` rows per measure.
    """
    values = measure_values(readings, measures).where(F.col("value").isNotNull())
    stats = (_bounds(values, ["measure"])
             .withColumn("distinct_ok", F.col("hi") > F.col("lo"))
             .where("distinct_ok")
             .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    grid = stats.select(
        "measure", "n", "h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        "lo", "hi").withColumn(
        "x", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1))
    weights = values.groupBy("measure", "value").agg(F.count("*").alias("k"))
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    z = (F.col("x") - F.col("value")) / F.col("h")
    contrib = F.col("k") * F.exp(-0.5 * z * z) * F.lit(inv_sqrt_2pi)
    dens = (weights.join(F.broadcast(grid.select("measure", "point", "x", "n", "h")), "measure")
            .groupBy("measure", "point", "x", "n", "h")
            .agg(F.sum(contrib).alias("s")))
    return dens.select("measure", F.col("point").cast("int").alias("point"), "x",
                       (F.col("s") / (F.col("n") * F.col("h"))).alias("density"))


def pearson(sxy: Column, sxx: Column, syy: Column, n: Column) -> Column:
    """Pearson r from centred sums; null for fewer than 2 pairs or a constant side."""
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def correlation_matrix(readings: DataFrame, measures: list[str] = NUMERIC_MEASURES) -> DataFrame:
    """Pairwise-complete Pearson correlation for each pair x before y.

    Each reading is unpivoted into one row per pair and the centred sums are
    aggregated per pair: one pass, partial aggregation on the map side, and 55
    small groups at the end.
    """
    pairs = [(x, y) for i, x in enumerate(measures) for y in measures[i + 1:]]
    dbl = readings.select(*[F.col(m).cast("double").alias(m) for m in measures])
    long = dbl.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(x).alias("x"), F.lit(y).alias("y"),
                 F.col(x).alias("vx"), F.col(y).alias("vy"))
        for k, (x, y) in enumerate(pairs)])).alias("p")).select("p.*")
    sums = long.groupBy("k", "x", "y").agg(
        F.regr_count("vy", "vx").alias("n"), F.regr_sxy("vy", "vx").alias("sxy"),
        F.regr_sxx("vy", "vx").alias("sxx"), F.regr_syy("vy", "vx").alias("syy"))
    grid = readings.sparkSession.createDataFrame(
        [(k, x, y) for k, (x, y) in enumerate(pairs)], "k int, x string, y string")
    full = grid.join(sums.drop("x", "y"), "k", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return full.orderBy("k").select(
        "x", "y", n.cast("bigint").alias("pairs"),
        pearson(F.col("sxy"), F.col("sxx"), F.col("syy"), n).alias("r"))


def exact_mean(c) -> Column:
    """Mean of a decimal or double column as double, nulls skipped, null when empty.

    Decimals are summed exactly and divided once, so the result does not depend
    on the order Spark adds partial sums in, and keeps full double precision.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


_mean = exact_mean


def monthly_mean_by_station(readings: DataFrame,
                            measures: list[str] = NUMERIC_MEASURES) -> DataFrame:
    """Per station and calendar month (labelled by its last day), the mean of each measure.

    Months between a station's first and last reading that have no readings are
    kept, with null means and 0 readings.  Each station's month sequence is as
    long as its time span, independent of the row count.
    """
    by_month = (readings.withColumn("month_end", F.last_day(F.col("observed_at")))
                .groupBy("station", "month_end")
                .agg(*[_mean(m).alias(m) for m in measures], F.count("*").alias("readings")))
    span = by_month.groupBy("station").agg(F.min("month_end").alias("a"),
                                           F.max("month_end").alias("b"))
    months = span.select("station", F.explode(F.sequence(
        F.trunc("a", "month"), F.trunc("b", "month"), F.expr("INTERVAL 1 MONTH")))
        .alias("m")).select("station", F.last_day("m").alias("month_end"))
    return (months.join(by_month, ["station", "month_end"], "left")
            .select("station", "month_end", *measures,
                    F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings")))


def monthly_mean(readings: DataFrame) -> DataFrame:
    """Mean PM2.5 per calendar month over all readings, ``yyyy-MM``, to 2 places."""
    return (readings.where(F.col("pm25").isNotNull())
            .groupBy(F.date_format("observed_at", "yyyy-MM").alias("month"))
            .agg(F.round(exact_mean("pm25"), 2).alias("avg_pm25"),
                 F.count("pm25").alias("readings"))
            .orderBy("month"))


def hourly_profile(readings: DataFrame, measure: str = "pm25") -> DataFrame:
    """Mean of a measure by hour of day, all stations and dates pooled."""
    return (readings.groupBy(F.hour("observed_at").cast("int").alias("hour_of_day"))
            .agg(_mean(measure).alias(f"mean_{measure}"), F.count("*").alias("readings"))
            .orderBy("hour_of_day"))


def weekday_profile(readings: DataFrame, measure: str = "pm25") -> DataFrame:
    """Mean of a measure by day of week, Monday = 0, with the English day name."""
    return (readings.groupBy(F.weekday("observed_at").cast("int").alias("day_of_week"),
                             F.date_format("observed_at", "EEEE").alias("day_name"))
            .agg(_mean(measure).alias(f"mean_{measure}"), F.count("*").alias("readings"))
            .orderBy("day_of_week"))


def station_means(readings: DataFrame, measure: str = "pm25") -> DataFrame:
    """Unrounded mean per station, ranked from highest; null means last.

    The ranking window runs over one row per station, never over readings.
    """
    means = readings.groupBy("station").agg(
        _mean(measure).alias(f"mean_{measure}"), F.count(measure).alias("readings"))
    w = Window.orderBy(F.desc_nulls_last(f"mean_{measure}"), F.asc("station"))
    return means.withColumn("rank", F.row_number().over(w).cast("int"))


def category_frequency(readings: DataFrame, column: str = "wd", k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-null values of a column, ties by value ascending."""
    counts = (readings.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count("*").alias("frequency")))
    top = counts.orderBy(F.desc("frequency"), F.asc(column)).limit(k)
    w = Window.orderBy(F.desc("frequency"), F.asc(column))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), column, "frequency")


def top_stations(stations: DataFrame, observations: DataFrame, air: DataFrame,
                 k: int = 5) -> DataFrame:
    """The ``k`` stations with the highest mean PM2.5 rounded to 2 places.

    Joins only the three tables needed, as a hand-written SQL query would; the
    registry is small and is broadcast by adaptive execution.
    """
    joined = (air.select("observation_id", "pm25")
              .join(observations.select("observation_id", "station_id"), "observation_id")
              .join(stations.select(F.col("site_id").alias("station_id"),
                                    F.col("site_name").alias("station_name")), "station_id"))
    means = (joined.where(F.col("pm25").isNotNull()).groupBy("station_name")
             .agg(F.round(exact_mean("pm25"), 2).alias("avg_pm25")))
    top = means.orderBy(F.desc("avg_pm25"), F.asc("station_name")).limit(k)
    w = Window.orderBy(F.desc("avg_pm25"), F.asc("station_name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "station_name", "avg_pm25")


def latest_reading(readings: DataFrame) -> DataFrame:
    """The most recent reading; ties on time go to the station last in code-point order."""
    return readings.orderBy(F.desc("observed_at"), F.desc("station")).limit(1)


def time_range(readings: DataFrame, start, end, station: str | None = None,
               limit: int | None = None) -> DataFrame:
    """Readings with ``start <= observed_at <= end``, oldest first, then by station.

    ``start`` and ``end`` are timestamps or ISO text; a date alone means its
    midnight.  An empty or null station means all stations.
    """
    from stationflow.functions.parsing import parse_local_time
    lo = parse_local_time(F.lit(str(start)))
    hi = parse_local_time(F.lit(str(end)))
    out = readings.where((F.col("observed_at") >= lo) & (F.col("observed_at") <= hi))
    if station:
        out = out.where(F.col("station") == F.lit(station))
    out = out.orderBy("observed_at", "station")
    return out.limit(limit) if limit is not None else out


def station_coverage(readings: DataFrame) -> DataFrame:
    """Per station: span, readings present, hours expected and missing, longest gap.

    The gap before each reading is its distance to the previous reading of the
    station.  Rows are windowed per station-month, with the last reading of the
    months before brought in as a one-row halo, so no task holds a whole station.
    """
    from stationflow.operators.series import bucket_window, with_halo, with_positions
    hours = (F.unix_date(F.to_date("observed_at")).cast("bigint") * 24
             + F.hour("observed_at"))
    base = readings.select("station", "observed_at", hours.alias("h"))
    halo = with_halo(with_positions(base), 1)
    with_gap = (halo.withColumn("gap", F.col("h") - F.lag("h").over(bucket_window()) - 1)
                .where(~F.col("_halo")))
    return (with_gap.groupBy("station")
            .agg(F.min("observed_at").alias("first_hour"),
                 F.max("observed_at").alias("last_hour"),
                 F.count("*").alias("readings"),
                 (F.max("h") - F.min("h") + 1).alias("expected"),
                 F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"))
            .select("station", "first_hour", "last_hour", "readings",
                    F.col("expected").cast("bigint").alias("expected"),
                    (F.col("expected") - F.col("readings")).cast("bigint").alias("missing_hours"),
                    F.col("longest_gap").cast("bigint").alias("longest_gap")))
