"""Order-dependent operators over each station's series of readings.

All of them count *rows*, not hours: an absent hour is simply skipped over.
They never hold a whole station in one task: rows are partitioned by station
and calendar month (see ``stationflow.operators.series``), look-backs take the
few rows before each month from a list or a halo, and fills carry the last known value
across months from one summary row per station-month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.profile import pearson
from stationflow.operators.series import (BUCKET, bucket_window, carried_values, in_buckets,
                                          rows_before, with_halo, with_positions)
from stationflow.schemas import LAGGED_MEASURES, MEASURES, NUMERIC_MEASURES


def fill_gaps(readings: DataFrame, measures: list[str] = MEASURES,
              station: str = "station", ts: str = "observed_at",
              unit: str = BUCKET) -> DataFrame:
    """Carry each station's last known value forward, then fill leading gaps backward.

    Values never cross stations; an all-null column of a station stays null.
    Inside a station-month, running ``last(ignorenulls)`` windows (ascending,
    then descending) fill from neighbours; a gap at a month's edge takes the
    value carried from earlier (or later) months.
    """
    return fill_buckets(readings, measures, station, ts, unit).drop("_bucket")


def fill_buckets(readings: DataFrame, measures: list[str] = MEASURES,
                 station: str = "station", ts: str = "observed_at",
                 unit: str = BUCKET) -> DataFrame:
    """As ``fill_gaps``, with the rows' buckets, so that ``with_lags`` needn't move them again."""
    typed = readings.select(station, ts, *[
        F.col(m) if m == "wd" else F.col(m).cast("double").alias(m) for m in measures])
    bucketed = in_buckets(typed, station, ts, unit)
    carried = carried_values(bucketed, measures, station, order=ts)
    fwd = (Window.partitionBy(station, "_bucket").orderBy(F.col(ts))
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bwd = (Window.partitionBy(station, "_bucket").orderBy(F.desc(ts))
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = bucketed.join(carried, [station, "_bucket"], "left")
    return joined.select(station, ts, "_bucket", *[
        F.coalesce(F.last(m, ignorenulls=True).over(fwd), F.col(f"_prev_{m}"),
                   F.last(m, ignorenulls=True).over(bwd), F.col(f"_next_{m}")).alias(m)
        for m in measures])


def with_lags(df: DataFrame, measures: list[str], lags: tuple[int, ...],
              station: str = "station", ts: str = "observed_at",
              unit: str = BUCKET) -> DataFrame:
    """``df`` with ``<measure>_lag_<k>`` columns: the value k rows earlier in the station."""
    b = df if "_bucket" in df.columns else in_buckets(df, station, ts, unit)
    w = Window.partitionBy(station, "_bucket").orderBy(ts)
    joined = (b.withColumn("_in", F.row_number().over(w))
              .join(rows_before(b, measures, max(lags), station, ts), [station, "_bucket"], "left"))
    return joined.select(*[c for c in df.columns if c != "_bucket"], *[
        F.when(F.col("_in") > k, F.lag(F.col(m), k).over(w))
        .otherwise(F.get("_before", F.lit(k) - F.col("_in"))[m]).alias(f"{m}_lag_{k}")
        for m in measures for k in lags])


def lag_features(filled: DataFrame, measures: list[str] = LAGGED_MEASURES,
                 lags: tuple[int, ...] = (1, 2), station: str = "station",
                 ts: str = "observed_at", unit: str = BUCKET) -> DataFrame:
    """Values ``k`` rows back within each station, ``<measure>_lag_<k>``."""
    base = filled.select(station, ts, *[c for c in filled.columns if c == "_bucket"], *measures)
    out = with_lags(base, measures, lags, station, ts, unit)
    return out.select(station, ts, *[f"{m}_lag_{k}" for m in measures for k in lags])


def moving_average(readings: DataFrame, windows: tuple[int, ...] = (24, 72),
                   measure: str = "pm25", start=None, end=None,
                   station: str = "station", ts: str = "observed_at",
                   unit: str = BUCKET) -> DataFrame:
    """Trailing means over the current row and the ``n - 1`` rows before it, per station.

    Nulls are skipped; a window with no value gives null.  Rows outside
    ``[start, end]`` are removed before the windows are computed.  Values are
    summed exactly (decimals stay decimals) and divided once.
    """
    from stationflow.functions.parsing import parse_local_time
    df = readings.select(station, ts, measure)
    if start is not None:
        df = df.where(F.col(ts) >= parse_local_time(F.lit(str(start))))
    if end is not None:
        df = df.where(F.col(ts) <= parse_local_time(F.lit(str(end))))
    halo = with_halo(with_positions(df, station, ts, unit), max(windows) - 1, station)
    w = bucket_window(station)
    m = F.col(measure)
    out = halo.select(station, ts, "_halo", m.cast("double").alias(measure), *[
        F.try_divide(F.sum(m).over(w.rowsBetween(-(n - 1), Window.currentRow)).cast("double"),
                     F.count(m).over(w.rowsBetween(-(n - 1), Window.currentRow))
                     .cast("double")).alias(f"ma_{n}") for n in windows])
    return out.where(~F.col("_halo")).drop("_halo")


def lag_correlation(readings: DataFrame, target: str = "pm25", predictor: str = "wspm",
                    max_lag: int = 24, station: str = "station",
                    ts: str = "observed_at", unit: str = BUCKET) -> DataFrame:
    """Pearson correlation of ``target`` with ``predictor`` 1..max_lag rows earlier, per station.

    All lags come from one bucketed window pass; the pairs are then aggregated
    per (station, lag) with centred sums, skipping incomplete pairs.  Rounded
    half to even to 2 places.
    """
    base = readings.select(station, ts, F.col(target).cast("double").alias("_y"),
                           F.col(predictor).cast("double").alias("_x"))
    lagged = with_lags(base, ["_x"], tuple(range(1, max_lag + 1)), station, ts, unit)
    pairs = lagged.select(station, F.explode(F.array(*[
        F.struct(F.lit(k).alias("lag"), F.col("_y").alias("y"), F.col(f"_x_lag_{k}").alias("x"))
        for k in range(1, max_lag + 1)])).alias("p"))
    agg = (pairs.groupBy(station, F.col("p.lag").alias("lag"))
           .agg(F.regr_count("p.y", "p.x").alias("pairs"), F.regr_sxy("p.y", "p.x").alias("sxy"),
                F.regr_sxx("p.y", "p.x").alias("sxx"), F.regr_syy("p.y", "p.x").alias("syy")))
    return agg.select(station, F.col("lag").cast("int"), F.col("pairs").cast("bigint"),
                      F.bround(pearson(F.col("sxy"), F.col("sxx"), F.col("syy"),
                                       F.col("pairs")), 2).alias("correlation"))


def strongest_lags(correlations: DataFrame, k: int = 5, station: str = "station") -> DataFrame:
    """Per station the ``k`` lags with the largest absolute correlation, ties by smaller lag."""
    w = Window.partitionBy(station).orderBy(F.desc(F.abs("correlation")), F.asc("lag"))
    return (correlations.where(F.col("correlation").isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(station, "rank", "lag", "correlation"))


def as_doubles(readings: DataFrame, measures: list[str] = NUMERIC_MEASURES) -> DataFrame:
    """Readings with numeric measures cast to double."""
    return readings.select(*[F.col(c).cast("double").alias(c) if c in measures else F.col(c)
                             for c in readings.columns])
