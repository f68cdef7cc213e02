"""Queries the document store answers over its nested documents.

These read the stored documents as they are: nested fields are addressed
directly (``pollutants.PM2_5``) so the Parquet scan reads only the leaves a
query needs, and means are rounded half to even as the document store's
aggregation pipeline does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.calendar import season_of
from stationflow.schemas import COMPASS_POINTS, HAZARD_LEVEL


def _pm():
    return F.col("pollutants.PM2_5")


def hazardous_hours(docs: DataFrame, level: float = HAZARD_LEVEL) -> DataFrame:
    """Per station, documents with PM2.5 strictly above ``level`` and their peak (1 place)."""
    return (docs.where(_pm() > level).groupBy("station")
            .agg(F.count("*").alias("hazardous_hours"),
                 F.bround(F.max(_pm()), 1).alias("peak_pm25"))
            .orderBy(F.desc("hazardous_hours"), "station"))


def seasonal_stats(docs: DataFrame) -> DataFrame:
    """PM2.5 mean, max, min and count per stored season, ranked by unrounded mean."""
    stats = (docs.where(_pm().isNotNull()).groupBy("season")
             .agg(F.avg(_pm()).alias("mean"), F.max(_pm()).alias("mx"), F.min(_pm()).alias("mn"),
                  F.count("*").alias("readings")))
    w = Window.orderBy(F.desc("mean"), F.asc("season"))
    return stats.select("season", F.bround("mean", 2).alias("avg_pm25"),
                        F.bround("mx", 2).alias("max_pm25"), F.bround("mn", 2).alias("min_pm25"),
                        "readings", F.row_number().over(w).cast("int").alias("rank"))


def season_ratio(seasonal: DataFrame) -> DataFrame:
    """Winter mean over summer mean, from the rounded seasonal means, to 2 places."""
    one = seasonal.agg(
        F.max(F.when(F.col("season") == "Winter", F.col("avg_pm25"))).alias("winter_avg"),
        F.max(F.when(F.col("season") == "Summer", F.col("avg_pm25"))).alias("summer_avg"))
    ratio = F.when(F.col("summer_avg") != 0,
                   F.bround(F.col("winter_avg") / F.col("summer_avg"), 2))
    return one.select("winter_avg", "summer_avg", ratio.alias("ratio"))


def station_ranking(docs: DataFrame) -> DataFrame:
    """Stations by mean PM2.5 (rank 1 highest), with peak and count of non-null values."""
    stats = (docs.where(_pm().isNotNull()).groupBy("station")
             .agg(F.avg(_pm()).alias("mean"), F.max(_pm()).alias("mx"), F.count("*").alias("readings")))
    w = Window.orderBy(F.desc("mean"), F.asc("station"))
    return stats.select(F.row_number().over(w).cast("int").alias("rank"), "station",
                        F.bround("mean", 2).alias("avg_pm25"), F.bround("mx", 2).alias("max_pm25"),
                        "readings")


def worst_readings(docs: DataFrame, level: float = HAZARD_LEVEL, k: int = 10) -> DataFrame:
    """The ``k`` highest PM2.5 documents above ``level``, ties by station then timestamp."""
    top = (docs.where(_pm() > level)
           .select("station", "timestamp", _pm().alias("pm25"),
                   F.col("weather.TEMP").alias("temp"))
           .orderBy(F.desc("pm25"), "station", "timestamp").limit(k))
    w = Window.orderBy(F.desc("pm25"), "station", "timestamp")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "station", "timestamp", "pm25", "temp")


def doc_time_range(docs: DataFrame, start: str, end: str,
                   station: str | None = None) -> DataFrame:
    """Documents with ``start <= timestamp <= end`` compared as text, as the store does.

    A date-only end such as ``2018-01-03`` sorts before every hour of that day,
    so that day is left out.
    """
    out = docs.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") <= F.lit(end)))
    if station:
        out = out.where(F.col("station") == F.lit(station))
    return out.orderBy("timestamp", "station")


def latest_document(docs: DataFrame) -> DataFrame:
    """The document with the greatest timestamp text; ties to the last station name."""
    return docs.orderBy(F.desc("timestamp"), F.desc("station")).limit(1)


def doc_consistency_issues(docs: DataFrame) -> DataFrame:
    """One row per (document, issue) for stored parts that contradict the document.

    Issues: ``time_parts_mismatch`` (detail ``y-M-d-H`` as stored),
    ``season_mismatch`` (detail the stored season), ``unknown_wd`` (detail the
    stored wind text), ``null_pollutants`` and ``null_weather``.
    """
    ts = F.col("timestamp")
    parts = [F.substring(ts, 1, 4).try_cast("int"), F.substring(ts, 6, 2).try_cast("int"),
             F.substring(ts, 9, 2).try_cast("int"), F.substring(ts, 12, 2).try_cast("int")]
    stored = [F.col("year"), F.col("month"), F.col("day"), F.col("hour")]
    time_bad = F.lit(False)
    for a, b in zip(stored, parts):
        time_bad = time_bad | ~a.eqNullSafe(b)
    wd = F.col("weather.wd")
    issues = F.array(
        F.when(time_bad, F.struct(F.lit("time_parts_mismatch").alias("issue"),
                                  F.concat_ws("-", *[c.cast("string") for c in stored])
                                  .alias("detail"))),
        F.when(~F.col("season").eqNullSafe(season_of(F.col("month"))),
               F.struct(F.lit("season_mismatch").alias("issue"), F.col("season").alias("detail"))),
        F.when(wd.isNotNull() & ~wd.isin(COMPASS_POINTS),
               F.struct(F.lit("unknown_wd").alias("issue"), wd.alias("detail"))),
        F.when(F.col("pollutants").isNull(),
               F.struct(F.lit("null_pollutants").alias("issue"),
                        F.lit(None).cast("string").alias("detail"))),
        F.when(F.col("weather").isNull(),
               F.struct(F.lit("null_weather").alias("issue"),
                        F.lit(None).cast("string").alias("detail"))),
    )
    return (docs.select("_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("i"))
            .select("_id", "i.issue", "i.detail"))
