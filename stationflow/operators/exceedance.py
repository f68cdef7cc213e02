"""Exceedance reports: daily peaks and runs of consecutive hazardous hours.

Both are grouped aggregates.  The streak uses the gaps-and-islands rule: for
a station's hazardous hours in time order, ``hour index - position`` is
constant along a run of consecutive hours.  Positions come from station-month
buckets, so no task holds a whole station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.series import with_positions
from stationflow.schemas import HAZARD_LEVEL


def _hour_index(ts: str = "observed_at"):
    return F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)


def station_daily_peaks(readings: DataFrame) -> DataFrame:
    """Per station and local day: the highest PM2.5, the first hour it occurred, and counts.

    ``readings`` counts the day's readings, ``above_level`` those above the
    hazardous level.  Days whose PM2.5 is all null have a null peak.
    """
    pm = F.col("pm25").cast("double")
    order = F.struct(pm.alias("v"), (-F.hour("observed_at")).alias("early"))
    return (readings.groupBy("station", F.to_date("observed_at").alias("day"))
            .agg(F.max(pm).alias("peak_pm25"),
                 F.max_by(F.hour("observed_at"), F.when(pm.isNotNull(), order))
                 .cast("int").alias("peak_hour"),
                 F.count("*").alias("readings"),
                 F.count_if(pm > HAZARD_LEVEL).alias("above_level")))


def exceedance_streaks(readings: DataFrame, level: float = HAZARD_LEVEL) -> DataFrame:
    """Per station with hazardous hours: the longest run of consecutive hours above ``level``.

    ``streak_hours`` is the run's length, ``streak_start`` its first hour and
    ``hazardous_hours`` the station's total count above the level.  Ties go to
    the earliest run.
    """
    above = (readings.where(F.col("pm25").cast("double") > level)
             .select("station", "observed_at"))
    pos = with_positions(above)
    runs = (pos.withColumn("_island", _hour_index() - F.col("pos"))
            .groupBy("station", "_island")
            .agg(F.count("*").alias("n"), F.min("observed_at").alias("start")))
    best = runs.groupBy("station").agg(
        F.max_by(F.struct("n", "start"),
                 F.struct("n", (-_hour_index("start")).alias("early"))).alias("b"),
        F.sum("n").alias("hazardous_hours"))
    return best.select("station", F.col("b.n").cast("bigint").alias("streak_hours"),
                       F.col("b.start").alias("streak_start"),
                       F.col("hazardous_hours").cast("bigint"))


def exceedance_calendar(daily_peaks: DataFrame, level: float = HAZARD_LEVEL) -> DataFrame:
    """Per station and month with readings: the days whose peak PM2.5 is above ``level``.

    Days without any PM2.5 value count as days below it.
    """
    return daily_peaks.groupBy("station", F.last_day("day").alias("month_end")).agg(
        F.count_if(F.col("peak_pm25") > level).alias("exceedance_days"))
