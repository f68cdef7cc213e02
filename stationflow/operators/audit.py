"""Checks on what a load saw and wrote: duplicates, per-file reports, rule violations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.load import LINE_ORDER, rejected_lines, valid_lines


def distinct_valid_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct valid line: file, line, station and hour."""
    return (valid_lines(raw).select("source_file", "line_no", "station", "observed_at")
            .dropDuplicates(LINE_ORDER))


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Station-hours that arrive on more than one distinct valid line, with the line count."""
    return (distinct_valid_lines(raw).groupBy("station", "observed_at")
            .agg(F.count("*").alias("row_count"))
            .where(F.col("row_count") > 1))


def load_report(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows listed, distinct lines, rejected lines, hour range, revised keys.

    A key of a file is *revised* when a valid line of a file earlier in name
    order holds the same station-hour.  The earliest file of each key is found
    with one aggregate over distinct (key, file) pairs; no window runs over lines.
    """
    listed = raw.groupBy("source_file").agg(
        F.min("station").alias("station"), F.min("received_at").alias("received_at"),
        F.count("*").alias("listed_rows"), F.count_distinct("line_no").alias("lines"))
    rejected = (rejected_lines(raw).groupBy("source_file")
                .agg(F.count("*").alias("rejected")))
    valid = valid_lines(raw).select("source_file", "station", "observed_at")
    span = valid.groupBy("source_file").agg(F.min("observed_at").alias("first_hour"),
                                            F.max("observed_at").alias("last_hour"))
    key_files = valid.dropDuplicates(["station", "observed_at", "source_file"])
    first_file = key_files.groupBy("station", "observed_at").agg(
        F.min("source_file").alias("first_file"))
    revised = (key_files.join(first_file, ["station", "observed_at"])
               .where(F.col("source_file") > F.col("first_file"))
               .groupBy("source_file").agg(F.count("*").alias("revised")))
    return (listed.join(rejected, "source_file", "left").join(span, "source_file", "left")
            .join(revised, "source_file", "left")
            .select("source_file", "station", "received_at",
                    F.col("listed_rows").cast("bigint"), F.col("lines").cast("bigint"),
                    F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
                    "first_hour", "last_hour",
                    F.coalesce("revised", F.lit(0)).cast("bigint").alias("revised")))


def constraint_audit(sites: DataFrame, readings: DataFrame, raw: DataFrame) -> DataFrame:
    """Rule violations between the registry and the readings, one row per (rule, station).

    * ``unregistered_station``: readings of a name the registry lacks;
    * ``restrict_delete``: a registered site with readings cannot be deleted;
    * ``duplicate_key``: station-hours delivered on more than one distinct line.
    """
    per_station = readings.groupBy("station").agg(F.count("*").alias("count"))
    names = sites.select(F.col("site_name").alias("station"))
    unregistered = (per_station.join(names, "station", "left_anti")
                    .select(F.lit("unregistered_station").alias("rule"), "station", "count"))
    restrict = (per_station.join(names, "station", "left_semi")
                .select(F.lit("restrict_delete").alias("rule"), "station", "count"))
    dups = (duplicate_keys(raw).groupBy("station").agg(F.count("*").alias("count"))
            .select(F.lit("duplicate_key").alias("rule"), "station", "count"))
    return (unregistered.unionByName(restrict).unionByName(dups)
            .select("rule", "station", F.col("count").cast("bigint")))


def approx_station_hours(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per station of valid lines: exact line count and approximate distinct hours.

    Distinct hours use a HyperLogLog sketch merged across partitions, so the
    busy station's repeated archives never need an exact distinct set in one task.
    """
    return (valid_lines(raw).groupBy("station")
            .agg(F.count("*").alias("lines"),
                 F.approx_count_distinct("observed_at", relative_error).alias("distinct_hours"))
            .select("station", F.col("lines").cast("bigint"),
                    F.col("distinct_hours").cast("bigint")))


def table_counts(registry: DataFrame, readings: DataFrame, documents: DataFrame,
                 raw: DataFrame) -> DataFrame:
    """One row with the size of every table the loads write.

    ``observations``, ``air_quality_readings`` and ``weather_readings`` each hold
    one row per reading; ``staged`` counts raw rows including identical copies.
    """
    n_readings = readings.agg(F.count("*").alias("n"))
    parts = {
        "stations": registry.agg(F.count("*").alias("n")),
        "observations": n_readings,
        "air_quality_readings": n_readings,
        "weather_readings": n_readings,
        "documents": documents.agg(F.count("*").alias("n")),
        "staged": raw.agg(F.count("*").alias("n")),
        "rejected": rejected_lines(raw).agg(F.count("*").alias("n")),
    }
    long = None
    for name, df in parts.items():
        row = df.select(F.lit(name).alias("table"), F.col("n").cast("bigint").alias("n"))
        long = row if long is None else long.unionByName(row)
    names = list(parts)
    wide = long.groupBy().pivot("table", names).agg(F.first("n"))
    return wide.select(*[F.col(c).cast("bigint").alias(c) for c in names])

