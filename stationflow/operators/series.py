"""Station series split into time buckets, so no task holds a whole station.

Series operators count rows in time order within a station.  A single window
partitioned by station would put a whole station's history in one task, and
one station may hold a large share of all readings.  Here rows are partitioned
by ``(station, bucket)`` instead, where a bucket is a calendar period (a month
by default), so a task holds at most one station-period:

* ``with_positions`` numbers each station's rows 0..n-1 in time order: a row
  number inside its bucket plus the bucket's offset, a running total over the
  small table of bucket sizes;
* ``with_halo`` copies the ``h`` rows just before each bucket's first row into
  that bucket, found with an equi-join on (station, position) against the small
  table of halo positions, so look-backs of up to ``h`` rows work inside a
  bucket window;
* ``rows_before`` gives each bucket the last rows before it as a list, for look-backs
  that need single rows only;
* carried values (the last known value before a bucket, the first after it)
  come from per-bucket summaries and a window over the bucket table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "month"


def bucket_of(ts: Column, unit: str = BUCKET) -> Column:
    """The calendar period of a zone-less timestamp, as a date."""
    if unit == "day":
        return F.to_date(ts)
    return F.trunc(F.to_date(ts), unit)


def in_buckets(df: DataFrame, station: str = "station", ts: str = "observed_at",
               unit: str = BUCKET) -> DataFrame:
    """Adds ``_bucket`` and moves each station's bucket into one task.

    Windows, groups and joins by (station, bucket) that follow need no further shuffle, and
    all plans built on the result share this one.
    """
    return df.withColumn("_bucket", bucket_of(F.col(ts), unit)).repartition(station, "_bucket")


def bucket_table(df: DataFrame, station: str = "station") -> DataFrame:
    """Per (station, bucket): size, offset of its first row and the station's row count."""
    sizes = df.groupBy(station, "_bucket").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(station).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(station)
    return (sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
            .withColumn("_n", F.sum("_size").over(whole)))


def with_positions(df: DataFrame, station: str = "station", ts: str = "observed_at",
                   unit: str = BUCKET) -> DataFrame:
    """Adds ``_bucket``, ``pos`` (0-based row position in the station's series) and ``_n``."""
    b = in_buckets(df, station, ts, unit)
    inner = Window.partitionBy(station, "_bucket").orderBy(ts)
    table = (bucket_table(b, station).select(station, "_bucket", "_offset", "_n")
             .repartition(station, "_bucket"))
    return (b.withColumn("_in", F.row_number().over(inner) - 1).join(table, [station, "_bucket"])
            .withColumn("pos", (F.col("_offset") + F.col("_in")).cast("bigint"))
            .drop("_in", "_offset"))


def with_halo(positioned: DataFrame, h: int, station: str = "station") -> DataFrame:
    """Rows plus copies of the ``h`` rows preceding each bucket, tagged ``_halo``.

    The copies carry the bucket they serve in ``_bucket``; every row keeps its
    position, so windows ordered by ``pos`` inside ``(station, _bucket)`` see the
    look-back they need.
    """
    own = positioned.withColumn("_halo", F.lit(False))
    if h <= 0:
        return own
    starts = (positioned.groupBy(station, "_bucket").agg(F.min("pos").alias("_start"))
              .where(F.col("_start") > 0))
    wanted = starts.select(
        station, F.col("_bucket").alias("_target"),
        F.explode(F.sequence(F.greatest(F.col("_start") - h, F.lit(0)),
                             F.col("_start") - 1)).alias("pos"))
    copies = (positioned.join(wanted, [station, "pos"])
              .withColumn("_bucket", F.col("_target")).drop("_target")
              .withColumn("_halo", F.lit(True)))
    return own.unionByName(copies)


def bucket_window(station: str = "station") -> Window:
    return Window.partitionBy(station, "_bucket").orderBy("pos")


def rows_before(bucketed: DataFrame, columns: list[str], h: int, station: str = "station",
                ts: str = "observed_at") -> DataFrame:
    """Per (station, bucket): ``_before``, the ``h`` rows just before the bucket, latest first.

    Only each bucket's own last ``h`` rows are gathered; the list of an earlier bucket is
    passed on over the small bucket table, through as many buckets as it takes.
    """
    latest = Window.partitionBy(station, "_bucket").orderBy(F.desc(ts))
    ends = (bucketed.select(station, "_bucket", ts, *columns)
            .withColumn("_back", F.row_number().over(latest)).where(F.col("_back") <= h)
            .groupBy(station, "_bucket")
            .agg(F.sort_array(F.collect_list(F.struct("_back", *columns))).alias("_end")))
    earlier = Window.partitionBy(station).orderBy("_bucket").rowsBetween(-h, -1)
    return ends.select(station, "_bucket", F.slice(
        F.flatten(F.reverse(F.collect_list("_end").over(earlier))), 1, h).alias("_before")) \
        .repartition(station, "_bucket")


def carried_values(positioned: DataFrame, columns: list[str],
                   station: str = "station", order: str = "pos") -> DataFrame:
    """Per (station, bucket): each column's last known value before the bucket and first after.

    Built from one summary row per bucket (its last and first non-null value
    per column), carried across buckets by windows over the small bucket table.
    """
    aggs = []
    for c in columns:
        known = F.when(F.col(c).isNotNull(), F.col(order))
        aggs += [F.max_by(F.col(c), known).alias(f"_last_{c}"),
                 F.min_by(F.col(c), known).alias(f"_first_{c}")]
    per_bucket = positioned.groupBy(station, "_bucket").agg(*aggs)
    before = Window.partitionBy(station).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    after = Window.partitionBy(station).orderBy("_bucket").rowsBetween(
        1, Window.unboundedFollowing)
    out = [F.col(station), F.col("_bucket")]
    for c in columns:
        out += [F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_prev_{c}"),
                F.first(f"_first_{c}", ignorenulls=True).over(after).alias(f"_next_{c}")]
    return per_bucket.select(*out).repartition(station, "_bucket")
