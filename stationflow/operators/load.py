"""Raw CSV rows to typed, keyed station-hour readings.

The raw table holds one row per line of a delivered CSV file, every field as
text.  Files overlap: stations re-send corrected files, the busy station
re-sends archive extracts many times, and some files are listed twice.  The
load rules are:

* a line is *valid* when its trimmed year, month, day and hour form a real
  local hour; other lines go to a quarantine with reason ``bad_time``;
* lines are ordered by ``(source_file, line_no)``; identical repeated rows
  count once;
* one reading per distinct ``(station, observed_at)``: its lineage
  (``source_file``, ``source_row_no``) comes from the key's first line and all
  twelve measures together from its last line, nulls included;
* measures are decimals rounded half away from zero to 2 places; a null token
  or junk text is null.

Scale notes.  The reading key is aggregated with ``min`` / ``max_by`` over the
line order, which Spark computes partially on the map side: repeated sends of
the same hour collapse before the shuffle, so the busy station's many copies
never reach a single task as raw rows.  No step deduplicates whole rows with a
shuffle of its own, because identical copies cannot change a min or max.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.parsing import (assemble_timestamp, is_junk_measure,
                                           parse_decimal, parse_double, parse_text)
from stationflow.schemas import (DECIMAL_TYPES, DEFAULT_CITY, MEASURES,
                                 NUMERIC_MEASURES, RAW_MEASURE_COLUMNS,
                                 RAW_NUMERIC_FIELDS)

LINE_ORDER = ["source_file", "line_no"]


def _line_order() -> Column:
    return F.struct(*[F.col(c) for c in LINE_ORDER])


def with_observed_at(raw: DataFrame) -> DataFrame:
    """Adds ``observed_at``, the local hour of the line, null when the time parts are invalid."""
    return raw.withColumn("observed_at", assemble_timestamp("year", "month", "day", "hour"))


def valid_lines(raw: DataFrame) -> DataFrame:
    """Raw lines whose time parts form a real hour, with ``observed_at``."""
    return with_observed_at(raw).where(F.col("observed_at").isNotNull())


def _source(m: str, prefix: str) -> Column:
    # Inside an aggregated struct (prefix given) fields carry canonical names.
    return F.col(prefix + m) if prefix else F.col(RAW_MEASURE_COLUMNS[m])


def typed_measures(prefix: str = "") -> list[Column]:
    """The twelve measures typed for the relational layout from raw text columns."""
    cols = []
    for m in MEASURES:
        src = _source(m, prefix)
        if m == "wd":
            cols.append(parse_text(src).alias(m))
        else:
            cols.append(parse_decimal(src, DECIMAL_TYPES[m]).alias(m))
    return cols


def double_measures(prefix: str = "") -> list[Column]:
    """The twelve measures as unrounded doubles (wd as text) from raw text columns."""
    cols = []
    for m in MEASURES:
        src = _source(m, prefix)
        cols.append((parse_text(src) if m == "wd" else parse_double(src)).alias(m))
    return cols


def staging_rows(raw: DataFrame) -> DataFrame:
    """Typed staging table: every raw row, with file and line lineage and typed fields.

    Identical repeated rows are kept, as delivered.  ``observed_at`` is null for
    lines that the load rejects.
    """
    def part(c):
        return F.trim(F.col(c)).try_cast(T.IntegerType()).alias(c)

    return with_observed_at(raw).select(
        "source_file", F.col("line_no").alias("source_row_no"), "received_at",
        F.trim(F.col("row_no")).try_cast(T.IntegerType()).alias("no"),
        part("year"), part("month"), part("day"), part("hour"),
        *typed_measures(), F.col("station").alias("station_name"), "observed_at")


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct raw line whose time parts are not a real hour.

    ``raw_time`` joins the four parts as written with ``-`` so the line can be
    traced back and re-sent.
    """
    bad = with_observed_at(raw).where(F.col("observed_at").isNull())
    return (bad.select(
        "source_file", "line_no", "station",
        F.concat_ws("-", *[F.coalesce(F.col(c), F.lit("")) for c in
                           ("year", "month", "day", "hour")]).alias("raw_time"),
        F.lit("bad_time").alias("reason"))
        .dropDuplicates(LINE_ORDER))


def field_issues(raw: DataFrame) -> DataFrame:
    """Every raw numeric measure field that is neither a null token nor a number.

    These are the values the load silently turns into nulls.  ``value`` is the
    field exactly as written.
    """
    suspect = raw.where(F.greatest(*[is_junk_measure(f) for f in RAW_NUMERIC_FIELDS]))
    stacked = suspect.select(
        "source_file", "line_no",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))
            for f in RAW_NUMERIC_FIELDS])).alias("kv"))
    return (stacked.select("source_file", "line_no", "kv.field", "kv.value")
            .where(is_junk_measure("value"))
            .dropDuplicates(["source_file", "line_no", "field"]))


def key_first_last(valid: DataFrame) -> DataFrame:
    """Per ``(station, observed_at)``: lineage of its first line, raw measures of its last.

    ``min`` and ``max_by`` over the line order are partial aggregates, so
    repeated sends of an hour are combined before the shuffle.
    """
    raw_measures = F.struct(*[F.col(RAW_MEASURE_COLUMNS[m]).alias(m) for m in MEASURES])
    return (valid.groupBy("station", "observed_at")
            .agg(F.min(_line_order()).alias("first_line"),
                 F.max_by(raw_measures, _line_order()).alias("last")))


def station_first_seen(valid: DataFrame) -> DataFrame:
    """Each station name of valid lines with the line order of its first appearance."""
    return valid.groupBy("station").agg(F.min(_line_order()).alias("first_seen"))


def register_stations(sites: DataFrame, first_seen: DataFrame,
                      created_at: Column | None = None) -> DataFrame:
    """The registry plus one row per station name it lacks; known rows are unchanged.

    Names compare exactly.  New stations get ids after the registry's largest,
    numbered in the order they first appear in the delivered files, so a load
    run file by file assigns the same ids as one run over all files.  A new row
    has the default city, is active and was created at ``created_at`` (default:
    now).
    """
    created_at = created_at if created_at is not None else F.current_timestamp()
    sites = sites.select("site_id", "site_name", "city", "is_active", "created_at")
    new = first_seen.join(sites, first_seen.station == sites.site_name, "left_anti")
    # Number new names after the largest known id: one window over the
    # registry plus the new names, both as small as the station count.
    seen_type = new.schema["first_seen"].dataType
    both = (sites.select("site_id", F.lit(None).cast(seen_type).alias("first_seen"),
                         F.lit(None).cast("string").alias("station"))
            .unionByName(new.select(F.lit(None).cast("bigint").alias("site_id"),
                                    "first_seen", "station")))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding,
                                                  Window.unboundedFollowing)
    order = Window.partitionBy(F.col("site_id").isNull()).orderBy("first_seen", "station")
    numbered = (both.withColumn("top_id", F.coalesce(F.max("site_id").over(everything), F.lit(0)))
                .withColumn("n", F.row_number().over(order))
                .where(F.col("site_id").isNull()))
    added = numbered.select(
        (F.col("top_id") + F.col("n")).cast("bigint").alias("site_id"),
        F.col("station").alias("site_name"), F.lit(DEFAULT_CITY).alias("city"),
        F.lit(True).alias("is_active"), created_at.cast("timestamp").alias("created_at"))
    return sites.unionByName(added)


def readings_from_keys(keys: DataFrame, registry: DataFrame) -> DataFrame:
    """Hourly readings from aggregated keys and the station registry.

    The registry, one row per station, goes to the readings: sorting them by station would
    move them all once more, and a busy station's to one task.
    """
    ids = registry.select(F.col("site_id").alias("station_id"),
                          F.col("site_name").alias("station"))
    return (keys.join(F.broadcast(ids), "station")
            .select("station_id", "station", "observed_at",
                    F.col("first_line.source_file").alias("source_file"),
                    F.col("first_line.line_no").cast("int").alias("source_row_no"),
                    *typed_measures("last.")))


def hourly_readings(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """The loaded readings, one row per station and hour, as the hourly view shows them.

    Columns: station_id, station, observed_at, source_file, source_row_no and
    the twelve measures (decimals, wd as text).
    """
    keys = key_first_last(valid_lines(raw))
    registry = register_stations(sites, first_seen_from_keys(keys))
    return readings_from_keys(keys, registry)


def first_seen_from_keys(keys: DataFrame) -> DataFrame:
    """Each station's first line, from the per-key aggregate.

    Built on the same aggregate as the readings, so Spark reuses its shuffle
    instead of scanning and aggregating the raw lines a second time.
    """
    return keys.groupBy("station").agg(F.min("first_line").alias("first_seen"))


def observation_id(station_id: Column, observed_at: Column) -> Column:
    """Surrogate key ``station_id * 10^10 + seconds since 1970`` of the local hour.

    Stable across loads and computed per row, without a global numbering sort.
    """
    secs = (F.unix_date(F.to_date(observed_at)).cast("bigint") * 86400
            + F.hour(observed_at) * 3600 + F.minute(observed_at) * 60)
    return station_id.cast("bigint") * F.lit(10_000_000_000) + secs


def lookup_by_id(readings: DataFrame, ids: DataFrame, id_col: str = "observation_id") -> DataFrame:
    """Full readings for a table of surrogate ids (a left-semi join, so ids may repeat)."""
    keyed = readings.withColumn(
        id_col, observation_id(F.col("station_id"), F.col("observed_at")))
    return keyed.join(ids.select(id_col), id_col, "left_semi")


def normalise(readings: DataFrame, loaded_at: Column | None = None) -> dict[str, DataFrame]:
    """Split hourly readings into the observation, air-quality and weather tables."""
    loaded_at = loaded_at if loaded_at is not None else F.current_timestamp()
    with_id = readings.withColumn(
        "observation_id", observation_id(F.col("station_id"), F.col("observed_at")))
    return {
        "observations": with_id.select(
            "observation_id", "station_id", "observed_at", "source_file",
            "source_row_no", loaded_at.cast("timestamp").alias("created_at")),
        "air_quality_readings": with_id.select(
            "observation_id", "pm25", "pm10", "so2", "no2", "co", "o3"),
        "weather_readings": with_id.select(
            "observation_id", "temp", "pres", "dewp", "rain", "wd", "wspm"),
    }


def hourly_view(stations: DataFrame, observations: DataFrame, air: DataFrame,
                weather: DataFrame) -> DataFrame:
    """Reassemble readings from the four relational tables.

    An observation lacking either child row drops out, as an inner-join view does.
    The station side is the small registry; adaptive execution broadcasts it
    once its size is known.
    """
    st = stations.select(F.col("site_id").alias("station_id"),
                         F.col("site_name").alias("station"))
    return (observations.join(st, "station_id")
            .join(air, "observation_id").join(weather, "observation_id")
            .select("station_id", "station", "observed_at", "source_file",
                    "source_row_no", *MEASURES))


def document_readings(raw: DataFrame) -> DataFrame:
    """Per key the *first* valid line's measures as doubles (the document layout's rule)."""
    raw_measures = F.struct(*[F.col(RAW_MEASURE_COLUMNS[m]).alias(m) for m in MEASURES])
    first = (valid_lines(raw).groupBy("station", "observed_at")
             .agg(F.min_by(raw_measures, _line_order()).alias("first"),
                  F.min(_line_order()).alias("first_line")))
    return first.select("station", "observed_at", "first_line", *double_measures("first."))
