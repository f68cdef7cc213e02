"""Load jobs that write the relational and document layouts.

Each job writes to a fresh folder and never over a path it reads.  Tables are
Parquet; timed tables are partitioned by year so range queries prune whole
folders, and carry an ``observed_date`` column whose row-group statistics let
the scan skip row groups (a filter on a zone-less timestamp alone does not).
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.parsing import parse_local_time
from stationflow.operators.documents import append_new, documents_from_raw
from stationflow.operators.load import (first_seen_from_keys, hourly_view, key_first_last,
                                        normalise, readings_from_keys, register_stations,
                                        rejected_lines, staging_rows, valid_lines)
from stationflow.storage import committed_versions, path_exists

LOG = logging.getLogger(__name__)

RELATIONAL_TABLES = ["staging", "stations", "observations", "air_quality_readings",
                     "weather_readings", "rejects"]


@dataclass
class RelationalTables:
    """Paths of one written version of the relational layout."""
    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        df = spark.read.parquet(self.path(name))
        return df.drop("year_part", "observed_date") if name == "observations" else df

    def view(self, spark: SparkSession) -> DataFrame:
        """The hourly view over this version's four tables."""
        return hourly_view(self.read(spark, "stations"), self.read(spark, "observations"),
                           self.read(spark, "air_quality_readings"),
                           self.read(spark, "weather_readings"))

    def view_between(self, spark: SparkSession, start: str, end: str) -> DataFrame:
        """Readings with ``start <= observed_at <= end`` read with pruning.

        The year predicate skips whole partition folders and the date predicate
        lets Parquet statistics skip row groups, before the exact time filter.
        """
        lo, hi = parse_local_time(F.lit(start)), parse_local_time(F.lit(end))
        obs = (between_dates(spark.read.parquet(self.path("observations")), start, end)
               .where((F.col("observed_at") >= lo) & (F.col("observed_at") <= hi))
               .drop("year_part", "observed_date"))
        return hourly_view(self.read(spark, "stations"), obs,
                           self.read(spark, "air_quality_readings"),
                           self.read(spark, "weather_readings"))


def with_dates(timed: DataFrame) -> DataFrame:
    """Adds the columns that a scan is pruned by: the year of a folder, and the date."""
    return (timed.withColumn("observed_date", F.to_date("observed_at"))
            .withColumn("year_part", F.year("observed_at")))


def between_dates(timed: DataFrame, start, end) -> DataFrame:
    """Rows of a table written ``with_dates`` from the date of ``start`` to that of ``end``."""
    lo, hi = (parse_local_time(F.lit(str(t))) for t in (start, end))
    return timed.where(F.col("year_part").between(F.year(lo), F.year(hi))
                       & F.col("observed_date").between(F.to_date(lo), F.to_date(hi)))


def write_readings(readings: DataFrame, path: str) -> None:
    """Write flat hourly readings so that queries for some dates or columns read little else."""
    _write(with_dates(readings), path, ["year_part"])


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_relational(readings: DataFrame, registry: DataFrame, out_dir: str,
                     staging: DataFrame | None = None,
                     rejects: DataFrame | None = None) -> RelationalTables:
    """Write the registry, the three reading tables and optionally staging and rejects."""
    tables = RelationalTables(out_dir)
    parts = normalise(readings)
    _write(registry, tables.path("stations"))
    _write(with_dates(parts["observations"]), tables.path("observations"), ["year_part"])
    _write(parts["air_quality_readings"], tables.path("air_quality_readings"))
    _write(parts["weather_readings"], tables.path("weather_readings"))
    if staging is not None:
        _write(staging, tables.path("staging"))
    if rejects is not None:
        _write(rejects, tables.path("rejects"))
    return tables


def row_counts(spark: SparkSession, tables: RelationalTables) -> DataFrame:
    """Rows written per table, one row per table."""
    out = None
    for name in RELATIONAL_TABLES:
        if not path_exists(spark, tables.path(name)):
            continue
        row = tables.read(spark, name).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


def load_relational_job(raw: DataFrame, sites: DataFrame, out_dir: str) -> RelationalTables:
    """Stage, quarantine, register stations and write the relational layout.

    The raw lines are scanned once per output: staging (all rows), rejects
    (invalid lines) and the keyed readings.  The keyed aggregation is the only
    wide shuffle over raw rows.  The rows written per table are logged and kept in a
    table of their own, ``row_counts``.
    """
    spark = raw.sparkSession
    keys = key_first_last(valid_lines(raw)).persist(StorageLevel.MEMORY_AND_DISK)
    registry = register_stations(sites, first_seen_from_keys(keys)).persist(
        StorageLevel.MEMORY_AND_DISK)
    readings = readings_from_keys(keys, registry)
    try:
        tables = write_relational(readings, registry, out_dir,
                                  staging=staging_rows(raw), rejects=rejected_lines(raw))
    finally:
        keys.unpersist()
        registry.unpersist()
    _write(row_counts(spark, tables), tables.path("row_counts"))
    for r in tables.read(spark, "row_counts").collect():
        LOG.info("%s: %d rows written", r["table"], r["rows"])
    return tables


@dataclass
class DocumentLoad:
    """Result of one document load: the collection folder, and the valid lines it inserted,
    skipped (their hour has a document already) and saw in total."""
    collection: str
    inserted: int
    skipped: int
    total: int


def load_documents_job(spark: SparkSession, raw: DataFrame, collection_dir: str,
                       version: str) -> DocumentLoad:
    """Idempotent document load into a versioned collection folder.

    The collection is a folder of versions; each load reads the newest version,
    inserts only keys it lacks and writes the union as a new version.  Loading
    the same lines again inserts nothing.  Counts are logged.
    """
    batch = documents_from_raw(raw)
    versions = committed_versions(spark, collection_dir)
    if versions:
        existing = spark.read.parquet(os.path.join(collection_dir, versions[-1]))
    else:
        existing = spark.createDataFrame([], batch.schema)
    merged, inserted = append_new(existing, batch)
    target = os.path.join(collection_dir, version)
    merged.write.mode("errorifexists").parquet(target)
    written = spark.read.parquet(target)
    n_new = written.count() - existing.count()
    n_lines = valid_lines(raw).select("source_file", "line_no").distinct().count()
    LOG.info("%d documents inserted, %d skipped, %d in total", n_new, n_lines - n_new, n_lines)
    return DocumentLoad(target, n_new, n_lines - n_new, n_lines)

