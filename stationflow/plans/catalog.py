"""Ready-made jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

These wire the sources to the operators with the default parameters a
monitoring team runs daily.  Everything stays lazy except the jobs whose
purpose is to write tables (the loads), which write to a fresh folder under
the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import (audit, docstore, documents, exceedance, history, load, profile,
                                   timeseries, trend)
from stationflow.plans.loads import (RelationalTables, between_dates, load_documents_job,
                                     load_relational_job, write_readings)
from stationflow.schemas import HOURLY_VIEW_COLUMNS, MEASURES
from stationflow.sources import tables
from stationflow.storage import content_mark, job_dir, kept

# Default range of the range endpoints' checks.
DEFAULT_RANGE = ("2018-01-01", "2018-01-03 00:00")
DEFAULT_DOC_RANGE = ("2018-01-01", "2018-01-03")


def _raw(spark, data_dir):
    return tables.raw_hourly(spark, data_dir)


def _sites(spark, data_dir):
    return tables.monitor_sites(spark, data_dir)


def _docs(spark, data_dir):
    return tables.reading_docs(spark, data_dir)


_LOADED: dict[tuple, str] = {}


def folder_state(spark: SparkSession, data_dir: str) -> tuple:
    """Names a data folder as it is now; what is kept for it is valid as long."""
    return (data_dir, *(content_mark(spark, tables.table_path(data_dir, t))
                        for t in ("raw_hourly", "monitor_sites")))


def input_state(spark: SparkSession, data_dir: str) -> tuple:
    """As ``folder_state``, for what is kept within one session only."""
    return (spark.sparkContext.applicationId, *folder_state(spark, data_dir))


def _stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    key = input_state(spark, data_dir)
    if key not in _LOADED:
        path = job_dir(spark, "readings")
        write_readings(load.hourly_readings(_raw(spark, data_dir), _sites(spark, data_dir)), path)
        _LOADED[key] = path
    return spark.read.parquet(_LOADED[key])


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded hourly readings of a data folder, as every query reads them.

    They are derived from the raw lines and the registry once per session and state of
    the input files, and written as Parquet in the shared folder: a team loads once and
    then queries the loaded table, reading only the columns that a query uses.
    """
    return _stored_readings(spark, data_dir).select(*HOURLY_VIEW_COLUMNS)


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station registry after a load: known sites plus stations first seen in valid lines.

    A station's first valid line is the earliest first line of its readings, so
    the registry comes from the loaded readings without rescanning raw lines.
    """
    first = readings(spark, data_dir).groupBy("station").agg(
        F.min(F.struct("source_file", "source_row_no")).alias("first_seen"))
    return load.register_stations(_sites(spark, data_dir), first)


def collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document collection a load of the raw lines builds (first line per key wins)."""
    return documents.documents_from_raw(_raw(spark, data_dir))


def written(table: DataFrame, job: str) -> DataFrame:
    """The table as read back from a fresh folder that it was written to."""
    path = job_dir(table.sparkSession, job)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


# ---- loads -------------------------------------------------------------------------

def load_relational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the relational load into a fresh folder and return its hourly view."""
    written = load_relational_job(_raw(spark, data_dir), _sites(spark, data_dir),
                                  job_dir(spark, "load_relational"))
    return written.view(spark)


def loaded_tables(spark: SparkSession, data_dir: str) -> RelationalTables:
    """The tables that an earlier relational load of the data folder wrote.

    Only a folder that was never loaded in its present state is loaded here.
    """
    return RelationalTables(kept(
        spark, "loaded_tables", folder_state(spark, data_dir),
        lambda path: load_relational_job(_raw(spark, data_dir), _sites(spark, data_dir), path)))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents into a fresh collection, load the same lines again, return the collection.

    The second load must insert nothing; it raises otherwise.
    """
    folder = job_dir(spark, "load_documents")
    raw = _raw(spark, data_dir)
    first = load_documents_job(spark, raw, folder, "v00001")
    again = load_documents_job(spark, raw, folder, "v00002")
    if again.inserted != 0:
        raise RuntimeError(f"repeated document load inserted {again.inserted} documents")
    return spark.read.parquet(first.collection)


def reject_raw_rows(spark, data_dir):
    """Write the quarantine: raw lines whose time parts are not a real hour, one row per line."""
    return written(load.rejected_lines(_raw(spark, data_dir)), "quarantine")


def raw_field_issues(spark, data_dir):
    """Raw measure fields that are neither a missing-value token nor a number."""
    return load.field_issues(_raw(spark, data_dir))


def load_report(spark, data_dir):
    """Per delivered file: rows, distinct lines, rejected lines, hour range and revised keys."""
    return audit.load_report(_raw(spark, data_dir))


def document_load_counts(spark, data_dir):
    """Per delivered file: documents an idempotent load inserts and skips."""
    return documents.document_load_counts(_raw(spark, data_dir))


def station_dimension(spark, data_dir):
    """Write the registry brought up to date with every station name in valid lines."""
    return written(registry(spark, data_dir), "stations")


def duplicate_keys(spark, data_dir):
    """Station-hours delivered on more than one distinct valid line."""
    return audit.duplicate_keys(_raw(spark, data_dir))


def constraint_audit(spark, data_dir):
    """Registry and reading rule violations: unregistered, undeletable, duplicated."""
    return audit.constraint_audit(_sites(spark, data_dir), readings(spark, data_dir),
                                  _raw(spark, data_dir))


def table_counts(spark, data_dir):
    """One row with the size of every table the loads write."""
    return audit.table_counts(registry(spark, data_dir), readings(spark, data_dir),
                              collection(spark, data_dir), _raw(spark, data_dir))


def approx_station_hours(spark, data_dir):
    """Per station: exact line count and approximate distinct hours delivered."""
    return audit.approx_station_hours(_raw(spark, data_dir))


# ---- profiles of the loaded readings -------------------------------------------------

def null_counts(spark, data_dir):
    """One row of null counts per measure over the loaded readings."""
    return profile.null_counts(readings(spark, data_dir))


def missing_report(spark, data_dir):
    """Missing values per measure, count and percentage, worst first."""
    return profile.missing_report(readings(spark, data_dir))


def describe_measures(spark, data_dir):
    """Count, mean, deviation, min, exact quartiles and max per numeric measure."""
    return profile.describe_measures(readings(spark, data_dir))


def approx_describe(spark, data_dir):
    """As describe_measures with sketch-based quartiles for very large inputs."""
    return profile.describe_measures(readings(spark, data_dir), approximate=True)


def histogram_bins(spark, data_dir):
    """Counts in 60 equal-width bins per numeric measure."""
    return profile.histogram_bins(readings(spark, data_dir))


def kernel_density(spark, data_dir):
    """Gaussian density curve per numeric measure on 200 grid points."""
    return profile.kernel_density(readings(spark, data_dir))


def correlation_matrix(spark, data_dir):
    """Pairwise-complete Pearson correlations of the eleven numeric measures."""
    return profile.correlation_matrix(readings(spark, data_dir))


def monthly_mean_by_station(spark, data_dir):
    """Mean of each measure per station and month, empty months kept."""
    return profile.monthly_mean_by_station(readings(spark, data_dir))


def monthly_mean(spark, data_dir):
    """Mean PM2.5 per calendar month over all readings, to 2 places."""
    return profile.monthly_mean(readings(spark, data_dir))


def hourly_profile(spark, data_dir):
    """Mean PM2.5 by hour of day."""
    return profile.hourly_profile(readings(spark, data_dir))


def weekday_profile(spark, data_dir):
    """Mean PM2.5 by day of week, Monday first."""
    return profile.weekday_profile(readings(spark, data_dir))


def station_means(spark, data_dir):
    """Unrounded mean PM2.5 per station with its rank."""
    return profile.station_means(readings(spark, data_dir))


def wind_direction_frequency(spark, data_dir):
    """The five most frequent wind directions."""
    return profile.category_frequency(readings(spark, data_dir), "wd", 5)


def top_stations(spark, data_dir):
    """The five stations with the highest mean PM2.5, through the relational tables."""
    rd = readings(spark, data_dir)
    parts = load.normalise(rd)
    return profile.top_stations(registry(spark, data_dir), parts["observations"],
                                parts["air_quality_readings"])


def latest_reading(spark, data_dir):
    """The most recent reading; ties go to the last station name."""
    return profile.latest_reading(readings(spark, data_dir))


def time_range(spark, data_dir, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1],
               station=None, limit=None):
    """Readings between two times, oldest first, optionally for one station."""
    near = between_dates(_stored_readings(spark, data_dir), start, end)
    return profile.time_range(near.select(*HOURLY_VIEW_COLUMNS), start, end, station, limit)


def station_coverage(spark, data_dir):
    """Per station: span, readings, missing hours and the longest gap."""
    return profile.station_coverage(readings(spark, data_dir))


def export_json_lines(spark, data_dir):
    """Readings as JSON lines, written to a fresh folder and returned with their keys."""
    from stationflow.sources.export import readings_json, write_json_lines
    out = readings_json(readings(spark, data_dir))
    folder = job_dir(spark, "export_json_lines")
    write_json_lines(out, folder)
    return spark.read.parquet(folder + "/keyed")


# ---- the document store ----------------------------------------------------------------

def flatten_documents(spark, data_dir):
    """Stored documents in the flat reading schema."""
    return documents.flatten_documents(_docs(spark, data_dir))


def hazardous_hours(spark, data_dir):
    """Per station of the document store: hours above 300 and their peak."""
    return docstore.hazardous_hours(_docs(spark, data_dir))


def seasonal_stats(spark, data_dir):
    """PM2.5 statistics per stored season in the document store."""
    return docstore.seasonal_stats(_docs(spark, data_dir))


def season_ratio(spark, data_dir):
    """Winter mean over summer mean, from the rounded seasonal means."""
    return docstore.season_ratio(docstore.seasonal_stats(_docs(spark, data_dir)))


def station_ranking(spark, data_dir):
    """Document-store stations ranked by mean PM2.5."""
    return docstore.station_ranking(_docs(spark, data_dir))


def worst_readings(spark, data_dir):
    """The ten highest PM2.5 documents above 300."""
    return docstore.worst_readings(_docs(spark, data_dir))


def doc_time_range(spark, data_dir, start=DEFAULT_DOC_RANGE[0], end=DEFAULT_DOC_RANGE[1],
                   station=None):
    """Documents between two times compared as ISO text, as the store does."""
    return docstore.doc_time_range(_docs(spark, data_dir), start, end, station)


def latest_document(spark, data_dir):
    """The document with the greatest timestamp text."""
    return docstore.latest_document(_docs(spark, data_dir))


def doc_consistency_issues(spark, data_dir):
    """Stored documents whose parts contradict themselves."""
    return docstore.doc_consistency_issues(_docs(spark, data_dir))


def union_layouts(spark, data_dir):
    """Relational and document readings in one flat table, tagged by layout."""
    rel = (timeseries.as_doubles(readings(spark, data_dir))
           .select(F.lit("relational").alias("layout"), "station", "observed_at", *MEASURES))
    doc = (documents.flatten_documents(_docs(spark, data_dir))
           .select(F.lit("document").alias("layout"), "station", "observed_at", *MEASURES))
    return rel.unionByName(doc)


def layout_agreement(spark, data_dir):
    """Whether the relational and document layouts of the same lines rank stations alike."""
    from pyspark.sql import Window
    rel = (readings(spark, data_dir).groupBy("station")
           .agg(profile.exact_mean("pm25").alias("relational_avg")))
    doc = (collection(spark, data_dir).groupBy("station")
           .agg(F.avg("pollutants.PM2_5").alias("document_avg")))
    both = rel.join(doc, "station", "left")
    rw = Window.orderBy(F.desc_nulls_last("relational_avg"), "station")
    dw = Window.orderBy(F.desc_nulls_last("document_avg"), "station")
    return (both.withColumn("relational_rank", F.row_number().over(rw).cast("int"))
            .withColumn("document_rank", F.row_number().over(dw).cast("int"))
            .withColumn("same_rank", F.col("relational_rank") == F.col("document_rank")))


# ---- series ------------------------------------------------------------------------------

def fill_gaps(spark, data_dir):
    """Measures filled forward, then backward, within each station."""
    return timeseries.fill_gaps(readings(spark, data_dir))


def lag_features(spark, data_dir):
    """Values one and two rows back per station for six measures."""
    return timeseries.lag_features(timeseries.fill_buckets(readings(spark, data_dir)))


def moving_average(spark, data_dir, start=None, end=None):
    """Trailing 24- and 72-reading mean PM2.5 per station."""
    return timeseries.moving_average(readings(spark, data_dir), start=start, end=end)


def lag_correlation(spark, data_dir):
    """Correlation of PM2.5 with wind speed 1 to 24 rows earlier, per station."""
    return timeseries.lag_correlation(readings(spark, data_dir))


def strongest_lags(spark, data_dir):
    """Per station, the five most strongly correlated wind-speed lags."""
    return timeseries.strongest_lags(timeseries.lag_correlation(readings(spark, data_dir)))


# ---- exceedance reports -----------------------------------------------------------------

def station_daily_peaks(spark, data_dir):
    """Per station and day, the peak PM2.5 and its hour, for daily exceedance reports."""
    return exceedance.station_daily_peaks(readings(spark, data_dir))


def exceedance_streaks(spark, data_dir):
    """Per station, the longest run of consecutive hours above the hazardous level."""
    return exceedance.exceedance_streaks(readings(spark, data_dir))


def station_exceedance_calendar(spark, data_dir):
    """Per station and month, the days whose peak PM2.5 is above the hazardous level."""
    return exceedance.exceedance_calendar(exceedance.station_daily_peaks(readings(spark, data_dir)))


# ---- trends and transport -----------------------------------------------------------------

def trend_decomposition(spark, data_dir):
    """Each station's monthly PM2.5 split into trend, season and remainder."""
    return trend.decompose_months(monthly_mean_by_station(spark, data_dir))


def pollution_transport(spark, data_dir):
    """For each two stations of a city, by how many hours one's PM2.5 follows the other's."""
    return trend.follow_lags(readings(spark, data_dir), _sites(spark, data_dir))


# ---- requests and corrections ---------------------------------------------------------------

def request_history(spark, data_dir, hours: int = 24):
    """For each logged request, the readings of the hours up to the requested one."""
    stored = loaded_tables(spark, data_dir)
    return history.request_history(
        tables.predict_requests(spark, data_dir), stored.read(spark, "stations"),
        spark.read.parquet(stored.path("observations")),
        stored.read(spark, "air_quality_readings"), stored.read(spark, "weather_readings"), hours)


def reading_history(spark, data_dir):
    """Write every value that each station-hour has had, with the time it held."""
    return written(history.value_periods(_raw(spark, data_dir)), "reading_history")
