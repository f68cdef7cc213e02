"""DuckDB SQL that states what some queries return, used to test the Spark jobs.

Each statement runs over the input tables registered as views under their own
names (``raw_hourly``, ``monitor_sites``, ``reading_docs``, ...).  The shared
definition of the loaded readings lives in ``hourly_readings.sql``.
"""

from __future__ import annotations

from importlib import resources

MEASURES = ["pm25", "pm10", "so2", "no2", "co", "o3", "temp", "pres", "dewp", "rain", "wd", "wspm"]


def _readings_cte() -> str:
    text = resources.files(__package__).joinpath("hourly_readings.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return "WITH " + body.strip()


def _on_readings(select: str) -> str:
    return _readings_cte() + "\n" + select


NULL_COUNTS = "SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {m} IS NULL) AS BIGINT) AS {m}_nulls" for m in MEASURES
) + " FROM readings"

MONTHLY_MEAN = """
SELECT strftime(observed_at, '%Y-%m') AS month,
       round(avg(CAST(pm25 AS DOUBLE)), 2) AS avg_pm25, count(pm25) AS readings
FROM readings WHERE pm25 IS NOT NULL GROUP BY 1 ORDER BY 1"""

HOURLY_PROFILE = """
SELECT CAST(hour(observed_at) AS INTEGER) AS hour_of_day,
       avg(CAST(pm25 AS DOUBLE)) AS mean_pm25, count(*) AS readings
FROM readings GROUP BY 1 ORDER BY 1"""

WEEKDAY_PROFILE = """
SELECT CAST(isodow(observed_at) - 1 AS INTEGER) AS day_of_week, dayname(observed_at) AS day_name,
       avg(CAST(pm25 AS DOUBLE)) AS mean_pm25, count(*) AS readings
FROM readings GROUP BY 1, 2 ORDER BY 1"""

STATION_MEANS = """
SELECT station, mean_pm25, readings,
       CAST(row_number() OVER (ORDER BY mean_pm25 DESC NULLS LAST, station) AS INTEGER) AS rank
FROM (SELECT station, avg(CAST(pm25 AS DOUBLE)) AS mean_pm25, count(pm25) AS readings
      FROM readings GROUP BY station)"""

WIND_DIRECTION_FREQUENCY = """
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, wd) AS INTEGER) AS rank, wd, frequency
FROM (SELECT wd, count(*) AS frequency FROM readings WHERE wd IS NOT NULL GROUP BY wd)
ORDER BY frequency DESC, wd LIMIT 5"""

TOP_STATIONS = """
SELECT CAST(row_number() OVER (ORDER BY avg_pm25 DESC, station_name) AS INTEGER) AS rank,
       station_name, avg_pm25
FROM (SELECT station AS station_name, CAST(round(avg(pm25), 2) AS DOUBLE) AS avg_pm25
      FROM readings WHERE pm25 IS NOT NULL GROUP BY station)
ORDER BY avg_pm25 DESC, station_name LIMIT 5"""

LATEST_READING = "SELECT * FROM readings ORDER BY observed_at DESC, station DESC LIMIT 1"

TIME_RANGE = """
SELECT * FROM readings
WHERE observed_at >= TIMESTAMP '2018-01-01 00:00:00' AND observed_at <= TIMESTAMP '2018-01-03 00:00:00'
ORDER BY observed_at, station"""

DUPLICATE_KEYS = """
SELECT station, observed_at, count(*) AS row_count
FROM (SELECT DISTINCT source_file, line_no, station, observed_at FROM valid)
GROUP BY station, observed_at HAVING count(*) > 1"""

REJECT_RAW_ROWS = """
SELECT DISTINCT source_file, line_no, station,
       concat_ws('-', coalesce(year, ''), coalesce(month, ''), coalesce(day, ''), coalesce(hour, '')) AS raw_time,
       'bad_time' AS reason
FROM timed WHERE observed_at IS NULL"""

STATION_DIMENSION = """
SELECT CAST(site_id AS BIGINT) AS site_id, site_name FROM registry"""

MISSING_REPORT = """
SELECT measure, missing,
       CASE WHEN n > 0 THEN round(100.0 * missing / n, 2) END AS percent,
       CAST(row_number() OVER (ORDER BY missing DESC, measure) AS INTEGER) AS rank
FROM (SELECT count(*) AS n, """ + ", ".join(
    f"count(*) FILTER (WHERE {m} IS NULL) AS {m}" for m in MEASURES) + """ FROM readings)
UNPIVOT (missing FOR measure IN (""" + ", ".join(MEASURES) + "))"

HAZARDOUS_HOURS = """
SELECT station, count(*) AS hazardous_hours, round_even(max(pollutants.PM2_5), 1) AS peak_pm25
FROM reading_docs WHERE pollutants.PM2_5 > 300 GROUP BY station"""

SEASONAL_STATS = """
SELECT season, round_even(m, 2) AS avg_pm25, round_even(mx, 2) AS max_pm25,
       round_even(mn, 2) AS min_pm25, readings,
       CAST(row_number() OVER (ORDER BY m DESC, season) AS INTEGER) AS rank
FROM (SELECT season, avg(pollutants.PM2_5) AS m, max(pollutants.PM2_5) AS mx,
             min(pollutants.PM2_5) AS mn, count(*) AS readings
      FROM reading_docs WHERE pollutants.PM2_5 IS NOT NULL GROUP BY season)"""

STATION_RANKING = """
SELECT CAST(row_number() OVER (ORDER BY m DESC, station) AS INTEGER) AS rank, station,
       round_even(m, 2) AS avg_pm25, round_even(mx, 2) AS max_pm25, readings
FROM (SELECT station, avg(pollutants.PM2_5) AS m, max(pollutants.PM2_5) AS mx, count(*) AS readings
      FROM reading_docs WHERE pollutants.PM2_5 IS NOT NULL GROUP BY station)"""

WORST_READINGS = """
SELECT CAST(row_number() OVER (ORDER BY pollutants.PM2_5 DESC, station, timestamp) AS INTEGER) AS rank,
       station, timestamp, pollutants.PM2_5 AS pm25, weather.TEMP AS temp
FROM reading_docs WHERE pollutants.PM2_5 > 300
ORDER BY pollutants.PM2_5 DESC, station, timestamp LIMIT 10"""

DOC_TIME_RANGE = """
SELECT * FROM reading_docs WHERE timestamp >= '2018-01-01' AND timestamp <= '2018-01-03'
ORDER BY timestamp, station"""

LATEST_DOCUMENT = "SELECT * FROM reading_docs ORDER BY timestamp DESC, station DESC LIMIT 1"


NUMERIC = ["pm25", "pm10", "so2", "no2", "co", "o3", "temp", "pres", "dewp", "rain", "wspm"]
DOC_FIELDS = {"pm25": "pollutants.PM2_5", "pm10": "pollutants.PM10", "so2": "pollutants.SO2",
              "no2": "pollutants.NO2", "co": "pollutants.CO", "o3": "pollutants.O3",
              "temp": "weather.TEMP", "pres": "weather.PRES", "dewp": "weather.DEWP",
              "rain": "weather.RAIN", "wd": "weather.wd", "wspm": "weather.WSPM"}

FLATTEN_DOCUMENTS = "SELECT _id, station, try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') AS observed_at, " \
    + ", ".join(f"{DOC_FIELDS[m]} AS {m}" for m in MEASURES) + " FROM reading_docs"

UNION_LAYOUTS = ("SELECT 'relational' AS layout, station, observed_at, "
                 + ", ".join(m if m == "wd" else f"CAST({m} AS DOUBLE) AS {m}" for m in MEASURES)
                 + " FROM readings UNION ALL SELECT 'document', station, "
                 + "try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S'), "
                 + ", ".join(DOC_FIELDS[m] for m in MEASURES) + " FROM reading_docs")

DESCRIBE_MEASURES = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, count({m}) AS count, avg(CAST({m} AS DOUBLE)) AS mean, "
    f"CASE WHEN count({m}) >= 2 THEN stddev_samp(CAST({m} AS DOUBLE)) END AS std, "
    f"min(CAST({m} AS DOUBLE)) AS min, quantile_cont(CAST({m} AS DOUBLE), 0.25) AS q25, "
    f"quantile_cont(CAST({m} AS DOUBLE), 0.5) AS q50, quantile_cont(CAST({m} AS DOUBLE), 0.75) AS q75, "
    f"max(CAST({m} AS DOUBLE)) AS max FROM readings" for m in NUMERIC)

FILLED = ", filled AS (SELECT station, observed_at, " + ", ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY station ORDER BY observed_at "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value({c} IGNORE NULLS) OVER "
    f"(PARTITION BY station ORDER BY observed_at ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {m}"
    for m, c in ((m, m if m == "wd" else f"CAST({m} AS DOUBLE)") for m in MEASURES)) + " FROM readings)"

FILL_GAPS = "SELECT * FROM filled"

LAG_FEATURES = "SELECT station, observed_at, " + ", ".join(
    f"lag({m}, {k}) OVER (PARTITION BY station ORDER BY observed_at) AS {m}_lag_{k}"
    for m in ["pm25", "so2", "no2", "co", "temp", "wspm"] for k in (1, 2)) + " FROM filled"

MOVING_AVERAGE = """
SELECT station, observed_at, CAST(pm25 AS DOUBLE) AS pm25,
  CAST(sum(pm25) OVER w24 AS DOUBLE) / nullif(count(pm25) OVER w24, 0) AS ma_24,
  CAST(sum(pm25) OVER w72 AS DOUBLE) / nullif(count(pm25) OVER w72, 0) AS ma_72
FROM readings
WINDOW w24 AS (PARTITION BY station ORDER BY observed_at ROWS BETWEEN 23 PRECEDING AND CURRENT ROW),
       w72 AS (PARTITION BY station ORDER BY observed_at ROWS BETWEEN 71 PRECEDING AND CURRENT ROW)"""

TIME_FEATURES = """
SELECT station, observed_at, CAST(year(observed_at) AS INTEGER) AS year,
  CAST(month(observed_at) AS INTEGER) AS month, CAST(day(observed_at) AS INTEGER) AS day,
  CAST(hour(observed_at) AS INTEGER) AS hour, CAST(isodow(observed_at) - 1 AS INTEGER) AS day_of_week,
  CASE WHEN month(observed_at) IN (12, 1, 2) THEN 'Winter' WHEN month(observed_at) IN (3, 4, 5) THEN 'Spring'
       WHEN month(observed_at) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
  sin(2 * pi() * hour(observed_at) / 24) AS hour_sin, cos(2 * pi() * hour(observed_at) / 24) AS hour_cos,
  sin(2 * pi() * month(observed_at) / 12) AS month_sin, cos(2 * pi() * month(observed_at) / 12) AS month_cos,
  station || '_' || strftime(observed_at, '%Y-%m-%dT%H:%M:%S') AS doc_key
FROM readings"""

CORRELATION_MATRIX = " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS pairs, "
    f"CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2 "
    f"AND var_pop(CASE WHEN {y} IS NOT NULL THEN CAST({x} AS DOUBLE) END) > 0 "
    f"AND var_pop(CASE WHEN {x} IS NOT NULL THEN CAST({y} AS DOUBLE) END) > 0 "
    f"THEN corr(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE)) END AS r FROM readings"
    for i, x in enumerate(NUMERIC) for y in NUMERIC[i + 1:])

STATION_COVERAGE = """
SELECT station, min(observed_at) AS first_hour, max(observed_at) AS last_hour, count(*) AS readings,
  CAST(date_diff('hour', min(observed_at), max(observed_at)) + 1 AS BIGINT) AS expected,
  CAST(date_diff('hour', min(observed_at), max(observed_at)) + 1 - count(*) AS BIGINT) AS missing_hours,
  CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM (SELECT station, observed_at,
        date_diff('hour', lag(observed_at) OVER (PARTITION BY station ORDER BY observed_at), observed_at) - 1 AS gap
      FROM readings)
GROUP BY station"""

STATION_DAILY_PEAKS = """
SELECT station, CAST(observed_at AS DATE) AS day, max(CAST(pm25 AS DOUBLE)) AS peak_pm25,
  CAST(arg_min(hour(observed_at), CASE WHEN pm25 IS NOT NULL THEN (-pm25, hour(observed_at)) END) AS INTEGER) AS peak_hour,
  count(*) AS readings, count(*) FILTER (WHERE pm25 > 300) AS above_level
FROM readings GROUP BY station, CAST(observed_at AS DATE)"""

EXCEEDANCE_STREAKS = """
SELECT station, arg_max(n, (n, -epoch(start))) AS streak_hours,
       arg_max(start, (n, -epoch(start))) AS streak_start, sum(n) AS hazardous_hours
FROM (SELECT station, island, count(*) AS n, min(observed_at) AS start
      FROM (SELECT station, observed_at,
              date_diff('hour', TIMESTAMP '1970-01-01', observed_at)
                - row_number() OVER (PARTITION BY station ORDER BY observed_at) AS island
            FROM readings WHERE pm25 > 300)
      GROUP BY station, island)
GROUP BY station"""


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL."""
    return {
        "load_relational": _on_readings("SELECT * FROM readings"),
        "null_counts": _on_readings(NULL_COUNTS),
        "monthly_mean": _on_readings(MONTHLY_MEAN),
        "hourly_profile": _on_readings(HOURLY_PROFILE),
        "weekday_profile": _on_readings(WEEKDAY_PROFILE),
        "station_means": _on_readings(STATION_MEANS),
        "wind_direction_frequency": _on_readings(WIND_DIRECTION_FREQUENCY),
        "top_stations": _on_readings(TOP_STATIONS),
        "latest_reading": _on_readings(LATEST_READING),
        "time_range": _on_readings(TIME_RANGE),
        "duplicate_keys": _on_readings(DUPLICATE_KEYS),
        "reject_raw_rows": _on_readings(REJECT_RAW_ROWS),
        "missing_report": _on_readings(MISSING_REPORT),
        "hazardous_hours": HAZARDOUS_HOURS,
        "seasonal_stats": SEASONAL_STATS,
        "station_ranking": STATION_RANKING,
        "worst_readings": WORST_READINGS,
        "doc_time_range": DOC_TIME_RANGE,
        "latest_document": LATEST_DOCUMENT,
        "flatten_documents": FLATTEN_DOCUMENTS,
        "union_layouts": _on_readings(UNION_LAYOUTS),
        "describe_measures": _on_readings(DESCRIBE_MEASURES),
        "fill_gaps": _readings_cte() + FILLED + "\n" + FILL_GAPS,
        "lag_features": _readings_cte() + FILLED + "\n" + LAG_FEATURES,
        "moving_average": _on_readings(MOVING_AVERAGE),
        "time_features": _on_readings(TIME_FEATURES),
        "correlation_matrix": _on_readings(CORRELATION_MATRIX),
        "station_coverage": _on_readings(STATION_COVERAGE),
        "station_daily_peaks": _on_readings(STATION_DAILY_PEAKS),
        "exceedance_streaks": _on_readings(EXCEEDANCE_STREAKS),
    }


def station_registry_sql() -> str:
    """Registry ids after a load (site_id, site_name), for comparing station numbering."""
    return _on_readings(STATION_DIMENSION)
