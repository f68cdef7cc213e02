-- Loaded hourly readings (one row per station and local hour) from raw CSV lines.
-- Valid lines: trimmed whole-number time parts forming a real hour.
-- Lineage from the key's first line, measures from its last line, in (source_file, line_no) order.
-- New station names get ids after the registry's largest, in order of first appearance.
lines AS (
    SELECT *,
        trim(year) AS ty, trim(month) AS tm, trim(day) AS td, trim(hour) AS th
    FROM raw_hourly
),
parts AS (
    SELECT *,
        CASE WHEN regexp_full_match(ty, '[+-]?[0-9]+') AND regexp_full_match(tm, '[+-]?[0-9]+')
              AND regexp_full_match(td, '[+-]?[0-9]+') AND regexp_full_match(th, '[+-]?[0-9]+')
             THEN 1 ELSE 0 END AS ints
    FROM lines
),
timed AS (
    SELECT *,
        CASE WHEN ints = 1
              AND try_cast(ty AS INTEGER) BETWEEN 1 AND 9999
              AND try_cast(tm AS INTEGER) BETWEEN 1 AND 12
              AND try_cast(th AS INTEGER) BETWEEN 0 AND 23
              AND try_cast(td AS INTEGER) BETWEEN 1 AND day(last_day(make_date(
                    try_cast(ty AS INTEGER), try_cast(tm AS INTEGER), 1)))
             THEN make_timestamp(try_cast(ty AS BIGINT), try_cast(tm AS BIGINT),
                                 try_cast(td AS BIGINT), try_cast(th AS BIGINT), 0, 0)
        END AS observed_at
    FROM parts
),
valid AS (SELECT * FROM timed WHERE observed_at IS NOT NULL),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY station, observed_at ORDER BY source_file, line_no) AS first_rank,
        row_number() OVER (PARTITION BY station, observed_at ORDER BY source_file DESC, line_no DESC) AS last_rank
    FROM valid
),
firsts AS (SELECT station, observed_at, source_file, line_no FROM ranked WHERE first_rank = 1),
lasts AS (SELECT * FROM ranked WHERE last_rank = 1),
seen AS (
    SELECT station, min(source_file) AS f FROM valid GROUP BY station
),
seen_first AS (
    SELECT s.station, s.f, min(v.line_no) AS l
    FROM seen s JOIN valid v ON v.station = s.station AND v.source_file = s.f
    GROUP BY s.station, s.f
),
new_sites AS (
    SELECT station,
        (SELECT coalesce(max(site_id), 0) FROM monitor_sites)
          + row_number() OVER (ORDER BY f, l, station) AS site_id
    FROM seen_first WHERE station NOT IN (SELECT site_name FROM monitor_sites)
),
registry AS (
    SELECT site_id, site_name FROM monitor_sites
    UNION ALL SELECT site_id, station FROM new_sites
),
readings AS (
    SELECT CAST(r.site_id AS BIGINT) AS station_id, f.station, f.observed_at,
        f.source_file, CAST(f.line_no AS INTEGER) AS source_row_no,
        CASE WHEN regexp_full_match(trim(l.pm2_5), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(l.pm2_5) AS DECIMAL(8,2)) END AS pm25,
        CASE WHEN regexp_full_match(trim(l.pm10), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(l.pm10) AS DECIMAL(8,2)) END AS pm10,
        CASE WHEN regexp_full_match(trim(l.so2), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(l.so2) AS DECIMAL(8,2)) END AS so2,
        CASE WHEN regexp_full_match(trim(l.no2), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(l.no2) AS DECIMAL(8,2)) END AS no2,
        CASE WHEN regexp_full_match(trim(l.co), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(l.co) AS DECIMAL(10,2)) END AS co,
        CASE WHEN regexp_full_match(trim(l.o3), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(l.o3) AS DECIMAL(8,2)) END AS o3,
        CASE WHEN regexp_full_match(trim(l.temp), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(l.temp) AS DECIMAL(6,2)) END AS temp,
        CASE WHEN regexp_full_match(trim(l.pres), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(l.pres) AS DECIMAL(8,2)) END AS pres,
        CASE WHEN regexp_full_match(trim(l.dewp), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(l.dewp) AS DECIMAL(6,2)) END AS dewp,
        CASE WHEN regexp_full_match(trim(l.rain), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(l.rain) AS DECIMAL(6,2)) END AS rain,
        CASE WHEN trim(l.wd) IN ('', 'NA', 'NaN') THEN NULL ELSE l.wd END AS wd,
        CASE WHEN regexp_full_match(trim(l.wspm), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(l.wspm) AS DECIMAL(6,2)) END AS wspm
    FROM firsts f
    JOIN lasts l ON l.station = f.station AND l.observed_at = f.observed_at
    JOIN registry r ON r.site_name = f.station
)
