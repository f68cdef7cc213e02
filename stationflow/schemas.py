"""Column names, measure lists and Spark types shared by every operator.

A *reading* is one station-hour: six pollutant concentrations, five numeric
weather measures and a compass wind direction.  The same reading appears in
three layouts: raw CSV text (every field a string), the relational layout
(typed decimals split over four tables and joined back into an hourly view)
and the document layout (two nested structs per station-hour).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Pollutant and weather measures in their canonical order.
POLLUTANTS = ["pm25", "pm10", "so2", "no2", "co", "o3"]
WEATHER_NUMERIC = ["temp", "pres", "dewp", "rain"]
NUMERIC_MEASURES = POLLUTANTS + WEATHER_NUMERIC + ["wspm"]
# All twelve measures of a reading, wind direction included, in table order.
MEASURES = POLLUTANTS + WEATHER_NUMERIC + ["wd", "wspm"]

# Raw CSV column for each canonical measure name.
RAW_MEASURE_COLUMNS = {
    "pm25": "pm2_5", "pm10": "pm10", "so2": "so2", "no2": "no2", "co": "co",
    "o3": "o3", "temp": "temp", "pres": "pres", "dewp": "dewp", "rain": "rain",
    "wd": "wd", "wspm": "wspm",
}
# The eleven numeric raw measure fields, in file order.
RAW_NUMERIC_FIELDS = ["pm2_5", "pm10", "so2", "no2", "co", "o3",
                      "temp", "pres", "dewp", "rain", "wspm"]

# Decimal precision of each measure in the relational layout.
DECIMAL_TYPES = {
    "pm25": T.DecimalType(8, 2), "pm10": T.DecimalType(8, 2),
    "so2": T.DecimalType(8, 2), "no2": T.DecimalType(8, 2),
    "co": T.DecimalType(10, 2), "o3": T.DecimalType(8, 2),
    "temp": T.DecimalType(6, 2), "pres": T.DecimalType(8, 2),
    "dewp": T.DecimalType(6, 2), "rain": T.DecimalType(6, 2),
    "wspm": T.DecimalType(6, 2),
}

# Field names inside the document layout's nested structs.
DOC_POLLUTANT_FIELDS = {"pm25": "PM2_5", "pm10": "PM10", "so2": "SO2",
                        "no2": "NO2", "co": "CO", "o3": "O3"}
DOC_WEATHER_FIELDS = {"temp": "TEMP", "pres": "PRES", "dewp": "DEWP",
                      "rain": "RAIN", "wd": "wd", "wspm": "WSPM"}

POLLUTANTS_STRUCT = T.StructType(
    [T.StructField(f, T.DoubleType()) for f in DOC_POLLUTANT_FIELDS.values()])
WEATHER_STRUCT = T.StructType([
    T.StructField("TEMP", T.DoubleType()), T.StructField("PRES", T.DoubleType()),
    T.StructField("DEWP", T.DoubleType()), T.StructField("RAIN", T.DoubleType()),
    T.StructField("wd", T.StringType()), T.StructField("WSPM", T.DoubleType()),
])

DOCUMENT_COLUMNS = ["_id", "station", "timestamp", "year", "month", "day", "hour",
                    "season", "pollutants", "weather"]

# Columns of the hourly view (the relational layout joined back together).
HOURLY_VIEW_COLUMNS = ["station_id", "station", "observed_at", "source_file",
                       "source_row_no"] + MEASURES

# Raw CSV header as delivered by the station loggers, and our column names for it.
CSV_HEADER = ["No", "year", "month", "day", "hour", "PM2.5", "PM10", "SO2", "NO2",
              "CO", "O3", "TEMP", "PRES", "DEWP", "RAIN", "wd", "WSPM", "station"]
RAW_TEXT_COLUMNS = ["row_no", "year", "month", "day", "hour", "pm2_5", "pm10", "so2",
                    "no2", "co", "o3", "temp", "pres", "dewp", "rain", "wd", "wspm",
                    "station"]
CSV_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS])

# The sixteen compass points, clockwise from north in steps of 22.5 degrees.
COMPASS_POINTS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
                  "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]

# Model features before the station indicators, in model order.
BASE_FEATURES = ["so2", "no2", "co", "o3", "temp", "pres", "dewp", "rain", "wspm",
                 "hour_of_day", "day_of_week", "hour_sin", "hour_cos",
                 "month_sin", "month_cos", "wind_u", "wind_v"]
LAGGED_MEASURES = ["pm25", "so2", "no2", "co", "temp", "wspm"]
LAG_FEATURES = [f"{m}_lag_{k}" for m in LAGGED_MEASURES for k in (1, 2)]

DEFAULT_CITY = "Velmora"
HAZARD_LEVEL = 300.0
GUIDELINE_LIMIT = 15.0
