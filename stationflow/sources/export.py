"""JSON-lines export of readings in the API's record format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.calendar import iso_time
from stationflow.schemas import HOURLY_VIEW_COLUMNS

# Keep explicit nulls in JSON instead of dropping the field.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def readings_json(readings: DataFrame) -> DataFrame:
    """One JSON object per reading, with the reading's key columns beside it.

    Times become ISO text, decimals stay exact JSON numbers, ids stay integers
    and null values are written as explicit nulls.
    """
    fields = [iso_time("observed_at").alias(c) if c == "observed_at" else F.col(c)
              for c in HOURLY_VIEW_COLUMNS]
    return readings.select("station", "observed_at",
                           F.to_json(F.struct(*fields), JSON_OPTIONS).alias("json"))


def write_json_lines(keyed_json: DataFrame, folder: str) -> None:
    """Write the JSON lines as text files under ``folder/lines`` and a keyed copy."""
    keyed_json.write.mode("errorifexists").parquet(folder + "/keyed")
    (keyed_json.sparkSession.read.parquet(folder + "/keyed").select("json")
     .write.mode("errorifexists").text(folder + "/lines"))
