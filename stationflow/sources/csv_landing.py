"""Scan a landing folder of station CSV files with a declared all-text schema.

Every field is kept exactly as written, as text (an empty field is an empty
string), and each row is tagged with its file name and physical line number
(the header is line 1).  Spark's CSV reader cannot report line numbers, so
each file is read as text, split into numbered lines and parsed with
``from_csv`` against the declared schema; one monthly station file is one
task's worth of work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.schemas import RAW_TEXT_COLUMNS

# Parse options: keep empty fields as empty strings, never as null; a quote mark within
# quotes is doubled, and a backslash is a character like any other.
CSV_OPTIONS = {"quote": '"', "escape": '"',
               "nullValue": "\u0000", "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
SCHEMA_DDL = ", ".join(f"`{c}` STRING" for c in RAW_TEXT_COLUMNS)


def scan_landing_csv(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Rows of every matching CSV file under ``folder`` (subfolders included).

    Raises ``FileNotFoundError`` when no file matches.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True,
                            pathGlobFilter=pattern)
    if not files.inputFiles():
        raise FileNotFoundError(f"no file matching {pattern} under {folder}")
    lines = files.select(
        F.col("_metadata.file_name").alias("source_file"),
        F.posexplode(F.split(F.regexp_replace("value", "\r\n", "\n"), "\n"))
        .alias("pos", "line"))
    data = lines.where((F.col("pos") > 0) & (F.col("line") != ""))
    parsed = data.select(
        "source_file", (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.from_csv("line", SCHEMA_DDL, CSV_OPTIONS).alias("r"))
    return parsed.select("source_file", "line_no",
                         *[F.coalesce(F.col(f"r.{c}"), F.lit("")).alias(c)
                           for c in RAW_TEXT_COLUMNS])
