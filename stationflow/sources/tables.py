"""Readers for the input tables of a data folder.

A data folder holds one Parquet file or directory per table:

* ``monitor_sites``   station registry
* ``raw_hourly``      one row per line of a delivered CSV file, all text
* ``reading_docs``    export of the document store
* ``api_writes``      log of write calls to the readings API
* ``predict_requests`` requests for a PM2.5 prediction

Only the columns a query uses are read: Spark prunes the Parquet scan to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ["monitor_sites", "raw_hourly", "reading_docs", "api_writes", "predict_requests"]


def table_path(data_dir: str, name: str) -> str:
    """Path of a table inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def raw_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_hourly")


def monitor_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_sites")


def reading_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_docs")


def api_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_writes")


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predict_requests")
