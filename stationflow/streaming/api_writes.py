"""Apply the API write log as a stream, in call-time order even when calls are logged late.

Calls arrive in log order, but a call can be logged up to three days after it
was made.  Each micro-batch types its calls and appends them to a call log (folder
per batch id, so a restarted batch overwrites its own folder; within it, a folder per
bucket of keys) and recomputes the outcomes of the keys it touched from every logged
call of those keys, reading their buckets only, in
``(called_at, call_id)`` order.  A late call therefore re-orders its key's
history instead of being applied out of turn; outcomes older than the
lateness bound (``called_at`` more than three days before the newest call
seen) can no longer change and are marked final.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.operators.changes import KEY, apply_calls, typed_calls, typed_outcomes
from stationflow.operators.evaluate import attach_one_row
from stationflow.storage import list_children, path_exists
from stationflow.streaming.readings import KEEP_ALL_FILES, batch_limit, run_stream

CALL_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()), T.StructField("called_at", T.TimestampType()),
    T.StructField("method", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType())])
LATENESS = "INTERVAL 72 HOURS"
KEY_BUCKETS = 64


def call_stream(spark: SparkSession, landing_dir: str,
                files_per_batch: int | None = None) -> DataFrame:
    return (spark.readStream.schema(CALL_SCHEMA).options(**KEEP_ALL_FILES)
            .options(**batch_limit(files_per_batch)).parquet(landing_dir))


def stream_api_writes_job(spark: SparkSession, landing_dir: str, readings: DataFrame,
                          registry: DataFrame, state_dir: str,
                          files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the call stream; returns (readings after all calls, per-call outcomes)."""
    log_root = os.path.join(state_dir, "calls")
    schema = typed_calls(spark.createDataFrame([], CALL_SCHEMA)).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        own = os.path.join(log_root, f"batch={batch_id:010d}")
        bucket = F.pmod(F.xxhash64(*KEY), F.lit(KEY_BUCKETS)).cast("int")
        typed_calls(batch).withColumn("bucket", bucket) \
            .write.mode("overwrite").partitionBy("bucket").parquet(own)
        if not any(name.startswith("bucket=") for name in list_children(spark, own)):
            return
        arrived = spark.read.parquet(own)
        buckets = [r.bucket for r in arrived.select("bucket").distinct().collect()]
        logged = spark.read.schema(schema).parquet(log_root)
        relevant = logged.where(F.col("bucket").isin(buckets)).drop("batch", "bucket") \
            .join(arrived.select(*KEY).distinct(), KEY, "left_semi")
        keyless = arrived.where("station is null or observed_at is null").drop("bucket")
        newest = logged.agg(F.max("called_at").alias("newest"))
        out = (attach_one_row(typed_outcomes(relevant.unionByName(keyless), readings), newest)
               .withColumn("final", F.col("called_at") < F.col("newest") - F.expr(LATENESS))
               .select("call_id", "store", "method", "station", "observed_at", "outcome",
                       "final", F.lit(batch_id).alias("batch_id")))
        out.write.mode("overwrite").parquet(os.path.join(state_dir, "outcomes",
                                                         f"batch={batch_id:010d}"))

    run_stream(spark, call_stream(spark, landing_dir, files_per_batch), handle,
               os.path.join(state_dir, "checkpoint"))
    if not path_exists(spark, log_root):
        return readings, spark.createDataFrame([], "call_id long, outcome string")
    logged = spark.read.schema(schema).parquet(log_root).drop("batch", "bucket")
    outcomes = typed_outcomes(logged, readings)
    store, _ = apply_calls(readings, registry, outcomes)
    return store, outcomes
