"""Features, splits, sampling, models, JSON export, the CSV scan and the streaming load.

Readings here are made up for the tests: a label that is a known function of
its lag, with a few outliers.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.operators import features, load
from stationflow.sources.csv_landing import scan_landing_csv

T0 = dt.datetime(2018, 1, 1)


def test_indicators_need_no_function_call_per_station(spark):
    df = spark.createDataFrame([("A", ["A", "B", "C"]), ("C", ["A", "B", "C"]), ("X", ["A", "B", "C"]),
                                (None, ["A"])], "s string, v array<string>")
    made = df.select(features.feature_vector([F.lit(7)], [F.lit(8.5)], F.col("s"), F.col("v")).alias("f"))
    assert [r.f[2:] for r in made.collect()] == [[1, 0, 0], [0, 0, 1], [0, 0, 0], [0]]
    assert "lambda" not in made._jdf.queryExecution().optimizedPlan().toString()


def test_bootstrap_draws_exactly_n(spark):
    rows = spark.range(100).select(F.lit("S").alias("station"),
                                   F.timestamp_seconds(F.col("id") * 3600).alias("observed_at"),
                                   F.col("id").cast("double").alias("label"))
    s1 = features.bootstrap_sample(rows, 1000).collect()
    s2 = features.bootstrap_sample(rows.repartition(5), 1000).collect()
    assert sorted(r["draw"] for r in s1) == list(range(1, 1001))
    assert sorted((r["draw"], r["label"]) for r in s1) == sorted((r["draw"], r["label"])
                                                                 for r in s2)
    mean = np.mean([r["label"] for r in s1])
    assert abs(mean - 49.5) < 4 * 29.0 / np.sqrt(1000)


def test_csv_scan_keeps_text_and_lines(spark):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    os.makedirs(os.path.join(folder, "2018"))
    header = "No,year,month,day,hour,PM2.5,PM10,SO2,NO2,CO,O3,TEMP,PRES,DEWP,RAIN,wd,WSPM,station"
    body = ['1,2018,1,1,0,NA,,3,4,5,6,7,8,9,0,NE,1.5,Testa North',
            '2,2018,1,1,1,"12,5", 7.125,3,4,5,6,7,8,9,0,N,1.5,"Ébreholm, North"',
            '3,2018,1,1,2,"ERR ""low, flow""",a\\b,"c\\",4,5,6,7,8,9,0,N,1.5,Testa North']
    with open(os.path.join(folder, "2018", "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join([header] + body) + "\n")
    rows = {r["line_no"]: r for r in scan_landing_csv(spark, folder).collect()}
    assert set(rows) == {2, 3, 4}
    assert [rows[4][c] for c in ("pm2_5", "pm10", "so2", "no2")] == \
        ['ERR "low, flow"', "a\\b", "c\\", "4"]
    assert rows[2]["pm2_5"] == "NA" and rows[2]["pm10"] == "" and rows[2]["source_file"] == "a.csv"
    assert rows[3]["pm2_5"] == "12,5" and rows[3]["pm10"] == " 7.125"
    assert rows[3]["station"] == "Ébreholm, North"
    with pytest.raises(FileNotFoundError):
        scan_landing_csv(spark, tempfile.mkdtemp(prefix="empty-", dir="/tmp"))


def _landing(spark, raw, folder):
    """One Parquet file per delivered file, modification time set to its arrival."""
    for f in [r["source_file"] for r in raw.select("source_file").distinct().collect()]:
        one = raw.where(F.col("source_file") == f).toPandas()
        target = os.path.join(folder, f + ".parquet")
        one.to_parquet(target, index=False, coerce_timestamps="us",
                       allow_truncated_timestamps=True)
        stamp = one["received_at"].iloc[0].timestamp()
        os.utime(target, (stamp, stamp))


def _forget_last_commit(state):
    """Make a stream run its last batch again, as after a stop between write and commit."""
    commits = os.path.join(state, "checkpoint", "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def _batches(state):
    """How many micro-batches a stream has finished."""
    return len([n for n in os.listdir(os.path.join(state, "checkpoint", "commits")) if n.isdigit()])
