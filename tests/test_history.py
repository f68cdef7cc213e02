"""Hours before a request, values before a correction, and differences between stores.

Stations, requests, lines and calls are made up for the tests.
"""

import datetime as dt
import json
from stationflow.storage import kept


def test_tables_are_loaded_once_per_state_of_the_input(spark):
    built = []

    def build(path):
        built.append(path)
        spark.range(1).write.parquet(path)
    first = kept(spark, "test_kept", ("a", 1), build)
    assert kept(spark, "test_kept", ("a", 1), build) == first
    assert kept(spark, "test_kept", ("a", 2), build) != first
    assert len(built) == 2


def call(call_id, method, store, hour, pm25=None):
    time = f"2019-01-02T{hour:02}:00:00"
    key = "" if method == "POST" else f"/Testa North_{time}"
    body = None if method == "DELETE" else json.dumps({
        "station": "Testa North", "timestamp": time, "year": 2019, "month": 1, "day": 2, "hour": hour,
        "pollutants": {"PM2_5": pm25}, "weather": {"wd": "N"}})
    return (call_id, dt.datetime(2020, 1, 1, 0, call_id), method, f"/api/v1/{store}/air-quality{key}", body)
