"""Audits, table sizes, season ratio, wind and serving vectors on tables made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow.functions.wind import wind_components, wind_degrees
from stationflow.operators import docstore
from stationflow.plans.modelling import serving_vector
from stationflow.schemas import BASE_FEATURES, LAG_FEATURES, NUMERIC_MEASURES


@pytest.mark.parametrize("summer, ratio", [(48.0, 2.51), (0.0, None), (None, None)])
def test_season_ratio(spark, summer, ratio):
    seasonal = spark.createDataFrame([("Winter", 120.5), ("Summer", summer), ("Spring", 7.0)],
                                     "season string, avg_pm25 double")
    assert docstore.season_ratio(seasonal).collect() == [(120.5, summer, ratio)]


def test_wind_components(spark):
    winds = spark.createDataFrame(
        [("N", 2.0), ("E", 2.0), ("SW", 2.0), ("NNE", 0.0), ("n", 2.0), (None, 2.0), ("S", None)],
        "wd string, wspm double")
    u, v = wind_components("wspm", wind_degrees("wd"))
    found = [tuple(r) for r in winds.select(F.round(u, 6), F.round(v, 6)).collect()]
    half = round(2 ** 0.5, 6)
    assert found == [(2, 0), (0, 2), (-half, -half), (0, 0), *[(None, None)] * 3]


def test_serving_vector(spark):
    """Gaps count as 0, no wind as north, an unknown one as 0 degrees; lags repeat the reading."""
    monday = dt.datetime(2020, 6, 1, 6)
    measures = {m: float(i + 1) for i, m in enumerate(NUMERIC_MEASURES)} | {"so2": None}
    rows = [(i, station, monday, wd, *measures.values()) for i, (station, wd) in enumerate(
        [("B", " e "), ("A", None), ("Elsewhere", "upwards")])]
    readings = spark.createDataFrame(rows, "ask_id int, station string, observed_at timestamp, wd string, "
                                     + ", ".join(f"{m} double" for m in measures))
    known = spark.createDataFrame([("B",), ("A",)], "station string")
    found = {r.ask_id: r.features for r in serving_vector(readings, known).collect()}
    speed = measures["wspm"]
    for ask, wind, indicators in ((0, (0, speed), [0, 1]), (1, (speed, 0), [1, 0]), (2, (speed, 0), [0, 0])):
        parts = {**measures, "so2": 0, "hour_of_day": 6, "day_of_week": 0, "hour_sin": 1, "hour_cos": 0,
                 "month_sin": 0, "month_cos": -1, "wind_u": wind[0], "wind_v": wind[1]}
        expected = [parts[f] for f in BASE_FEATURES] + [parts[f.split("_lag_")[0]] for f in LAG_FEATURES]
        assert found[ask] == pytest.approx(expected + indicators, abs=1e-9)
