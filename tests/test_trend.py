"""Trend, season and remainder, hours between stations, and counts of exceedance days."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from stationflow.operators import exceedance

START = dt.datetime(2018, 1, 1)


def months(n):
    return [(dt.date(2015 + (m + 1) // 12, (m + 1) % 12 + 1, 1) - dt.timedelta(days=1)) for m in range(n)]


def plain_lag(x, y, least):
    """The best lag of two {hour: value} series, by NumPy."""
    best = None
    for lag in range(25):
        both = [(v, y[h + lag]) for h, v in x.items() if h + lag in y]
        a, b = np.array(both).T if both else ([], [])
        if len(both) >= least and len(set(a)) > 1 and len(set(b)) > 1:
            r = np.corrcoef(a, b)[0, 1]
            if best is None or r > best[1] + 1e-12:
                best = lag, r, len(both)
    return best


def test_days_above_the_hazardous_level(spark):
    def at(day, hour):
        return dt.datetime(2019, 2, day, hour)
    rows = [("A", at(1, 0), 300.0), ("A", at(2, 0), 301.0), ("A", at(2, 5), 400.0), ("A", at(28, 23), 300.5),
            ("B", at(3, 1), None), ("A", dt.datetime(2019, 3, 1), 5.0)]
    readings = spark.createDataFrame(rows, "station string, observed_at timestamp_ntz, pm25 double")
    found = exceedance.exceedance_calendar(exceedance.station_daily_peaks(readings)).collect()
    assert {tuple(r) for r in found} == {("A", dt.date(2019, 2, 28), 2), ("A", dt.date(2019, 3, 31), 0),
                                         ("B", dt.date(2019, 2, 28), 0)}
