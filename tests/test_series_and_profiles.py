"""Series windows and profiles against brute-force pandas and NumPy versions.

The panels are made up for the tests: leading, inner and trailing gaps, an
all-null column, a one-row station, a constant column and a missing hour.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

from stationflow.operators import profile, timeseries

T0 = dt.datetime(2018, 1, 1)
COLS = "station string, observed_at timestamp_ntz, pm25 double, pm10 double, so2 double, " \
       "no2 double, co double, o3 double, temp double, pres double, dewp double, " \
       "rain double, wd string, wspm double"


def _panel(spark):
    rows = []
    a = [None, 5.0, None, 7.0, 9.0, None]
    for i, v in enumerate(a):
        hour = i if i < 4 else i + 3                      # hours 4-6 absent
        rows.append(("A", T0 + dt.timedelta(hours=hour), v, 1.0, None, 2.0 + i, 1.0, 1.0,
                     1.0, 1.0, 1.0, 0.0, None if i % 2 else "N", 0.5 * i))
    for i in range(5):
        rows.append(("B", T0 + dt.timedelta(hours=i), 10.0 * i, 3.0, 4.0, 5.0, 6.0, 7.0,
                     8.0, 9.0, 1.0, 0.0, "SW", float(i)))
    rows.append(("C", T0, None, None, None, None, None, None, None, None, None, None, None, None))
    return spark.createDataFrame(rows, COLS)


def _pdf(df):
    return df.toPandas().sort_values(["station", "observed_at"]).reset_index(drop=True)


def test_fill_gaps_matches_grouped_ffill_bfill(spark):
    df = _panel(spark)
    got = _pdf(timeseries.fill_gaps(df))
    src = _pdf(df)
    cols = [c for c in src.columns if c not in ("station", "observed_at")]
    want = src.copy()
    want[cols] = src.groupby("station")[cols].transform(lambda s: s.ffill().bfill())
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)


def test_lags_and_moving_average_count_rows(spark):
    df = _panel(spark)
    lags = _pdf(timeseries.lag_features(df, measures=["pm25", "wspm"]))
    src = _pdf(df)
    for m in ("pm25", "wspm"):
        for k in (1, 2):
            want = src.groupby("station")[m].shift(k)
            assert np.allclose(lags[f"{m}_lag_{k}"].astype(float), want.astype(float),
                               equal_nan=True)
    ma = _pdf(timeseries.moving_average(df, windows=(2, 3)))
    for n in (2, 3):
        want = src.groupby("station")["pm25"].transform(lambda s: s.rolling(n, 1).mean())
        assert np.allclose(ma[f"ma_{n}"].astype(float), want.astype(float), equal_nan=True)


def test_lag_correlation_matches_pandas(spark):
    rng = np.random.default_rng(3)
    rows = []
    for s in ("A", "B"):
        w = rng.random(60)
        for i in range(60):
            pm = None if i % 7 == 0 else float(2 * w[i - 2] + rng.random()) if i >= 2 else 1.0
            rows.append((s, T0 + dt.timedelta(hours=i), pm, float(w[i])))
    df = spark.createDataFrame(rows, "station string, observed_at timestamp_ntz, "
                                     "pm25 double, wspm double")
    got = {(r["station"], r["lag"]): r for r in
           timeseries.lag_correlation(df, max_lag=3).collect()}
    pdf = _pdf(df)
    for s, g in pdf.groupby("station"):
        for k in (1, 2, 3):
            want = g["pm25"].corr(g["wspm"].shift(k))
            assert got[(s, k)]["correlation"] == round(want, 2)
    top = timeseries.strongest_lags(timeseries.lag_correlation(df, max_lag=3), k=2).collect()
    assert all(r["rank"] in (1, 2) for r in top) and len(top) == 4


def test_describe_quantiles_and_histogram_edges(spark):
    df = _panel(spark)
    desc = {r["measure"]: r for r in profile.describe_measures(df).collect()}
    src = _pdf(df)
    for m in ("pm25", "no2", "wspm", "pm10"):
        v = src[m].dropna().to_numpy()
        r = desc[m]
        assert r["count"] == len(v)
        assert math.isclose(r["q25"], np.quantile(v, 0.25))
        assert math.isclose(r["q50"], np.quantile(v, 0.5))
        assert math.isclose(r["std"], np.std(v, ddof=1), rel_tol=1e-9)
    hist = profile.histogram_bins(df, measures=["rain", "pm25"], bins=4).collect()
    const = [r for r in hist if r["measure"] == "rain"]
    assert len(const) == 4 and {r["bin"]: r["count"] for r in const}[1] == 11
    pm = sorted((r for r in hist if r["measure"] == "pm25"), key=lambda r: r["bin"])
    assert sum(r["count"] for r in pm) == src["pm25"].notna().sum()
    assert pm[-1]["count"] >= 1 and pm[-1]["upper"] == 40.0


def test_kernel_density_matches_brute_force(spark):
    df = _panel(spark)
    got = {(r["measure"], r["point"]): r for r in
           profile.kernel_density(df, measures=["pm25"], points=5).collect()}
    v = _pdf(df)["pm25"].dropna().to_numpy()
    h = np.std(v, ddof=1) * len(v) ** (-0.2)
    for j, x in enumerate(np.linspace(v.min(), v.max(), 5)):
        want = np.exp(-0.5 * ((x - v) / h) ** 2).sum() / (len(v) * h * math.sqrt(2 * math.pi))
        assert math.isclose(got[("pm25", j)]["density"], want, rel_tol=1e-9)


def test_correlation_matrix_pairwise_complete(spark):
    df = _panel(spark)
    got = {(r["x"], r["y"]): r for r in profile.correlation_matrix(df).collect()}
    assert len(got) == 55
    src = _pdf(df)
    want = src["pm25"].corr(src["no2"])
    assert math.isclose(got[("pm25", "no2")]["r"], want, rel_tol=1e-9)
    assert got[("pm25", "rain")]["r"] is None          # rain is constant


def test_station_coverage_and_monthly_means(spark):
    df = _panel(spark)
    cov = {r["station"]: r for r in profile.station_coverage(df).collect()}
    assert (cov["A"]["readings"], cov["A"]["expected"], cov["A"]["longest_gap"]) == (6, 9, 3)
    assert (cov["C"]["readings"], cov["C"]["longest_gap"]) == (1, 0)
    mm = {(r["station"], r["month_end"]): r for r in profile.monthly_mean_by_station(df).collect()}
    assert mm[("A", dt.date(2018, 1, 31))]["pm25"] == 7.0
    assert mm[("C", dt.date(2018, 1, 31))]["pm25"] is None


def test_streak_crosses_month_edge_and_daily_peaks(spark):
    from stationflow.operators import exceedance
    edge = dt.datetime(2018, 1, 31, 22)
    values = [350, 301, 400, 310, 100, 500, 305]              # hours 22..04, then 05
    rows = [("A", edge + dt.timedelta(hours=i), float(v)) for i, v in enumerate(values)]
    rows += [("A", edge + dt.timedelta(hours=9), 999.0), ("B", edge, None)]
    df = spark.createDataFrame(rows, "station string, observed_at timestamp_ntz, pm25 double")
    (s,) = exceedance.exceedance_streaks(df).collect()
    assert (s["station"], s["streak_hours"], s["streak_start"], s["hazardous_hours"]) == \
        ("A", 4, edge, 7)
    peaks = {(r["station"], r["day"]): r for r in exceedance.station_daily_peaks(df).collect()}
    feb = peaks[("A", dt.date(2018, 2, 1))]
    assert (feb["peak_pm25"], feb["peak_hour"], feb["readings"], feb["above_level"]) == \
        (999.0, 7, 6, 5)
    assert peaks[("B", dt.date(2018, 1, 31))]["peak_pm25"] is None


def _long_panel(spark):
    """Several days per station with gaps across day edges (made up for the tests)."""
    rng = np.random.default_rng(11)
    rows = []
    for s, n in (("A", 90), ("B", 40)):
        hour = 0
        for i in range(n):
            hour += 1 if i % 17 else 9                       # jumps over whole days
            v = None if (i % 5 == 0 or 20 <= i <= 45) else float(rng.integers(1, 500))
            rows.append((s, T0 + dt.timedelta(hours=hour), v, float(rng.random())))
    rows.append(("C", T0, None, None))
    return spark.createDataFrame(rows, "station string, observed_at timestamp_ntz, "
                                       "pm25 double, wspm double")


def test_day_buckets_match_whole_series(spark):
    df = _long_panel(spark)
    src = _pdf(df)
    filled = _pdf(timeseries.fill_gaps(df, measures=["pm25", "wspm"], unit="day"))
    want = src.groupby("station")[["pm25", "wspm"]].transform(lambda s: s.ffill().bfill())
    assert np.allclose(filled["pm25"].astype(float), want["pm25"].astype(float), equal_nan=True)
    lags = _pdf(timeseries.lag_features(df, measures=["pm25"], unit="day"))
    assert np.allclose(lags["pm25_lag_2"].astype(float),
                       src.groupby("station")["pm25"].shift(2).astype(float), equal_nan=True)
    ma = _pdf(timeseries.moving_average(df, windows=(24, 72), unit="day"))
    for n in (24, 72):
        want = src.groupby("station")["pm25"].transform(lambda s: s.rolling(n, 1).mean())
        assert np.allclose(ma[f"ma_{n}"].astype(float), want.astype(float), equal_nan=True)
    corr = {(r["station"], r["lag"]): r["correlation"]
            for r in timeseries.lag_correlation(df, max_lag=24, unit="day").collect()}
    for s, g in src.groupby("station"):
        for k in (1, 7, 24):
            want = g["pm25"].corr(g["wspm"].shift(k))
            got = corr[(s, k)]
            assert (got is None and (pd.isna(want))) or got == round(want, 2)


def test_lags_reach_back_through_short_months(spark):
    start = dt.datetime(2018, 1, 1)
    series = {"A": [0, 1, 2, 40 * 24, 70 * 24, 71 * 24, 200 * 24], "B": [5, 90 * 24]}
    rows = [(s, start + dt.timedelta(hours=h), None if h == 1 else float(h))
            for s, hours in series.items() for h in hours]
    df = spark.createDataFrame(rows, "station string, observed_at timestamp_ntz, v double")
    lagged = timeseries.with_lags(df, ["v"], (1, 2, 4))
    found = {(r.station, r.observed_at): (r.v_lag_1, r.v_lag_2, r.v_lag_4) for r in lagged.collect()}
    for s in series:
        own = [r for r in rows if r[0] == s]
        for i, r in enumerate(own):
            assert found[r[:2]] == tuple(own[i - k][2] if i >= k else None for k in (1, 2, 4))
    # Months get a list of the rows before them, not copies of all columns.
    assert "Union" not in lagged._jdf.queryExecution().optimizedPlan().toString()
