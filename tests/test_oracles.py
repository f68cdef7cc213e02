"""Each query with a SQL statement of its result matches DuckDB on the small and odd data sets."""

from __future__ import annotations

import os

import pytest

from stationflow.plans import catalog, modelling
from stationflow.sql import oracle_queries, station_registry_sql
from tests.helpers import assert_rows_match, duckdb_rows

QUERIES = {
    "load_relational": catalog.readings,
    "null_counts": catalog.null_counts,
    "monthly_mean": catalog.monthly_mean,
    "hourly_profile": catalog.hourly_profile,
    "weekday_profile": catalog.weekday_profile,
    "station_means": catalog.station_means,
    "wind_direction_frequency": catalog.wind_direction_frequency,
    "top_stations": catalog.top_stations,
    "latest_reading": catalog.latest_reading,
    "time_range": catalog.time_range,
    "duplicate_keys": catalog.duplicate_keys,
    "reject_raw_rows": catalog.reject_raw_rows,
    "missing_report": catalog.missing_report,
    "hazardous_hours": catalog.hazardous_hours,
    "seasonal_stats": catalog.seasonal_stats,
    "station_ranking": catalog.station_ranking,
    "worst_readings": catalog.worst_readings,
    "doc_time_range": catalog.doc_time_range,
    "latest_document": catalog.latest_document,
    "flatten_documents": catalog.flatten_documents,
    "union_layouts": catalog.union_layouts,
    "describe_measures": catalog.describe_measures,
    "fill_gaps": catalog.fill_gaps,
    "lag_features": catalog.lag_features,
    "moving_average": catalog.moving_average,
    "time_features": modelling.time_features,
    "correlation_matrix": catalog.correlation_matrix,
    "station_coverage": catalog.station_coverage,
    "station_daily_peaks": catalog.station_daily_peaks,
    "exceedance_streaks": catalog.exceedance_streaks,
}


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(os.path.dirname(os.path.normpath(data_root)), "odd")
    odd_inside = os.path.join(data_root, "odd")
    for cand in (odd_inside, odd):
        if os.path.isdir(cand):
            out.append(cand)
            break
    return out


def test_every_oracle_has_a_query():
    assert set(oracle_queries()) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_root, name):
    sql = oracle_queries()[name]
    for folder in _folders(data_root):
        got = QUERIES[name](spark, folder).collect()
        want = duckdb_rows(folder, sql)
        assert_rows_match(got, want)


def test_station_ids_match_sql(spark, data_root):
    for folder in _folders(data_root):
        got = catalog.registry(spark, folder).select("site_id", "site_name").collect()
        assert_rows_match(got, duckdb_rows(folder, station_registry_sql()))
