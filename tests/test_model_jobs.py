"""The forest search, saved models, feature pruning and the network's accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.operators import features
from stationflow.plans import modelling


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return modelling.labelled_rows(spark, small_dir)


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_splits_by_time_are_made_without_vectors(spark, small_dir):
    assert "vocabulary" not in plan_of(modelling.chronological_split(spark, small_dir))


def test_splits_are_made_without_vectors(spark, small_dir):
    assert "vocabulary" not in plan_of(modelling.split_assignment(spark, small_dir))


def test_default_predictions_need_no_vectors(spark, small_dir):
    scored = modelling.lag_baseline(spark, small_dir)
    assert "vocabulary" not in plan_of(scored)
    assert {"split", "label", "prediction"} < set(scored.columns)


def test_residuals_are_stored_without_vectors(spark, small_dir):
    found = modelling.residual_table(spark, small_dir)
    assert "vocabulary" not in plan_of(found) and "Window" not in plan_of(found)
    ends = found.agg(F.min("actual"), F.max("actual"), F.min("label_min"), F.max("label_max")).first()
    assert ends[0] == ends[2] and ends[1] == ends[3]


def test_model_rows_are_stored_without_vectors(spark, small_dir, rows):
    stored = modelling.model_rows(spark, small_dir)
    assert not [c for c, kind in stored.dtypes if kind.startswith("array")]
    expected = modelling.feature_table(spark, small_dir)
    assert rows.count() == stored.count() == expected.count()
    assert rows.select(expected.columns).exceptAll(expected).isEmpty()


def test_strongest_features():
    ranked = [("a", .6), ("b", .3), ("c", .1), ("d", .0)]
    assert features.strongest(ranked, .85) == {"a", "b"}
    assert features.strongest(ranked, 1.1) == {"a", "b", "c"}
