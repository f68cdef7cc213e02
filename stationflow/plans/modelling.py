"""Feature, training, evaluation and scoring jobs over a data folder.

The feature table is materialised once per job (a reliable checkpoint in the
shared folder) so the fills, lags and joins behind it are not recomputed by
every training pass.  Fitted models are saved under the shared folder with
their feature names and station vocabulary.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.calendar import cyclical
from stationflow.functions.parsing import parse_local_time
from stationflow.functions.wind import wind_components as wind_uv
from stationflow.functions.wind import wind_degrees
from stationflow.operators import evaluate, features, forest, network, sampled_forest
from stationflow.operators.documents import flatten_documents
from stationflow.operators.profile import latest_reading
from stationflow.plans import catalog
from stationflow.schemas import (BASE_FEATURES, GUIDELINE_LIMIT, LAG_FEATURES, LAGGED_MEASURES,
                                 MEASURES, NUMERIC_MEASURES)
from stationflow.sources import tables
from stationflow.storage import job_dir, kept, materialize

BOOTSTRAP_ROWS = 150_000


# ---- features ---------------------------------------------------------------------------

def time_features(spark, data_dir):
    """Calendar parts, season, cyclical encodings and document key of every reading."""
    return features.time_features(catalog.readings(spark, data_dir))


def wind_components(spark, data_dir):
    """Wind direction in degrees and its east-west and north-south parts."""
    return features.wind_components(catalog.fill_gaps(spark, data_dir))


def feature_table(spark, data_dir):
    """The model input: one ordered feature vector and label per complete reading."""
    return features.feature_table(catalog.readings(spark, data_dir))


def split_assignment(spark, data_dir):
    """Reproducible shuffled 80/10/10 split of the model input."""
    return features.split_assignment(features.complete_rows(catalog.readings(spark, data_dir)))


def chronological_split(spark, data_dir):
    """Per station, the earliest 80% train, the next 10% validation, the rest test."""
    return features.chronological_split(features.complete_rows(catalog.readings(spark, data_dir)))


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input without vectors, with its split, as written once per state of the readings."""
    return spark.read.parquet(kept(
        spark, "model_rows", catalog.folder_state(spark, data_dir),
        lambda path: features.complete_rows(catalog.readings(spark, data_dir))
        .withColumn("split", features.shuffled_split()).write.parquet(path)))


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with their split; the vectors are built from the written rows when read."""
    return features.with_vectors(model_rows(spark, data_dir),
                                 features.station_vocabulary(catalog.readings(spark, data_dir)))


def bootstrap_sample(spark, data_dir, n: int = BOOTSTRAP_ROWS):
    """Draws with replacement from the training rows, for the forest search."""
    rows = model_rows(spark, data_dir).where(F.col("split") == "train")
    return features.bootstrap_sample(rows.select("station", "observed_at"), n) \
        .select("draw", "station", "observed_at")


# ---- forests ----------------------------------------------------------------------------

_MODELS: dict[tuple, tuple] = {}


def _vocab_and_names(rows: DataFrame) -> tuple[list[str], list[str]]:
    """Names of the features, and the stations among them."""
    first = rows.select("feature_names").first()
    names = list(first["feature_names"]) if first else []
    vocab = [n[3:] for n in names if n.startswith("st_")]
    return names, vocab


def saved_forest(spark: SparkSession, data_dir: str, settings: forest.ForestSettings) -> str:
    """Where the forest with these settings is saved for the folder's readings.

    It is trained only if no session has saved it since the readings last changed.
    """
    def train(path: str) -> None:
        rows = labelled_rows(spark, data_dir)
        model = forest.fit_forest(rows.where(F.col("split") == "train"), settings)
        forest.save_forest(model, path, settings, *_vocab_and_names(rows))
    return kept(spark, "grown_forest", (*catalog.folder_state(spark, data_dir), settings), train)


def fitted_forest(spark: SparkSession, data_dir: str, settings: forest.ForestSettings):
    """The saved forest, loaded, and its predictions for all labelled rows, made once per session.

    The predictions are stored without vectors, which are as long as the network has stations.
    """
    key = (*catalog.input_state(spark, data_dir), settings)
    if key not in _MODELS:
        model, _ = forest.load_forest(spark, saved_forest(spark, data_dir, settings))
        _MODELS[key] = (model, materialize(
            forest.predict(model, labelled_rows(spark, data_dir), settings.log_label)
            .select("station", "observed_at", "label", "split", "prediction")))
    return _MODELS[key]


def _metrics_with_rows(scored: DataFrame) -> DataFrame:
    return evaluate.regression_metrics(scored)


def train_forest_baseline(spark, data_dir):
    """Baseline forest (100 trees, depth 10) and its accuracy per split."""
    _, scored = fitted_forest(spark, data_dir, forest.BASELINE)
    return _metrics_with_rows(scored)


def train_log_forest(spark, data_dir):
    """The chosen model: a forest on ln(1 + PM2.5), accuracy per split on the original scale."""
    _, scored = fitted_forest(spark, data_dir, forest.LOG_FOREST)
    return _metrics_with_rows(scored).drop("mse")


def prune_features(spark, data_dir, coverage: float = 0.99):
    """Rank the baseline forest's features, drop the weak ones and refit without them.

    The fewest features are kept that hold ``coverage`` of all importance, and never all.
    The lean forest is saved with the names of its features.
    """
    model, scored = fitted_forest(spark, data_dir, forest.BASELINE)
    rows = labelled_rows(spark, data_dir)
    names, _ = _vocab_and_names(rows)
    ranked = forest.rank_features(model, names)
    kept_names = features.strongest(ranked, coverage)
    places = [i + 1 for i, name in enumerate(names) if name in kept_names]
    lean_rows = rows.withColumn(
        "features", F.transform(F.array(*map(F.lit, places)), lambda i: F.element_at("features", i)))
    lean = forest.fit_forest(lean_rows.where(F.col("split") == "train"), forest.BASELINE,
                             sum(i <= forest.NUMBERS for i in places))
    lean_names = [names[i - 1] for i in places]
    forest.save_forest(lean, job_dir(spark, "lean_forest"), forest.BASELINE, lean_names,
                       [n[3:] for n in lean_names if n.startswith("st_")])
    full_r2, lean_r2 = (evaluate.regression_metrics(r.where(F.col("split") == "validation")).first()["r2"]
                        for r in (scored, forest.predict(lean, lean_rows, log_label=False)))
    return spark.createDataFrame(
        [(name, share, name in kept_names, full_r2, lean_r2) for name, share in ranked],
        "feature string, importance double, kept boolean, full_r2 double, lean_r2 double")


FOREST_GRID = [
    {"trees": t, "depth": d, "features_rule": f, "min_leaf": leaf, "min_split": s}
    for t in (100, 200) for d in (10, 15, 20) for f in ("sqrt", "log2")
    for leaf in (2, 4) for s in (5, 10)
]


TUNING_FOLDS = 3


def tuning_sample(train: DataFrame, n: int, seed: int) -> sampled_forest.Sample:
    """``n`` draws from the training rows, each put into a fold by its number."""
    fold = F.pmod(F.xxhash64(F.lit(seed), F.col("draw")), F.lit(TUNING_FOLDS))
    keys = train.select("station", "observed_at")
    draws = features.bootstrap_sample(keys, n, seed).groupBy("station", "observed_at").agg(
        F.array(*[F.count_if(fold == f) for f in range(TUNING_FOLDS)]).alias("draws"))
    # At most n rows: vectors are built for these alone.
    drawn = train.join(F.broadcast(materialize(draws)), ["station", "observed_at"]) \
        .select("station", "observed_at", "features", "label", "draws")
    return sampled_forest.collect_sample(drawn.orderBy("station", "observed_at").drop("station", "observed_at"),
                                         len(BASE_FEATURES + LAG_FEATURES), TUNING_FOLDS)


def tune_forest_job(spark: SparkSession, rows: DataFrame, path: str, n: int = BOOTSTRAP_ROWS,
                    tries: int = 5, seed: int = 42, grid: list[dict] = FOREST_GRID) -> DataFrame:
    """Cross-validate some seeded settings of a grid on a bootstrap sample; refit and save the best.

    ``rows`` are labelled feature rows with their split.  The sample holds ``n`` draws at
    any scale, so every tree grows within one task.
    """
    sample = tuning_sample(rows.where(F.col("split") == "train"), n, seed)
    chosen = random.Random(seed).sample(grid, min(tries, len(grid)))
    settings = [sampled_forest.TreeSettings(**s, seed=seed) for s in chosen]
    errors = sampled_forest.cross_validate(spark, sample, settings)
    best = errors.index(min(errors))
    names, _ = _vocab_and_names(rows)
    sampled_forest.fit_trees(spark, sample, settings[best], path, names)
    return spark.createDataFrame(
        [(*s.values(), e, i == best) for i, (s, e) in enumerate(zip(chosen, errors))],
        "trees int, depth int, features_rule string, min_leaf int, min_split int, "
        "cv_mse double, chosen boolean")


def tune_forest(spark, data_dir):
    """Search five of the forest settings by cross-validation and save the best forest."""
    return tune_forest_job(spark, labelled_rows(spark, data_dir), job_dir(spark, "tune_forest"))


# ---- networks ---------------------------------------------------------------------------

def _networks(spark, data_dir):
    key = (*catalog.input_state(spark, data_dir), "networks")
    if key in _MODELS:
        return _MODELS[key]
    rows = labelled_rows(spark, data_dir)
    names, _ = _vocab_and_names(rows)
    n_features = len(names)
    train_rows, validation_rows = (rows.where(F.col("split") == s).select("features", "label")
                                   for s in ("train", "validation"))
    scaler = network.fit_scaler(train_rows, n_features)
    train, validation = (materialize(network.in_blocks(r.withColumn("split", F.lit(s)))) for r, s in (
        (network.spread_rows(train_rows), "train"), (validation_rows, "validation")))
    seen = train.unionByName(validation)
    path = job_dir(spark, "networks")
    # An epoch waits for its slowest worker; meanwhile the cores work for the other presets.
    with ThreadPoolExecutor(len(network.PRESETS)) as pool:
        fitted = list(pool.map(lambda preset: network.train_network(
            train, seen, preset, n_features, scaler), network.PRESETS))
    trained, report = {}, []
    for preset, (model, history) in zip(network.PRESETS, fitted):
        model.save(spark, path)
        trained[preset.name] = model
        for epoch, m in history:
            tl, ta = m.get("train", (None, None))
            vl, va = m.get("validation", (None, None))
            report.append((preset.name, epoch, tl, ta, vl, va))
    _MODELS[key] = (trained, report, rows, path)
    return _MODELS[key]


def train_network(spark, data_dir):
    """Train the three network presets; loss and MAE per epoch on training and validation rows."""
    _, report, _, _ = _networks(spark, data_dir)
    return spark.createDataFrame(
        report, "preset string, epoch int, train_loss double, train_mae double, "
                "val_loss double, val_mae double")


def score_network(spark, data_dir):
    """Predictions of every trained preset for every model-input row."""
    trained, _, rows, _ = _networks(spark, data_dir)
    # All presets predict in one pass, so that each row's vector is built once.
    scored = rows.select("station", "observed_at", "features")
    for name, model in trained.items():
        scored = network.score_network(model, scored).withColumnRenamed("prediction", name)
    return scored.select("station", "observed_at", F.explode(F.array(*[
        F.struct(F.lit(name).alias("preset"), F.col(name).alias("prediction")) for name in trained])).alias("p")) \
        .select("station", "observed_at", "p.*")


# ---- evaluation ---------------------------------------------------------------------------

def lag_baseline(spark, data_dir) -> DataFrame:
    """Default scored input: predict PM2.5 by its value one row earlier, chronological splits."""
    rows = features.complete_rows(catalog.readings(spark, data_dir)) \
        .withColumn("prediction", F.col("pm25_lag_1"))
    return features.chronological_split(rows, "label", "prediction")


def regression_metrics(spark, data_dir):
    """Per-split accuracy of the default predictions (the previous hour's PM2.5)."""
    return evaluate.regression_metrics(lag_baseline(spark, data_dir))


def residual_table(spark, data_dir):
    """Actual, predicted and residual per row of the default predictions."""
    return evaluate.residual_table(catalog.written(lag_baseline(spark, data_dir), "residuals"))


def residual_distribution(spark, data_dir):
    """Histogram of the default predictions' residuals per split."""
    res = residual_table(spark, data_dir).withColumn("model", F.lit("lag_1"))
    return evaluate.residual_distribution(res)


def compare_models(spark, data_dir):
    """Test-set MAE, RMSE and R2 of the baseline forest, the log forest and the Huber network."""
    _, f_scored = fitted_forest(spark, data_dir, forest.BASELINE)
    _, l_scored = fitted_forest(spark, data_dir, forest.LOG_FOREST)
    trained, _, rows, _ = _networks(spark, data_dir)
    n_scored = network.score_network(trained["huber"], rows.select(
        "station", "observed_at", "features", "label", "split"))
    parts = [("forest", f_scored), ("log_forest", l_scored), ("network", n_scored)]
    metrics = None
    for name, scored in parts:
        m = evaluate.regression_metrics(scored).withColumn("model", F.lit(name))
        metrics = m if metrics is None else metrics.unionByName(m)
    return evaluate.compare_models(metrics)


# ---- serving ------------------------------------------------------------------------------

def _requests(spark, data_dir):
    return tables.predict_requests(spark, data_dir)


def _flat_documents(spark, data_dir) -> DataFrame:
    return flatten_documents(catalog.collection(spark, data_dir)).drop("_id")


def lookup_readings(spark, data_dir):
    """The reading named by each request with both station and time, from the asked layout."""
    req = (_requests(spark, data_dir)
           .where(F.col("station").isNotNull() & F.col("at_time").isNotNull())
           .select("ask_id", "source", "station",
                   parse_local_time("at_time").alias("observed_at")))
    rel = catalog.readings(spark, data_dir).select(
        F.lit("sql").alias("source"), "station", "observed_at",
        *[F.col(m).cast("double").alias(m) if m != "wd" else F.col(m) for m in MEASURES])
    doc = _flat_documents(spark, data_dir).select(
        F.lit("mongo").alias("source"), "station", "observed_at", *MEASURES)
    both = rel.unionByName(doc).withColumn("found", F.lit(True))
    joined = req.join(both, ["source", "station", "observed_at"], "left")
    return joined.select("ask_id", "source", "station", "observed_at",
                         F.coalesce("found", F.lit(False)).alias("found"), *MEASURES)


def requested_readings(spark, data_dir) -> DataFrame:
    """For each request, the reading it names, or its source's latest reading."""
    req = _requests(spark, data_dir)
    named = (lookup_readings(spark, data_dir).where("found")
             .drop("found", "source"))
    rel_latest = latest_reading(catalog.readings(spark, data_dir)).select(
        F.lit("sql").alias("source"), "station", "observed_at",
        *[F.col(m).cast("double").alias(m) if m != "wd" else F.col(m) for m in MEASURES])
    doc_latest = (_flat_documents(spark, data_dir)
                  .orderBy(F.desc("observed_at"), F.desc("station")).limit(1)
                  .select(F.lit("mongo").alias("source"), "station", "observed_at", *MEASURES))
    latest = rel_latest.unionByName(doc_latest)
    unnamed = (req.where(F.col("station").isNull() | F.col("at_time").isNull())
               .select("ask_id", "source").join(latest, "source").drop("source"))
    return named.unionByName(unnamed)


def serving_vector(reading: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The model's feature vector for a reading without history.

    A missing measure is 0; wind text is trimmed and upper-cased, ``N`` when
    missing, and an unknown name counts as 0 degrees; every lag repeats the
    current value; a station outside the vocabulary has all indicators 0.
    """
    num = {m: F.coalesce(F.col(m).cast("double"), F.lit(0.0)) for m in NUMERIC_MEASURES}
    wd = F.upper(F.trim(F.col("wd")))
    wd = F.when(wd.isNull() | (wd == ""), F.lit("N")).otherwise(wd)
    deg = F.coalesce(wind_degrees(wd), F.lit(0.0))
    u, v = wind_uv(num["wspm"], deg)
    t = F.col("observed_at")
    hs, hc = cyclical(F.hour(t), 24)
    ms, mc = cyclical(F.month(t), 12)
    base_cols = {**num, "hour_of_day": F.hour(t), "day_of_week": F.weekday(t),
                 "hour_sin": hs, "hour_cos": hc, "month_sin": ms, "month_cos": mc,
                 "wind_u": u, "wind_v": v}
    base = [base_cols[c] for c in BASE_FEATURES]
    lags = [num[m] for m in LAGGED_MEASURES for _ in (1, 2)]
    with_voc = evaluate.attach_one_row(reading, features.station_vocabulary(vocabulary))
    return with_voc.withColumn("features", features.feature_vector(
        base, lags, F.col("station"), F.col("vocabulary"))).drop("vocabulary")


def serving_features(spark, data_dir):
    """Feature vectors of the readings that prediction requests ask about."""
    vocab = catalog.readings(spark, data_dir).select("station").distinct()
    rows = serving_vector(requested_readings(spark, data_dir), vocab)
    return rows.select("ask_id", "station", "observed_at", "features")


def score_readings(spark, data_dir):
    """Answer each prediction request with the log forest's PM2.5 and its guideline status."""
    model, saved = forest.load_forest(spark, saved_forest(spark, data_dir, forest.LOG_FOREST))
    stations = spark.createDataFrame([(s,) for s in saved["vocabulary"]], "station string")
    vectors = serving_vector(requested_readings(spark, data_dir), stations)
    scored = forest.predict(model, vectors, log_label=True)
    req = _requests(spark, data_dir).select("ask_id")
    out = req.join(scored.select("ask_id", "station", "observed_at", "prediction"),
                   "ask_id", "left")
    status = F.when(F.col("prediction") <= GUIDELINE_LIMIT, "below").otherwise("above")
    return out.select("ask_id", "station", "observed_at",
                      F.col("prediction").isNotNull().alias("found"),
                      F.col("prediction").alias("predicted_pm25"),
                      F.when(F.col("prediction").isNotNull(), status).alias("status"))
