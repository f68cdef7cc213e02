"""Model inputs: calendar and wind features, the ordered feature vector and data splits.

The PM2.5 model sees, for each complete reading, 17 same-hour features, 12
lagged values and one indicator per station of the network, in a fixed order
that training and serving share.  The station vocabulary is computed by Spark
as one row and broadcast to the feature rows; it never passes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.calendar import cyclical, document_key, season_of
from stationflow.functions.wind import wind_components as wind_uv
from stationflow.functions.wind import wind_degrees
from stationflow.operators.evaluate import attach_one_row
from stationflow.operators.series import with_positions
from stationflow.operators.timeseries import fill_buckets, with_lags
from stationflow.schemas import BASE_FEATURES, LAG_FEATURES, LAGGED_MEASURES

SPLIT_SEED = 42
SPLIT_SHARES = (("train", 0.8), ("validation", 0.1), ("test", 0.1))


def time_feature_columns(ts: str = "observed_at") -> list[Column]:
    t = F.col(ts)
    hs, hc = cyclical(F.hour(t), 24)
    ms, mc = cyclical(F.month(t), 12)
    return [F.year(t).alias("year"), F.month(t).alias("month"), F.dayofmonth(t).alias("day"),
            F.hour(t).alias("hour"), F.weekday(t).alias("day_of_week"),
            season_of(F.month(t)).alias("season"), hs.alias("hour_sin"), hc.alias("hour_cos"),
            ms.alias("month_sin"), mc.alias("month_cos")]


def time_features(readings: DataFrame) -> DataFrame:
    """Calendar parts, season, cyclical hour and month, and the document key of each reading."""
    return readings.select("station", "observed_at", *time_feature_columns(),
                           document_key(F.col("station"), F.col("observed_at")).alias("doc_key"))


def wind_components(filled: DataFrame) -> DataFrame:
    """Degrees of the compass direction and the wind's east-west and north-south parts."""
    deg = wind_degrees("wd")
    u, v = wind_uv(F.col("wspm"), deg)
    return filled.select("station", "observed_at", deg.alias("degrees"),
                         u.alias("wind_u"), v.alias("wind_v"))


def station_vocabulary(readings: DataFrame) -> DataFrame:
    """One row holding the sorted list of all stations: the one-hot vocabulary.

    Its size is the number of stations; rows pick it up through a broadcast of
    this single row.
    """
    return (readings.select("station").distinct()
            .agg(F.array_sort(F.collect_list("station")).alias("vocabulary")))


def feature_names_column(vocabulary: Column) -> Column:
    """Names of the features in model order, station indicators named ``st_<station>``."""
    fixed = F.array(*[F.lit(n) for n in BASE_FEATURES + LAG_FEATURES])
    return F.concat(fixed, F.transform(vocabulary, lambda s: F.concat(F.lit("st_"), s)))


def feature_vector(base: list[Column], lags: list[Column], station: Column,
                   vocabulary: Column) -> Column:
    """Ordered features as array<double>: base, lags, then one indicator per vocabulary station."""
    at, size, zero = F.array_position(vocabulary, station), F.size(vocabulary), F.lit(0.0)
    indicators = F.when(at > 0, F.concat(
        F.array_repeat(zero, (at - 1).cast("int")), F.array(F.lit(1.0)),
        F.array_repeat(zero, (size - at).cast("int")))).otherwise(F.array_repeat(zero, size))
    return F.concat(F.array(*[c.cast("double") for c in base + lags]), indicators)


def feature_rows(readings: DataFrame) -> DataFrame:
    """Gap-filled readings with lags, wind and calendar features, before the vector is built."""
    filled = fill_buckets(readings)
    lagged = with_lags(filled, LAGGED_MEASURES, (1, 2))
    deg = wind_degrees("wd")
    u, v = wind_uv(F.col("wspm"), deg)
    t = F.col("observed_at")
    hs, hc = cyclical(F.hour(t), 24)
    ms, mc = cyclical(F.month(t), 12)
    return lagged.select(
        "*", F.hour(t).alias("hour_of_day"), F.weekday(t).alias("day_of_week"),
        hs.alias("hour_sin"), hc.alias("hour_cos"), ms.alias("month_sin"),
        mc.alias("month_cos"), u.alias("wind_u"), v.alias("wind_v"))


def complete_rows(readings: DataFrame) -> DataFrame:
    """The readings that the model can use: a column per feature, without indicators, and the label.

    Rows with a null among features or label are dropped (a station's first two
    rows, which lack lags, and columns that stay null after filling).
    """
    values = BASE_FEATURES + LAG_FEATURES
    rows = feature_rows(readings).select(
        "station", "observed_at", *[F.col(c).cast("double").alias(c) for c in values],
        F.col("pm25").cast("double").alias("label"))
    for c in (*values, "label"):
        rows = rows.where(F.col(c).isNotNull())
    return rows


def with_vectors(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``complete_rows`` with their values as one ordered vector, and its names.

    A vector is as long as the network has stations, so it is better built where it is used
    than stored or shuffled.
    """
    values = BASE_FEATURES + LAG_FEATURES
    named = vocabulary.withColumn("feature_names", feature_names_column(F.col("vocabulary")))
    feats = feature_vector([F.col(c) for c in BASE_FEATURES], [F.col(c) for c in LAG_FEATURES],
                           F.col("station"), F.col("vocabulary"))
    others = [c for c in rows.columns if c not in ("station", "observed_at", "label", *values)]
    return attach_one_row(rows, named).select(
        "station", "observed_at", feats.alias("features"), "label", "feature_names", *others)


def feature_table(readings: DataFrame) -> DataFrame:
    """One ordered feature vector and the PM2.5 label per complete reading."""
    return with_vectors(complete_rows(readings), station_vocabulary(readings))


def unit_hash(seed: int, *cols: Column) -> Column:
    """A reproducible number in [0, 1) from the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)


def split_assignment(features: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Shuffled 80/10/10 split as a pure function of (station, observed_at) and the seed.

    The same row gets the same split whatever the partitioning or row order.
    """
    return features.select("station", "observed_at", shuffled_split(seed).alias("split"))


def shuffled_split(seed: int = SPLIT_SEED) -> Column:
    """The split of a row by its station and hour."""
    u = unit_hash(seed, F.col("station"), F.col("observed_at").cast("string"))
    return F.when(u < 0.8, "train").when(u < 0.9, "validation").otherwise("test")


def chronological_split(features: DataFrame, *others: str) -> DataFrame:
    """Per station: the earliest 80% of rows train, the next 10% validation, the rest test.

    Row positions come from station-month buckets, so no task holds a whole station.
    ``others`` are columns to keep beside the split.
    """
    pos = with_positions(features.select("station", "observed_at", *others))
    i, n = F.col("pos"), F.col("_n")
    split = (F.when(i < F.floor(n * 0.8), "train").when(i < F.floor(n * 0.9), "validation")
             .otherwise("test"))
    return pos.select("station", "observed_at", split.alias("split"), *others)


def index_rows(df: DataFrame, key: list[str], seed: int = SPLIT_SEED,
               buckets: int = 4096) -> DataFrame:
    """Number rows 0..N-1 in a reproducible order without moving them to one task.

    Rows are spread over a fixed number of hash buckets (fixed, so the order
    does not change with cluster settings); each bucket is numbered by its own
    window, and a bucket's offset is the running total of the bucket sizes
    before it, computed over the small table of bucket counts.
    """
    b = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k).cast("string") for k in key]),
               F.lit(buckets)).cast("int")
    with_b = df.withColumn("_bucket", b)
    sizes = with_b.groupBy("_bucket").agg(F.count("*").alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1))).fillna(0, ["_offset"])
    w = Window.partitionBy("_bucket").orderBy(*key)
    numbered = with_b.withColumn("_pos", F.row_number().over(w) - 1)
    return (numbered.join(offsets.select("_bucket", "_offset"), "_bucket")
            .withColumn("row_index", (F.col("_offset") + F.col("_pos")).cast("bigint"))
            .drop("_bucket", "_offset", "_pos"))


def bootstrap_sample(train_rows: DataFrame, n: int, seed: int = SPLIT_SEED) -> DataFrame:
    """Exactly ``n`` draws with replacement from the training rows, numbered 1..n.

    Each draw hashes its number with the seed to a row position; draws and rows
    meet in an equi-join on that position, so neither side is collected.  Only
    the row count reaches the driver.
    """
    indexed = index_rows(train_rows, ["station", "observed_at"], seed)
    total = train_rows.count()
    if total == 0:
        raise ValueError("no training rows to sample from")
    spark = train_rows.sparkSession
    draws = spark.range(1, n + 1).select(
        F.col("id").alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(total)).cast("bigint")
        .alias("row_index"))
    return draws.join(indexed, "row_index").drop("row_index")


def strongest(ranked: list[tuple[str, float]], coverage: float) -> set[str]:
    """The fewest features, of those ranked by share, that hold ``coverage`` of it; never all."""
    names, held = set(), 0.0
    for name, share in ranked[:-1]:
        if held >= coverage:
            break
        names.add(name)
        held += share
    return names
