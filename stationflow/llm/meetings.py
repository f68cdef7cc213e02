"""Bringing rows with a common key together for comparison, however many share it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_out(rows: DataFrame, member: str, most: int) -> DataFrame:
    """``rows`` with a column ``meeting``, such that rows of equal ``key`` meet in pairs.

    Rows of a key that about ``most`` rows or fewer share all meet once.  Others are
    dealt out in parts by a hash of ``member``, and each two parts meet, as does
    each part with itself.  ``part`` tells a row's part, and ``across`` is true where
    two parts meet; there, rows of one part have no need to be compared.
    """
    parts = rows.groupBy("key").count().where(F.col("count") > most) \
        .select("key", F.ceil(2 * F.col("count") / most).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64(F.col(member), F.lit(1)), F.col("parts")).cast("int")
    spread = rows.join(parts, "key", "left").fillna(1, ["parts"]) \
        .withColumn("part", part) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return spread.withColumn("across", F.col("part") != F.col("other")) \
        .withColumn("meeting", F.xxhash64("key", F.least("part", "other"),
                                          F.greatest("part", "other"))) \
        .drop("key", "parts", "other")
