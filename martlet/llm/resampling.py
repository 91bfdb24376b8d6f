"""Importance resampling: draw documents that resemble a trusted target.

A document's log weight is the log ratio of its likelihoods under two hashed
n-gram models, one of the target and one of the raw corpus.  Adding Gumbel
noise and taking the k largest sums draws k documents without replacement,
each draw in proportion to the weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.hashed_ngrams import buckets, fit_log_ratio
from martlet.llm.rows import map_columns, read_table, stored

#: Share of the documents to draw.
SHARE = 0.85


def kth_largest(frame: DataFrame, column: str, k: int, bins: int = 1000) -> float | None:
    """The exact k-th largest value, by narrowing a histogram; None if k is 0.

    Each pass sends at most ``bins`` counts to the driver, whatever the rows.
    """
    if k <= 0:
        return None
    values = frame.select(F.col(column).alias("v"))
    low, high = values.agg(F.min("v"), F.max("v")).first()
    while low is not None and low < high:
        step = (high - low) / bins
        place = F.least(F.floor((F.col("v") - low) / step), F.lit(bins - 1)) if step else F.lit(0)
        counts = (values.where(F.col("v").between(low, high)).groupBy(place.alias("bin"))
                  .agg(F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
                  .orderBy(F.desc("bin")).collect())
        for found in counts:
            if k <= found["n"]:
                break
            k -= found["n"]
        if (found["low"], found["high"]) == (low, high):  # two neighbouring numbers are left
            top = values.where(F.col("v") == high).count()
            return high if k <= top else low
        low, high = found["low"], found["high"]
    return low


def resample(documents: DataFrame, labels: DataFrame, share: float = SHARE,
             seed: int = 0) -> DataFrame:
    """doc_id, log_weight, sample_key and kept for each row of ``documents``.

    ``kept`` marks the ``share`` of rows with the largest keys; rows that tie
    with the last one, such as repeated rows, stay together.  The noise comes
    from a hash of seed and doc_id, so a rerun draws the same documents.  Null
    and empty texts have weight 1 (log weight 0).
    """
    log_ratio = fit_log_ratio(documents, labels)

    def weigh(ids: list, texts: list) -> dict:
        return {"doc_id": ids,
                "log_weight": [float(log_ratio[buckets(text)].sum(dtype="f8")) for text in texts]}

    weighed = map_columns(documents, ["doc_id", "text"], weigh, "doc_id long, log_weight double")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = stored(weighed.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))),
                   "resample")
    cut = kth_largest(keyed, "sample_key", round(share * keyed.count()))
    kept = F.lit(False) if cut is None else F.col("sample_key") >= cut
    return keyed.withColumn("kept", kept)


def importance_sample_from(spark: SparkSession, folder: str) -> DataFrame:
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
