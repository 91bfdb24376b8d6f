"""Hashed byte n-gram models of a trusted target and of the raw corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16
#: Trusted documents that the target model is fitted on, at most.
TRUSTED_LIMIT = 20_000


def buckets(text: str | None) -> np.ndarray:
    """The hash bucket of each run of four bytes of the text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if len(data) < 4:
        return np.zeros(0, np.uint32)
    wide = data.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) \
        | wide[3:] << np.uint32(24)
    return grams * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_LIMIT) -> DataFrame:
    """Up to ``limit`` ids labelled good and not toxic, spread by hash."""
    return (labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
            .select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))


def fit_log_ratio(documents: DataFrame, labels: DataFrame,
                  limit: int = TRUSTED_LIMIT) -> np.ndarray:
    """log(target share / raw share) of each bucket, as float32.

    The raw model counts every document.  The target model counts the
    documents of at most ``limit`` trusted labels, whose ids are broadcast.
    Each task sums its own documents first and sends one row per bucket.
    Half a count is added to each bucket, so an empty corpus gives zeros.
    """
    trusted = F.broadcast(trusted_ids(labels, limit).withColumn("trusted", F.lit(True)))
    marked = documents.select("doc_id", "text").join(trusted, "doc_id", "left") \
        .select("text", "trusted")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 << BUCKET_BITS
        totals, waiting, held = np.zeros((2, size), np.int64), ([], []), 0

        def settle() -> None:
            for total, some in zip(totals, waiting, strict=True):
                if some:
                    total += np.bincount(np.concatenate(some), minlength=size)
                    some.clear()

        for batch in batches:
            for text, good in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = buckets(text)
                waiting[bool(good)].append(found)
                held += len(found)
                if held > 1_000_000:
                    settle()
                    held = 0
        settle()
        raw, target = totals.sum(axis=0), totals[1]
        there = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(there.astype(np.int32)), pa.array(raw[there]), pa.array(target[there])],
            ["bucket", "raw", "target"])

    rows = (marked.mapInArrow(count, "bucket int, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
            .collect())
    raw, target = np.full((2, 1 << BUCKET_BITS), 0.5)
    for bucket, in_raw, in_target in rows:
        raw[bucket] += in_raw
        target[bucket] += in_target
    return (np.log(target / target.sum()) - np.log(raw / raw.sum())).astype(np.float32)
