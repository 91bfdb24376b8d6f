"""Language identification by prediction by partial matching (PPM).

Each language gets a tree of byte contexts of up to three bytes.  The code
length of a text is the sum over its bytes of -log2 P(byte | longest known
context), escaping to shorter contexts with PPM-C probabilities and
exclusions.  The statistics are frozen after training, so the code length of
every (context, byte) pair is worked out once, and scoring is a table lookup.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.rows import map_columns, read_table

ORDER = 3
#: Documents that each language is learnt from, at most in expectation.
SAMPLE_PER_LANGUAGE = 2_000
#: Contexts of two and more bytes seen less often are left out of the trees.
MIN_CONTEXT = 4
UNKNOWN = "und"


def encoded(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def count_grams(sample: DataFrame) -> dict[str, Counter]:
    """How often each run of four bytes stands in each language's texts.

    Texts are preceded by three zero bytes, so their first bytes have contexts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = np.frombuffer(bytes(ORDER) + encoded(text), np.uint8).astype(np.int64)
                grams = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
                values, times = np.unique(grams, return_counts=True)
                found.setdefault(lang, Counter()).update(
                    dict(zip(values.tolist(), times.tolist(), strict=True)))
        for lang, grams in found.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(grams), pa.string()),
                "gram": pa.array(list(grams), pa.int64()),
                "times": pa.array(list(grams.values()), pa.int64())})

    rows = (sample.select("text", "lang").mapInArrow(count, "lang string, gram long, times long")
            .groupBy("lang", "gram").agg(F.sum("times").alias("times")).toPandas())
    return {lang: Counter(dict(zip(part["gram"].tolist(), part["times"].tolist(), strict=True)))
            for lang, part in rows.groupby("lang")}


class ContextTrees:
    """Code lengths in bits of every symbol after every context, by language.

    Bytes that no training text holds share symbol 0: PPM treats them alike.
    """

    def __init__(self, grams: dict[str, Counter]):
        self.langs = sorted(grams)
        seen = sorted({gram & 255 for found in grams.values() for gram in found} | {0})
        self.symbol = np.zeros(256, np.int64)
        for at, byte in enumerate(seen, 1):
            self.symbol[byte] = at
        self.size = len(seen) + 1
        counts = [self._by_context(grams[lang]) for lang in self.langs]
        nodes = [sorted({context for by_order in counts for context in by_order[order]})
                 for order in range(ORDER + 1)]
        self.first = np.cumsum([0, *map(len, nodes)])
        number = [{context: at for at, context in enumerate(some, self.first[order])}
                  for order, some in enumerate(nodes)]
        self.lengths = np.empty((self.first[-1] * self.size, len(self.langs)), np.float32)
        for at, by_order in enumerate(counts):
            self.lengths[:, at] = self._code_lengths(by_order, nodes, number).ravel()
        self.node = self._longest_context(number)

    def _by_context(self, grams: Counter) -> list[dict[int, np.ndarray]]:
        """For each order, the symbol counts after each context, by its number."""
        made: list[dict[int, np.ndarray]] = [{} for _ in range(ORDER + 1)]
        for gram, times in grams.items():
            a, b, c, after = (int(self.symbol[gram >> shift & 255]) for shift in (24, 16, 8, 0))
            for order, context in enumerate((0, c, b * self.size + c,
                                             (a * self.size + b) * self.size + c)):
                row = made[order].get(context)
                if row is None:
                    row = made[order][context] = np.zeros(self.size, np.int64)
                row[after] += times
        return made[:2] + [{k: row for k, row in some.items() if row.sum() >= MIN_CONTEXT}
                           for some in made[2:]]

    def _code_lengths(self, counts: list[dict], nodes: list[list[int]],
                      number: list[dict]) -> np.ndarray:
        """One row of code lengths per context, shorter contexts first.

        ``beyond`` holds, for each context, the code length after an escape
        from it, with the symbols seen there excluded from shorter contexts.
        """
        lengths = np.empty((self.first[-1], self.size))
        beyond, known = np.empty_like(lengths), np.zeros(lengths.shape, bool)
        for order, contexts in enumerate(nodes):
            for context in contexts:
                at = number[order][context]
                shorter = number[order - 1][context % self.size ** (order - 1)] if order else None
                row = counts[order].get(context)
                if row is None and shorter is not None:
                    lengths[at], beyond[at], known[at] = (lengths[shorter], beyond[shorter],
                                                          known[shorter])
                    continue
                row = np.zeros(self.size, np.int64) if row is None else row
                known[at] = row > 0
                if shorter is None:
                    beyond[at] = np.log2(max(1, 256 - known[at].sum()))
                else:
                    below = self._shorter_counts(counts, order, context)
                    rest = np.where(known[at], 0, below)
                    beyond[at] = self._with_escape(rest, beyond[shorter])
                lengths[at] = self._with_escape(row, beyond[at])
        return lengths

    def _shorter_counts(self, counts: list[dict], order: int, context: int) -> np.ndarray:
        """Counts of the longest shorter context that this language knows."""
        while order:
            order -= 1
            context %= self.size ** order
            if context in counts[order]:
                return counts[order][context]
        return np.zeros(self.size, np.int64)

    @staticmethod
    def _with_escape(row: np.ndarray, beyond: np.ndarray) -> np.ndarray:
        """PPM-C: each distinct symbol seen adds one count to the escape."""
        distinct = np.count_nonzero(row)
        if not distinct:
            return beyond
        total = np.log2(row.sum() + distinct)
        return np.where(row > 0, total - np.log2(np.maximum(row, 1)),
                        total - np.log2(distinct) + beyond)

    def _longest_context(self, number: list[dict]) -> np.ndarray:
        """The row of the longest known context of each three symbols."""
        size = self.size
        node = np.zeros((size, size, size), np.int32)
        for context, at in number[1].items():
            node[:, :, context] = at
        for context, at in number[2].items():
            node[:, context // size, context % size] = at
        flat = node.reshape(-1)
        for context, at in number[3].items():
            flat[context] = at
        return flat

    def bits(self, text: str) -> np.ndarray:
        """The text's code length under each language."""
        data = self.symbol[np.frombuffer(bytes(ORDER) + encoded(text), np.uint8)]
        context = (data[:-3] * self.size + data[1:-2]) * self.size + data[2:-1]
        return self.lengths[self.node[context] * self.size + data[3:]].sum(0, dtype=np.float64)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of the shortest code and its posterior probability."""
        if text is None or not self.langs or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.bits(text)
        best = int(bits.argmin())
        return self.langs[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ContextTrees:
    """Fit the trees on about ``per_language`` texts of each language.

    ``labelled`` has doc_id, text and lang; rows lacking text or lang are left
    out.  The sample takes ids by hash, so it is the same on every run.
    """
    usable = labelled.where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not sizes:
        return ContextTrees({})
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("languages")), F.lit(1 << 20)) / float(1 << 20)
    return ContextTrees(count_grams(usable.where(drawn < share[F.col("lang")])))


def identify_languages(documents: DataFrame, trees: ContextTrees) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of each row of ``documents``.

    Texts that are null, empty or without a letter get ``und`` and score 0, and
    so do all texts if the trees know no language.  Equal code lengths go to
    the language that comes first by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    def identify(ids: list, texts: list) -> dict:
        found = [shared.value.predict(text) for text in texts]
        return {"doc_id": ids, "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}

    return map_columns(documents, ["doc_id", "text"], identify,
                       "doc_id long, lang_pred string, score double")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One id in four, by checksum, takes no part in learning."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def language_id_from(spark: SparkSession, folder: str) -> DataFrame:
    documents = read_table(spark, folder, "documents")
    trees = learn_languages(documents.where(~is_held_out()))
    return (identify_languages(documents, trees)
            .select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score"))
