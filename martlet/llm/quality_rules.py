"""Quality rules: layout counts and a log-likelihood ratio for every document."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from martlet.llm.hashed_ngrams import buckets, fit_log_ratio
from martlet.llm.rows import filter_rows, map_columns, read_table

# Words are runs of anything but ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
NOT_SYMBOL = re.compile(r"[^#*$%&|<>]+")
#: Fewer words than this, or more than this share of words in repeated
#: three-word windows, and a document fails outright.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document is kept if its mean log ratio per n-gram reaches this: the
#: trusted model may explain it worse than the raw one by a factor of
#: e**0.5 for each n-gram.
MIN_MEAN_LOG_RATIO = -0.5


def repeated_words(words: list[str]) -> int:
    """Words that lie in a three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    starts = set()
    for at, window in enumerate(windows):
        before = first.setdefault(window, at)
        if before != at:
            starts.update((before, at))
    ordered = sorted(starts)
    return 3 + sum(min(3, after - at) for at, after in pairwise(ordered))


def repeated_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def mean_log_ratio(text: str | None, log_ratio: np.ndarray) -> float:
    """The document's log-likelihood ratio divided by its number of n-grams."""
    found = buckets(text)
    return float(log_ratio[found].mean(dtype=np.float64)) if len(found) else 0.0


def failed_base(n_words: int, n_repeated: int) -> bool:
    return n_words < MIN_WORDS or 100 * n_repeated > MAX_REPEATED_PERCENT * n_words


def score_quality(documents: DataFrame, labels: DataFrame,
                  least: float = MIN_MEAN_LOG_RATIO) -> DataFrame:
    """Layout counts, log ratio and verdict of each document.

    The ratio compares a multinomial over hashed byte n-grams fitted on
    documents that ``labels`` (doc_id, quality, toxic) trusts with one fitted
    on all documents.  One row per row of ``documents``.  A null or empty text
    has no words and fails; with no trusted labels every ratio tends to 0 or
    less by the same smoothing, and the base rules still decide.
    """
    log_ratio = fit_log_ratio(documents, labels)

    def score(ids: list, texts: list) -> dict:
        made = {name: [] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                      "n_repeat_words", "base_failed", "kept", "log_ratio")}
        for text in texts:
            text = text or ""
            words = WORD.findall(text)
            repeated = repeated_words(words)
            ratio = mean_log_ratio(text, log_ratio)
            failed = failed_base(len(words), repeated)
            made["n_words"].append(len(words))
            made["word_chars"].append(sum(map(len, words)))
            made["n_symbols"].append(len(NOT_SYMBOL.sub("", text)))
            made["n_dup_lines"].append(repeated_lines(text))
            made["n_repeat_words"].append(repeated)
            made["base_failed"].append(failed)
            made["kept"].append(not failed and ratio >= least)
            made["log_ratio"].append(ratio)
        return {"doc_id": ids} | made

    return map_columns(documents, ["doc_id", "text"], score,
                       "doc_id long, n_words long, word_chars long, n_symbols long, "
                       "n_dup_lines long, n_repeat_words long, base_failed boolean, "
                       "kept boolean, log_ratio double")


def keep_good_documents(documents: DataFrame, labels: DataFrame,
                        least: float = MIN_MEAN_LOG_RATIO) -> DataFrame:
    """The rows of ``documents``, with all columns, that ``score_quality`` keeps."""
    log_ratio = fit_log_ratio(documents, labels)

    def keep(texts: list) -> list[bool]:
        verdicts = []
        for text in texts:
            words = WORD.findall(text or "")
            verdicts.append(not failed_base(len(words), repeated_words(words))
                            and mean_log_ratio(text, log_ratio) >= least)
        return verdicts

    return filter_rows(documents, "text", keep)


def quality_rules_from(spark: SparkSession, folder: str) -> DataFrame:
    return score_quality(read_table(spark, folder, "documents"),
                         read_table(spark, folder, "labels"))
