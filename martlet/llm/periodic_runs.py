"""Periodic runs: stretches of words that repeat one phrase over and over.

A word of a run occurs in it at least as often as the phrase is repeated.  Words
that occur too rarely within a segment of the text therefore split it, and the
pieces are split again by their own rare words, until none is left.  What
survives is scanned lag by lag for repeated blocks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from martlet.llm.rows import map_columns

#: A run repeats its phrase so often and has so many words at least.
LEAST_REPEATS = 4
LEAST_WORDS = 6
#: An odd factor for hashes of blocks, modulo 2 ** 64.
BASE = np.uint64(0x9E3779B97F4A7C15)


def dense_segments(words: list[bytes]) -> Iterator[tuple[int, int]]:
    """(start, end) of the largest segments without words too rare for a run in them.

    A segment's largest piece inherits its counts, less what lies outside, so the
    work grows with n log n however many times pieces split.
    """
    places = defaultdict(list)
    for at, word in enumerate(words):
        places[word].append(at)
    counts = Counter({word: len(found) for word, found in places.items()})
    open_segments = [(0, len(words), counts, counts)]
    while open_segments:
        low, high, counts, suspects = open_segments.pop()
        cuts = []
        for word in suspects:
            if 0 < counts[word] < LEAST_REPEATS:
                first = bisect_left(places[word], low)
                cuts += places[word][first:first + counts[word]]
        if not cuts:
            if high - low >= LEAST_WORDS:
                yield low, high
            continue
        edges = [low - 1, *sorted(cuts), high]
        pieces = [(a + 1, b) for a, b in zip(edges, edges[1:]) if b - a > LEAST_WORDS]
        if not pieces:
            continue
        start, end = largest = max(pieces, key=lambda piece: piece[1] - piece[0])
        outside = Counter(words[low:start]) + Counter(words[end:high])
        for piece in pieces:
            if piece != largest:
                own = Counter(words[piece[0]:piece[1]])
                open_segments.append((*piece, own, own))
        counts.subtract(outside)
        open_segments.append((start, end, counts, outside))


def matching_stretch(ids: np.ndarray, lag: int, at: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``lag`` apart are equal."""
    end, step = at, 64
    while end < len(ids) - lag:
        stop = min(len(ids) - lag, end + step)
        other = np.flatnonzero(ids[end:stop] != ids[end + lag:stop + lag])
        if len(other):
            end += int(other[0])
            break
        end, step = stop, 2 * step
    start, step = at, 64
    while start > 0:
        stop = max(0, start - step)
        other = np.flatnonzero(ids[stop:start] != ids[stop + lag:start + lag])
        if len(other):
            start = stop + int(other[-1]) + 1
            break
        start, step = stop, 2 * step
    return start, end + lag


def scan_lags(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a sequence of word numbers.

    For each lag the sequence is cut into blocks of that length.  A run fills
    three of them in a row at least, which then have equal hashes; what these
    find is compared word by word.  Blocks within a run of a smaller period
    only repeat that run.
    """
    size, found = len(ids), []
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, BASE)]))
    values = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((values ^ values >> np.uint64(31))
                                                     * powers[:-1])])
    reach = np.zeros(size, np.int64)  # the farthest end of a known run that holds a word
    for lag in range(1, size // LEAST_REPEATS + 1):
        blocks = np.diff(sums[::lag])
        same = blocks[1:] == blocks[:-1] * powers[lag]
        starts = np.flatnonzero(same[1:] & same[:-1]) * lag
        starts = starts[reach[starts] < starts + 3 * lag]
        past = 0
        for at in starts.tolist():
            if at + 3 * lag <= past:
                continue
            start, past = matching_stretch(ids, lag, at)
            if past - start >= max(LEAST_WORDS, LEAST_REPEATS * lag):
                found.append((start, past - start, lag))
                reach[start:past] = np.maximum(reach[start:past], past)
    return found


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start, then period."""
    found = []
    for low, high in dense_segments(words):
        numbers: dict[bytes, int] = {}
        ids = np.array([numbers.setdefault(word, len(numbers)) for word in words[low:high]])
        found += [(low + start, length, period) for start, length, period in scan_lags(ids)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, each run cut down to its first phrase."""
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period:start + length] = bytes(length - period)
    return b" ".join(word for word, keep in zip(words, kept) if keep).decode()


def find_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of each text, and the text with every run collapsed.

    A run is a longest stretch of words with smallest period q that holds at
    least four periods and six words.  Words are parted by ASCII white space and
    numbered from 0.  One row per row of ``documents``: doc_id, ``runs`` (start,
    length and period in words, by start, then period) and ``collapsed``, in which
    only the first q words of a run stay.  Null and empty texts, and texts of white
    space, have no runs and collapse to an empty text; an empty table gives none.
    """
    def scan(ids: list, texts: list) -> dict:
        made = {"doc_id": ids, "runs": [], "collapsed": []}
        for text in texts:
            words = (text or "").encode().split()
            runs = runs_of(words)
            made["runs"].append([dict(zip(("start", "length", "period"), run)) for run in runs])
            made["collapsed"].append(collapsed(words, runs))
        return made

    return map_columns(documents, ["doc_id", "text"], scan,
                       "doc_id long, runs array<struct<start: long, length: long, period: long>>, "
                       "collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """One line of figures for each row of ``find_runs``.

    The longest run (of equals the first, then the one of smallest period; nulls
    if there is none) and digests of all runs and of the collapsed text.
    """
    longest = "array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))"
    return (found.selectExpr("*", f"{longest} AS longest")
            .selectExpr("doc_id", "CAST(size(runs) AS long) AS n_runs",
                        "-longest.start AS start", "longest.length AS length",
                        "-longest.period AS period",
                        "1000 * longest.length DIV -longest.period AS exponent_milli",
                        "sha2(array_join(transform(runs, r -> concat(concat_ws(',', r.start, "
                        "r.length, r.period), '\\n')), ''), 256) AS runs_sha256",
                        "sha2(collapsed, 256) AS collapsed_sha256"))
