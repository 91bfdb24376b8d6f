"""N-gram Jaccard join: all documents whose shingle sets are nearly equal.

The hashed universe of shingles is cut into segments, as many as the size of a
set demands.  Two sets that differ in at most ``d`` shingles cannot differ in
all of more than ``d`` segments, so similar sets agree in one segment at least,
or differ by a single shingle in one.  Segments' contents, and for some of them
the contents short of one shingle, are the keys that candidates meet by.  Every
candidate pair is then compared exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.components import connected_components
from martlet.llm.rows import map_columns, read_table, stored

#: Sizes in one band differ by this factor at most.
BAND_RATIO = 1.35
#: Exact segments per key that a document sends: the surplus is what it may
#: leave out, and it leaves out those that hold least of its own.
SPARE = 1.2
#: Frequent shingles that documents know of.  More would save candidates and
#: fewer would cost some; the result is the same.
FREQUENT_LIMIT = 200_000
#: For the cost of an allocation: the chance that a shingle of one document is also
#: in another that shares some text with it, averaged over all documents, and how many
#: keys one comparison is worth.  Among 47,000 different texts, segments of three
#: shingles brought together 6,300 pairs, similar ones included: 0.003 at most.  A
#: larger guess makes each document send more keys as the table grows.
SHARED_CHANCE = 0.003
COMPARISON_COST = 50.0

#: Bits of the sketch that tells most unlike sets apart without comparing them.
SKETCH_BITS = 512

MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, each worked out once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingle_set(text: str | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the text's distinct n-word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(n, len(words))
    size = len(words) - n + 1
    shingles = np.full(size, n, np.uint64)
    for at in range(n):
        shingles = mixed(shingles * MIX + found[at:at + size])
    return np.unique(shingles)


@dataclass(frozen=True)
class Band:
    """How sets of some sizes are cut: the smaller set of a pair names the band."""

    number: int
    low: int
    high: int
    deletion_segments: int
    exact_segments: int
    exact_keys: int


def allocate(number: int, low: int, high: int, percent: int, population: int) -> Band:
    """Choose how many segments also send their one-deletion neighbourhoods.

    With ``d`` differences at most, either one of k deletion segments has less
    than two of them, or d - 2k are left for the exact segments.  Deletion
    segments are larger and so give fewer chance meetings, but send a key for
    each shingle; the cheapest sum for this many documents wins.
    """
    d = high * (100 - percent) // percent
    best = None
    for k in sorted({0, 1, (d + 1) // 4, (d + 2) // 2}):
        left = d - 2 * k
        keys = max(0, left + 1)
        exact = int(keys * SPARE) if keys > 2 else keys
        held = high / max(1, k + exact)
        cost = (keys + k * (1 + held)
                + COMPARISON_COST * population * (keys * SHARED_CHANCE ** held
                                                  + k * SHARED_CHANCE ** max(0.0, held - 1)))
        if k + exact and (best is None or cost < best[0]):
            best = cost, Band(number, low, high, k, exact, keys)
    return best[1]


class Allocation:
    """The bands of all sizes, made as they are needed."""

    def __init__(self, percent: int, populations: dict[int, int], frequent: np.ndarray):
        self.percent, self.populations, self.frequent = percent, populations, frequent
        self.bands: list[Band] = []

    def band_of(self, size: int) -> int:
        while not self.bands or self.bands[-1].high < size:
            low = self.bands[-1].high + 1 if self.bands else 1
            number = len(self.bands)
            self.bands.append(allocate(number, low, max(low, int(low * BAND_RATIO)), self.percent,
                                       self.populations.get(number, 0)))
        return next(band.number for band in reversed(self.bands) if band.low <= size)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """The keys that a set sends: for its own band and for smaller partners'.

        Segments that are empty or hold frequent shingles only would bring unlike
        sets together.  If a set would send one for a band, it sends its rarest
        shingles in its place: so many that a similar set must share one of them.
        """
        size = len(shingles)
        smallest = -(-size * self.percent // 100)
        last = self.band_of(size)
        is_own = np.ones(size, bool)
        if len(self.frequent):
            place = np.minimum(np.searchsorted(self.frequent, shingles), len(self.frequent) - 1)
            is_own = self.frequent[place] != shingles
        made = []
        for number in range(self.band_of(smallest), last + 1):
            keys, is_telling = segment_keys(shingles, is_own, self.bands[number])
            made.append(keys[is_telling])
            if not is_telling.all():
                rarest = np.concatenate([shingles[is_own], shingles[~is_own]])[:size - smallest + 1]
                made.append(mixed(rarest + np.array([number + 1], np.uint64) * MIX))
        return np.unique(np.concatenate(made))


def segment_keys(shingles: np.ndarray, is_own: np.ndarray,
                 band: Band) -> tuple[np.ndarray, np.ndarray]:
    """Keys of one set in one band, and whether each holds a shingle that is not frequent.

    Segments are equal ranges of hashes.  Of the exact segments a set sends only
    those that rank highest by their contents alone.  Two similar sets agree in
    more exact segments than either leaves out, and rank these alike, so the
    highest of them is sent by both.
    """
    count = band.deletion_segments + band.exact_segments
    starts = np.arange(1, count, dtype=np.float64) * (2.0 ** 64 / count)
    edges = np.concatenate([[0], np.searchsorted(shingles, starts.astype(np.uint64)),
                            [len(shingles)]])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles + MIX))])
    contents = sums[edges[1:]] - sums[edges[:-1]]
    own = np.diff(np.concatenate([[0], np.cumsum(is_own)])[edges])
    names = (np.arange(count, dtype=np.uint64) + np.uint64(band.number << 32)) * MIX
    k = band.deletion_segments
    exact = np.arange(k, count)
    if band.exact_keys < len(exact):
        rank = np.minimum(own[k:], 0xFFFF).astype(np.uint64)
        order = rank << np.uint64(48) | contents[k:] >> np.uint64(16)
        exact = exact[np.argpartition(order, len(exact) - band.exact_keys)[-band.exact_keys:]]
    sent = np.concatenate([np.arange(k), exact])
    made, left = [mixed(contents[sent] + names[sent])], [own[sent]]
    if k:
        segment = np.repeat(np.arange(k), np.diff(edges[:k + 1]))
        without = contents[segment] - mixed(shingles[:edges[k]] + MIX)
        made.append(mixed(without + names[segment]))
        left.append(own[segment] - is_own[:edges[k]])
    return np.concatenate(made), np.concatenate(left) > 0


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of the sketch's bits, whether it gets an odd number of shingles.

    Two sketches differ in at most as many bits as their sets do in shingles.
    """
    place = (mixed(shingles ^ MIX) % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(place, minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def measure_sets(documents: DataFrame, n: int, percent: int) -> tuple[DataFrame, Allocation]:
    """Each document's set size, set id and sketch, and an allocation for all of them.

    A set id is a 64-bit digest, null for rows that take no part.  A task gives the
    sketch of equal sets once.  Sizes and the most frequent shingles steer only the
    cost: tasks count shingles in blocks of their own documents and report those
    that a block holds four times or more.
    """
    sizes = Allocation(percent, {}, np.zeros(0, np.uint64))
    fields = {"doc_id": pa.int64(), "text_id": pa.int64(), "n_shingles": pa.int64(),
              "set_id": pa.int64(), "sketch": pa.list_(pa.int64()), "band": pa.int32(),
              "shingle": pa.int64(), "times": pa.int64()}

    def rows(**columns: list | np.ndarray) -> pa.RecordBatch:
        """A batch in which all other fields are null."""
        length = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[name], kind) if name in columns else pa.nulls(length, kind)
             for name, kind in fields.items()], list(fields))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sent, block, held = WordHashes(), set(), [], 0

        def often() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(block or [np.zeros(0, np.uint64)]),
                                     return_counts=True)
            some = times >= 4
            return rows(shingle=found[some].view(np.int64), times=times[some])

        for batch in batches:
            doc_ids, text_ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            lengths, ids, sketches, bands = [], [], [], []
            for doc_id, text in zip(doc_ids, batch.column(2).to_pylist(), strict=True):
                shingles = shingle_set(text, n, hashes)
                takes_part = len(shingles) > 0 and doc_id is not None
                ids.append(set_id_of(shingles) if takes_part else None)
                new = takes_part and ids[-1] not in sent
                sent.add(ids[-1])
                lengths.append(len(shingles))
                sketches.append(sketch(shingles) if new else None)
                bands.append(sizes.band_of(len(shingles)) if new else None)
                if new:
                    block.append(shingles)
                    held += len(shingles)
                if held > 2_000_000:
                    yield often()
                    block, held = [], 0
            yield rows(doc_id=doc_ids, text_id=text_ids, n_shingles=lengths, set_id=ids,
                       sketch=sketches, band=bands)
        yield often()

    found = stored(documents.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
                   .mapInArrow(measure, "doc_id long, text_id long, n_shingles long, set_id long, "
                                        "sketch array<long>, band int, shingle long, times long"),
                   "shingle-sets")
    populations = {row["band"]: row["count"] for row in
                   found.where("band is not null").groupBy("band").count().collect()}
    frequent = (found.where("times is not null").groupBy("shingle").agg(F.sum("times").alias("n"))
                .orderBy(F.desc("n"), "shingle").limit(FREQUENT_LIMIT)
                .select("shingle").toPandas()["shingle"].to_numpy(np.int64))
    return (found.where("times is null").select("doc_id", "text_id", "n_shingles", "set_id", "sketch"),
            Allocation(percent, populations, np.sort(frequent.view(np.uint64))))


def set_id_of(shingles: np.ndarray) -> int:
    digest = hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def keys_of_sets(documents: DataFrame, n: int, allocation: Allocation) -> DataFrame:
    """(key, set_id): the keys of each set; a task sends those of equal sets once."""
    shared = documents.sparkSession.sparkContext.broadcast(allocation)

    def made(keys: list[np.ndarray], ids: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys or [np.zeros(0, np.uint64)]).view(np.int64)),
             pa.array(np.repeat(np.array(ids, np.int64), list(map(len, keys))))], ["key", "set_id"])

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sent = WordHashes(), set()
        for batch in batches:
            keys, ids, held = [], [], 0
            for text in batch.column(0).to_pylist():
                shingles = shingle_set(text, n, hashes)
                set_id = set_id_of(shingles)
                if len(shingles) and set_id not in sent:
                    sent.add(set_id)
                    ids.append(set_id)
                    keys.append(shared.value.keys(shingles))
                    held += len(keys[-1])
                if held > 200_000:
                    yield made(keys, ids)
                    keys, ids, held = [], [], 0
            yield made(keys, ids)

    return (documents.where("doc_id is not null").select("text")
            .mapInArrow(make, "key long, set_id long"))


def compare(pairs: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """The exact intersection and union of the sets of each pair (a, b)."""
    def measure(left_ids: list, right_ids: list, left: list, right: list) -> dict:
        hashes = WordHashes()
        set_of = lru_cache(64)(lambda text: shingle_set(text, n, hashes))
        made = {"a": left_ids, "b": right_ids, "both": [], "either": []}
        for one, other in zip(left, right, strict=True):
            one, other = set_of(one), set_of(other)
            both = len(np.intersect1d(one, other, assume_unique=True))
            made["both"].append(both)
            made["either"].append(len(one) + len(other) - both)
        return made

    joined = (pairs.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("right")), "b")
              .join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("left")), "a"))
    return map_columns(joined, ["a", "b", "left", "right"], measure,
                       "a long, b long, both long, either long")


def link_documents(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, text_id, n_shingles and component_id of each row of ``documents``.

    Two documents link if their sets of n-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    doc_id that links reach.  A text without words links with nothing and
    stands alone.  Rows without a doc_id take no part and get no component_id.
    """
    made, allocation = measure_sets(documents, n, percent)
    sets = stored(made.where("set_id is not null").groupBy("set_id")
                  .agg(F.min(F.struct("doc_id", "text_id")).alias("first"),
                       F.max("n_shingles").alias("size"), F.max("sketch").alias("sketch"))
                  .select("set_id", "first.*", "size", "sketch"), "distinct-sets")

    # Sets that share a key meet at the smallest of them, never all with all.
    same_key = Window.partitionBy("key").orderBy("set_id")
    pairs = stored(keys_of_sets(documents, n, allocation)
                   .withColumn("hub", F.min("set_id").over(same_key))
                   .where("set_id != hub")
                   .select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct(),
                   "meetings")
    involved = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    texts = stored(
        documents.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
        .join(sets.join(involved, "set_id", "left_semi"), ["doc_id", "text_id"])
        .dropDuplicates(["doc_id", "text_id"]).select("set_id", "text"), "candidates")
    compared = stored(compare(pairs, texts, n), "compared")
    is_link = F.col("both") * 100 >= F.col("either") * percent
    links = compared.where(is_link).select("a", "b")
    roots = connected_components(links)

    rest = open_pairs(compared, roots, sets, percent)
    more = stored(compare(rest, texts, n).where(is_link).select("a", "b"), "more-links")
    if more.limit(1).count():
        roots = connected_components(roots.unionByName(more))

    rooted = sets.join(roots.select(F.col("a").alias("set_id"), F.col("b").alias("root")),
                       "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = stored(rooted.join(smallest, "root").select("set_id", "component_id"), "labels")
    return (made.select("doc_id", "text_id", "n_shingles", "set_id").join(labels, "set_id", "left")
            .select("doc_id", "text_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def open_pairs(compared: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that were compared with one hub, are in different components and may yet link.

    One of them at least did not link with the hub.  Three bounds leave out pairs
    that cannot link: their sizes; their distances from the hub, as Jaccard distance
    obeys the triangle inequality; and their sketches, which never differ in more
    places than the sets do.
    """
    limit = (100 - percent) / 100 + 1e-9
    # Sizes of linked sets are in one class or in neighbouring ones.
    size_class = F.floor(F.log("size") / math.log(100 / percent + 1e-9))
    known = stored(
        compared.select(F.col("a").alias("hub"), F.col("b").alias("set_id"),
                        (1 - F.col("both") / F.col("either")).alias("distance"))
        .join(roots.select(F.col("a").alias("set_id"), F.col("b").alias("root")), "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
        .join(sets.select("set_id", "size", "sketch", size_class.alias("size_class")), "set_id"),
        "open-sets")
    one = (known.where(F.col("distance") > limit)
           .withColumn("size_class", F.explode(F.expr("sequence(size_class - 1, size_class + 1)")))
           .alias("x"))
    differing = sum((F.bit_count(F.col("x.sketch")[at].bitwiseXOR(F.col("y.sketch")[at]))
                     for at in range(SKETCH_BITS // 64)), F.lit(0))
    return (one.join(known.alias("y"), ["hub", "size_class"])
            .where((F.col("x.root") != F.col("y.root"))
                   & (F.abs(F.col("x.distance") - F.col("y.distance")) <= limit)
                   & (differing * (100 + percent)
                      <= (F.col("x.size") + F.col("y.size")) * (100 - percent)))
            .select(F.least("x.set_id", "y.set_id").alias("a"),
                    F.greatest("x.set_id", "y.set_id").alias("b")).distinct())


def keep_one_of_each(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of linked ones, all columns kept.

    The row with the smallest doc_id stays.  Rows without a doc_id all stay.
    """
    first = (link_documents(documents, n, percent).where("doc_id = component_id")
             .groupBy("doc_id").agg(F.min("text_id").alias("text_id")))
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_id"),
                            F.struct(*documents.columns).alias("row"))
    known = rows.join(first, ["doc_id", "text_id"], "left_semi").dropDuplicates(["doc_id", "text_id"])
    return known.unionByName(rows.where("doc_id is null")).select("row.*")


def near_duplicates_from(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles."""
    return (link_documents(read_table(spark, folder, "documents"), n=3, percent=90)
            .select("doc_id", "n_shingles", "component_id"))
