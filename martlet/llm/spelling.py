"""Spelling variants: words of a corpus that differ by one letter.

A bit-sliced index keeps, for each position and letter, the set of words that
have this letter there, as the bits of one long integer.  Reading a word letter
by letter, a few operations on whole sets keep track of all words that match so
far without an error, with one letter replaced, and with one letter more.

The vocabulary is dealt out so that words one letter apart meet: cut in three,
they agree in two of the parts.  Each share of it is indexed on its own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.rows import stored

#: Letters of words; all others part them.  Only A to Z are lower-cased.
LETTERS = bytes(b for b in range(256) if b >= 0xC0 or chr(b).isascii() and chr(b).isalpha())
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b in LETTERS else 32 for b in range(256))
#: Words shorter or rarer than this are left out.
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A word takes another for its proper form if that one is so many times as frequent.
FORM_RATIO = 5
#: Words in a share of the vocabulary, on average, and at most in a block of it.
SHARE = 8192
BLOCK = 2 * SHARE
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 400_000


def words_of(text: str | None) -> list[bytes]:
    """Runs of Latin letters in Latin-1, in which a letter is a byte."""
    return (text or "").encode("latin-1", "replace").translate(FOLD).split()


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of all words of the texts that are long and frequent enough."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            some = [(word.decode("latin-1"), n) for word, n in found.items()
                    if len(word) >= least_letters]
            found.clear()
            return pa.RecordBatch.from_pydict({
                "word": pa.array([word for word, _ in some], pa.string()),
                "n": pa.array([n for _, n in some], pa.int64())})

        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(words_of(text))
                if len(found) > HELD_WORDS:
                    yield counted()
        yield counted()

    return (documents.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def meeting_keys(word: str) -> list[tuple[int, bool]]:
    """Keys by which words one letter apart meet, and if the word is the shorter size.

    A pair is cut by the length of its shorter word into a start, a middle and an
    end; an error leaves two of them as they are.  A word meets others of its own
    length and longer ones by the first keys, and shorter ones by the others.
    """
    keys = []
    for shorter in (len(word), len(word) - 1):
        part = shorter // 3
        kept = (word[:shorter - part], word[len(word) - shorter + part:],
                word[:part] + word[len(word) - part:])
        keys += [(xxhash.xxh3_64_intdigest(f"{shorter} {which} {letters}") >> 1,
                  shorter == len(word)) for which, letters in enumerate(kept)]
    return keys


def members(bits: int) -> Iterator[int]:
    """Numbers of the bits that are set."""
    while bits:
        lowest = bits & -bits
        yield lowest.bit_length() - 1
        bits ^= lowest


class PositionIndex:
    """Which of some words have a letter at a position, as bits of integers.

    Long words get the low bits, so that sets at far positions stay short.
    """

    def __init__(self, words: list[str]):
        self.words = sorted(words, key=len, reverse=True)
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.of_length: dict[int, int] = defaultdict(int)
        for number, word in enumerate(self.words):
            bit = 1 << number
            self.of_length[len(word)] |= bit
            for place in enumerate(word):
                self.at[place] |= bit

    def near(self, word: str) -> Iterator[str]:
        """Indexed words with exactly one letter replaced in, or added to, ``word``."""
        none = (1 << len(self.words)) - 1  # no error so far
        replaced = added = 0
        at = self.at.get
        for place, letter in enumerate(word):
            here = at((place, letter), 0)
            added = (added | none) & at((place + 1, letter), 0)
            replaced = replaced & here | none & ~here
            none &= here
        found = (replaced & self.of_length.get(len(word), 0)
                 | (added | none) & self.of_length.get(len(word) + 1, 0))
        return (self.words[number] for number in members(found))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of words one letter apart, both ways round.

    ``vocabulary`` has distinct words with their counts n.  Keys are dealt out to
    shares of about SHARE words.  A share that a frequent key makes larger is cut
    into blocks, and each block meets each other in a task of its own.
    """
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [(word, n, key, asks)
                    for word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for key, asks in meeting_keys(word)]
            columns = list(zip(*made)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.bool_()), strict=True)],
                ["word", "n", "key", "asks"])

    shares = max(1, vocabulary.count() * 6 // SHARE)
    entries = (vocabulary.select("word", "n")
               .mapInArrow(post, "word string, n long, key long, asks boolean")
               .groupBy(F.expr(f"key % {shares}").alias("share"), "word")
               .agg(F.max("n").alias("n"), F.max("asks").alias("asks")))
    entries = stored(entries, "spelling-entries")
    blocks = entries.groupBy("share").agg(F.expr(f"count(*) DIV {BLOCK} + 1").alias("blocks"))
    dealt = (entries.join(blocks, "share")
             .withColumn("own", F.expr("pmod(xxhash64(word), blocks)"))
             # Asked words of one block meet the indexed words of another.
             .withColumn("cell", F.explode(F.expr(
                 "array_distinct(flatten(transform(sequence(0, blocks - 1), other -> "
                 "array(struct(own AS asked, other AS indexed), "
                 "struct(other AS asked, own AS indexed)))))")))
             .select("share", "cell.*", "word", "n",
                     F.expr("asks AND cell.asked = own").alias("asks"),
                     F.expr("cell.indexed = own").alias("is_indexed"))
             .where("asks OR is_indexed"))

    def meet(cell: pa.Table) -> pa.Table:
        rows = list(zip(*(cell.column(name).to_pylist()
                          for name in ("word", "n", "asks", "is_indexed")), strict=True))
        count = {word: n for word, n, _, _ in rows}
        index = PositionIndex([word for word, _, _, is_indexed in rows if is_indexed])
        pairs = [(word, other) for word, _, asks, _ in rows if asks for other in index.near(word)]
        pairs += [(other, word) for word, other in pairs]
        return pa.table({"word": pa.array([a for a, _ in pairs], pa.string()),
                         "near": pa.array([b for _, b in pairs], pa.string()),
                         "near_n": pa.array([count[b] for _, b in pairs], pa.int64())})

    return (dealt.groupBy("share", "asked", "indexed")
            .applyInArrow(meet, "word string, near string, near_n long").distinct())


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of each word end, following (word, form).

    Each round doubles the steps that are followed.  A form is several times as
    frequent as its word, so there are no circles and few rounds.
    """
    current = stored(forms.selectExpr("word", "form AS root"), "spelling-roots")
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(current.join(further, "root", "left")
                        .select("word", F.coalesce("next", "root").alias("root"),
                                F.col("next").isNotNull().alias("moved")), "spelling-roots")
        current = joined.drop("moved")
        if not joined.where("moved").limit(1).count():
            return current


def group_spellings(documents: DataFrame, least_letters: int = LEAST_LETTERS,
                    least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """Each frequent word of the texts with the more usual spelling it may stand for.

    Words are runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z in lower
    case.  Columns: ``word``; ``form``, the most frequent word that differs in one
    letter replaced, added or missing, if it is ``ratio`` times as frequent (of
    equals the first in code-point order), else null; ``root``, where forms lead in
    the end, else the word; ``n``, ``n_near`` and ``form_n``: how often the word
    occurs, how many words are one letter away, and how often the form occurs.
    Null and empty texts have no words; an empty table gives an empty result.
    """
    if least_letters < 3:
        raise ValueError("words must have three letters at least to be cut in three")
    vocabulary = stored(count_words(documents, least_letters, least_count), "vocabulary")
    best = F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))
    near = (near_words(vocabulary).groupBy("word")
            .agg(F.count("near").alias("n_near"), F.min(best).alias("best")))
    words = stored(
        vocabulary.join(near, "word", "left")
        .withColumn("is_variant", F.expr(f"coalesce(-best.n >= {ratio} * n, false)"))
        .select("word", F.expr("if(is_variant, best.word, null)").alias("form"), "n",
                F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                F.expr("if(is_variant, -best.n, null)").alias("form_n")), "spellings")
    return (words.join(follow_forms(words.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"),
                    "n", "n_near", "form_n"))

