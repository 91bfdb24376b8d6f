"""Secret scans: fixed patterns and a battery of randomness tests.

Runs of letters and digits that no pattern names are tested for randomness in
the encoding that their characters suggest.  Short ordinary names such as
``report2019final`` may look random too.  How often they do is measured for each
length on names made of common words, and only runs that are rare among such
names are reported.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.rows import map_columns, read_table

ASSIGN = re.compile(r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")

#: Shortest run that the tests can judge.
MIN_RUN = 16
RUN = re.compile(r"[A-Za-z0-9+/_-]{%d,}" % MIN_RUN)
#: What may part a run into pieces, with a secret in one of them: paths first,
#: whose pieces may be in the URL-safe encoding, then names around base64.
SEPARATORS = (re.compile("[^/+]+"), re.compile("[^_-]+"), re.compile("[^/+_-]+"))
#: Encodings by the characters they use, narrowest first.  Their runs mix
#: letters and digits; runs of one kind alone are words or numbers.
ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
#: Letters that make up most of the words of Latin-script languages.
COMMON_LETTERS = "etaoinsrl"
#: Parts of ordinary names, which join them in several ways around a number.
NAME_WORDS = """
    user guide version final windows enterprise report summary annual budget meeting notes image
    photo holiday summer winter project release update server client backup archive database config
    settings network account customer order invoice payment delivery product catalog review comment
    message email contact address street city country region language english german french spanish
    model training dataset sample test result analysis chart table figure chapter section page
    document draft copy original season episode movie music album track artist festival conference
    university school student teacher course lesson exam science physics chemistry biology history
    geography world cup football league player team match score covid vaccination""".split()
NAMES = 40_000
#: Of the reported runs, the share that may be ordinary names; also the share of
#: ordinary names that may be reported, however many secrets there are.
FALSE_REPORTS = 0.05
#: P-values are compared in steps of a sixteenth of a power of ten.
STEPS = 16
LAST_STEP = 40 * STEPS


def kind_of(symbol: str) -> int:
    """Small letter, capital, digit or sign."""
    return 0 if symbol.islower() else 1 if symbol.isupper() else 2 if symbol.isdigit() else 3


def group_of(symbol: str) -> int:
    """The symbol's kind, with common letters apart from rare ones."""
    return kind_of(symbol) + 4 * (symbol.lower() in COMMON_LETTERS)


class Encoding:
    """What to expect of random symbols of one alphabet."""

    def __init__(self, alphabet: str):
        size = len(alphabet)
        self.values = {symbol: at for at, symbol in enumerate(alphabet)}
        self.groups = {group: n / size for group, n in Counter(map(group_of, alphabet)).items()}
        kinds = [n / size for n in Counter(map(kind_of, alphabet)).values()]
        self.two_alike, self.three_alike = (sum(x ** k for x in kinds) for k in (2, 3))


ALPHABETS = [Encoding(alphabet) for alphabet in ENCODINGS]


def two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def uniformity(run: str, encoding: Encoding) -> float:
    """Chi-squared test that symbols are equally likely, by groups of them."""
    found = Counter(map(group_of, run))
    chi = sum((found[group] - (expected := len(run) * share)) ** 2 / expected
              for group, share in encoding.groups.items())
    free = len(encoding.groups) - 1
    spread = 2 / (9 * free)  # Wilson and Hilferty's normal approximation
    z = ((chi / free) ** (1 / 3) - 1 + spread) / math.sqrt(spread)
    return math.erfc(z / math.sqrt(2)) / 2


def runs(run: str, encoding: Encoding) -> float:
    """Runs test: random symbols change often between letters, capitals and digits."""
    kinds, pairs = list(map(kind_of, run)), len(run) - 1
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    change = 1 - encoding.two_alike
    variance = (pairs * change * (1 - change)
                + 2 * (pairs - 1) * (encoding.three_alike - encoding.two_alike ** 2))
    return math.erfc((pairs * change - changes - 0.5) / math.sqrt(2 * variance)) / 2


def serial_correlation(run: str, encoding: Encoding) -> float:
    """Test that each symbol is independent from the one before it."""
    values = [encoding.values[symbol] for symbol in run]
    n, mean = len(values), sum(values) / len(values)
    off = [value - mean for value in values]
    square = sum(x * x for x in off)
    if not square:
        return 0.0
    r = sum(a * b for a, b in zip(off, off[1:])) / square
    return two_sided((r + 1 / n) * math.sqrt(n))


def randomness(run: str) -> float | None:
    """P-value of the battery: how well random symbols explain the run.

    The three tests are joined by Fisher's method.  None if the run has no
    encoding: it lacks a letter or a digit.
    """
    if run.isalpha() or not any(map(str.isalpha, run)) or not any(map(str.isdigit, run)):
        return None
    symbols = set(run)
    encoding = next((e for e in ALPHABETS if symbols <= e.values.keys()), None)
    if encoding is None:
        return None
    x = -sum(math.log(max(test(run, encoding), 1e-300))
             for test in (uniformity, runs, serial_correlation))
    return math.exp(-x) * (1 + x + x * x / 2)


def length_band(run: str) -> int:
    """Runs of like length are judged together: four bands for each doubling."""
    bits = len(run).bit_length()
    return min(19, 4 * (bits - MIN_RUN.bit_length()) + (len(run) >> bits - 3) - 4)


def step_of(p: float) -> int:
    """Small p-values have large steps."""
    return min(LAST_STEP, int(-STEPS * math.log10(p))) if p > 0 else LAST_STEP


def pieces(run: str) -> dict[tuple[int, int], None]:
    """(start, end) of the run and of its pieces between separators, whole first."""
    found = {(0, len(run)): None}
    if not run.isalnum():
        for separator in SEPARATORS:
            found |= {m.span(): None for m in separator.finditer(run) if len(m[0]) >= MIN_RUN}
    return found


def judged_runs(text: str) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, length band, step) of each run or piece that has an encoding."""
    for match in RUN.finditer(text):
        for start, end in pieces(match[0]):
            run = match[0][start:end]
            p = randomness(run)
            if p is not None:
                yield match.start() + start, match.start() + end, length_band(run), step_of(p)


@cache
def ordinary_steps() -> dict[int, Counter]:
    """How ordinary names score: for each length band, how many have each step."""
    rng, found = random.Random(1), {}
    for _ in range(NAMES):
        parts = rng.choices(NAME_WORDS, k=rng.randint(1, 4))
        number = rng.choice((rng.randrange(100), rng.randint(1990, 2029), rng.randrange(10 ** 6)))
        parts.insert(rng.randint(0, len(parts)), str(number))
        name = rng.choice(("", "", "", "-", "_")).join(parts)
        name = rng.choice((str, str.upper, str.title))(name) if name.isalnum() else name
        p = randomness(name) if len(name) >= MIN_RUN else None
        if p is not None:
            found.setdefault(length_band(name), Counter())[step_of(p)] += 1
    return found


def first_ordinary(counts: Counter, ordinary: Counter, rate: float = FALSE_REPORTS) -> int:
    """The step from which runs are left alone; those with smaller steps are secrets.

    Benjamini and Hochberg's rule with measured chances: were all runs ordinary
    names, this many would score as well by chance; of those that do, it may be
    the given share at most.
    """
    total, names = sum(counts.values()), sum(ordinary.values())
    reported, chance, cut = 0, 1, 0
    for step in range(LAST_STEP + 1):
        reported += counts[step]
        chance += ordinary[step]
        if chance > rate * (names + 1):
            break
        if chance / (names + 1) * total <= rate * reported:
            cut = step + 1
    return cut


def ordinary_from(documents: DataFrame, rate: float = FALSE_REPORTS) -> dict[int, int]:
    """For each length band, the step from which a run counts as an ordinary name.

    False discoveries are controlled over all runs of the corpus, apart for
    each band, as short runs give weaker evidence.  The driver gets counts by
    band and step only.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter((band, step) for batch in batches for text in batch.column(0).to_pylist()
                        for _, _, band, step in judged_runs(text or ""))
        yield pa.RecordBatch.from_pydict({
            "band": pa.array([band for band, _ in found], pa.int32()),
            "step": pa.array([step for _, step in found], pa.int32()),
            "n": pa.array(list(found.values()), pa.int64())})

    rows = (documents.select("text").mapInArrow(count, "band int, step int, n long")
            .groupBy("band", "step").agg(F.sum("n").alias("n")).collect())
    by_band: dict[int, Counter] = {}
    for band, step, n in rows:
        by_band.setdefault(band, Counter())[step] += n
    names = ordinary_steps()
    longest = names[max(names)]  # longer names score no better
    return {band: first_ordinary(counts, names.get(band, longest), rate)
            for band, counts in by_band.items()}


def named_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns find; kinds as in KINDS."""
    spans = []
    low = text.lower()
    if any(word in low for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return sorted(spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def find_spans(text: str, ordinary: dict[int, int]) -> tuple[list, list]:
    """The spans of the fixed patterns, and these with the random runs elsewhere.

    Random pieces of a run that overlap make one span.
    """
    named = named_spans(text)
    found = sorted((start, end) for start, end, band, step in judged_runs(text)
                   if step < ordinary.get(band, 0)
                   and not any(start < stop and begin < end for begin, _, stop in named))
    more: list[tuple[int, int, int]] = []
    for start, end in found:
        if more and start < more[-1][2]:
            start, _, last = more.pop()
            end = max(end, last)
        more.append((start, 3, end))
    return named, sorted(named + more)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in each document, as code-point spans with exclusive ends.

    One row per row of ``documents``: doc_id, the number of spans of each kind,
    ``named`` (spans of the fixed patterns) and ``spans`` (all), both written
    kind:start:end and joined by commas.  Null and empty texts have none, and an
    empty table gives an empty result.
    """
    ordinary = ordinary_from(documents)

    def scan(ids: list, texts: list) -> dict:
        found = [find_spans(text or "", ordinary) for text in texts]
        counts = [Counter(kind for _, kind, _ in spans) for _, spans in found]
        return ({"doc_id": ids}
                | {f"n_{name}": [c[kind] for c in counts] for kind, name in enumerate(KINDS)}
                | {"named": [written(named) for named, _ in found],
                   "spans": [written(spans) for _, spans in found]})

    return map_columns(documents, ["doc_id", "text"], scan,
                       "doc_id long, n_assign long, n_access long, n_hex long, n_random long, "
                       "named string, spans string")


def masked(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    """The text with each stretch of overlapping spans replaced by ``mask``."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced; all rows and columns stay."""
    ordinary = ordinary_from(documents)
    at = documents.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text and masked(text, find_spans(text, ordinary)[1], mask)
                     for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at),
                                   pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(replace, documents.schema)


def secret_scan_from(spark: SparkSession, folder: str) -> DataFrame:
    """Secret spans of all documents, with a digest of the fixed patterns' spans."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("named", 256).alias("base_sha256"), "spans", "n_random")
