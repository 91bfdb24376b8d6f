"""Periodic runs, spelling variants and SentencePiece ids, against plain versions."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from martlet.llm import periodic_runs, pieces, spelling

# Made-up rows: null, empty and blank texts, repeated rows, a null id and a very long text.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (4, "one two"), (None, "no id here"),
       (6, "very long " * 100_000)]


@pytest.fixture
def make(spark):
    """Documents with extra columns named like some of the results."""
    return lambda rows: spark.createDataFrame([(*row, "x", 0) for row in rows],
                                              "doc_id long, text string, word string, n int")


def plain_runs(words):
    found = []
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at + lag < len(words):
            end = at
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            stretch = words[at:end + lag]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, lag))
            if end > at and len(stretch) >= max(6, 4 * lag) and not smaller:
                found.append((at, len(stretch), lag))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_a_plain_search():
    rng = random.Random(3)
    for _ in range(1500):
        words = []
        while len(words) < rng.randrange(2, 70):
            phrase = [rng.choice("abcdefgh"[:rng.randrange(1, 9)])
                      for _ in range(rng.randrange(1, 7))]
            words += (phrase * rng.randrange(1, 8))[:rng.randrange(1, 40)]
        assert periodic_runs.runs_of(words) == plain_runs(words), words


def test_collapsed_texts_and_figures(make):
    found = periodic_runs.find_runs(make([(7, "so a b a b\na b a b end end end end end end"), *ODD]))
    rows = {row["doc_id"]: row for row in found.collect()}
    assert [tuple(run) for run in rows[7]["runs"]] == [(1, 8, 2), (9, 6, 1)]
    assert rows[7]["collapsed"] == "so a b end"
    assert rows[6]["collapsed"] == "very long" and len(rows[6]["runs"]) == 1
    assert [rows[n]["collapsed"] for n in (1, 2, 3, 4)] == ["", "", "", "one two"]
    assert found.count() == len(ODD) + 1
    figures = {row["doc_id"]: row for row in periodic_runs.summarise_runs(found).collect()}
    assert figures[7][1:6] == (2, 1, 8, 2, 4000)
    assert figures[7]["runs_sha256"] == hashlib.sha256(b"1,8,2\n9,6,1\n").hexdigest()
    assert figures[1][1:6] == (0, None, None, None, None)
    assert figures[1]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.summarise_runs(periodic_runs.find_runs(make([(1, "a")]).limit(0))).count() == 0


def is_near(one, other):
    one, other = sorted((one, other), key=len)
    at = next((n for n, (a, b) in enumerate(zip(one, other)) if a != b), len(one))
    longer = len(other) - len(one)
    return one != other and longer < 2 and one[at + 1 - longer:] == other[at + 1:]


def plain_spellings(texts):
    count = Counter()
    for text in texts:
        kept = "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in text or "")
        count.update("".join(c.lower() if c.isascii() else c for c in kept).split())
    count = {word: n for word, n in count.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in count if is_near(word, other)] for word in count}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-count[other], other), default=None)
        form[word] = best if best and count[best] >= 5 * count[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {word: (form[word], root(word), n, len(near[word]), count.get(form[word]))
            for word, n in count.items()}


@pytest.mark.parametrize("block", [spelling.BLOCK, 40])
def test_spellings_match_brute_force(make, monkeypatch, block):
    """Made-up words around a few stems; small blocks must meet each other as well."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(5)
    texts = [None, "", "ÉCOLES écoles Écoles×÷ don't"] * 5
    for _ in range(40):
        stem = "".join(rng.choice("abÀé") for _ in range(rng.randrange(5, 12)))
        for times in (700, 120, 20, 6, 5, 4):
            texts.append(f"{stem}, " * times)
            at = rng.randrange(len(stem) + 1)
            stem = stem[:at] + rng.choice(("", "a", "B", "é")) + stem[at + rng.randrange(2):]
    found = spelling.group_spellings(make(list(enumerate(texts)))).collect()
    assert {row["word"]: tuple(row)[1:] for row in found} == plain_spellings(texts)
    assert len(found) == len({row["word"] for row in found})


def test_spellings_of_odd_texts(make):
    found = spelling.group_spellings(make([*ODD, (8, "x" * 200_000 + " " + "x" * 199_999)] * 5))
    assert {(len(row["word"]), row["n_near"]) for row in found.collect()} \
        == {(200_000, 1), (199_999, 1)}
    assert spelling.group_spellings(make([(1, "a")]).limit(0)).count() == 0


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_piece_ids_are_those_of_the_library(spark, make, model, sf_tiny):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    odd = [" ", "  a  b ", "▁x", "<s> </s><unk><0x41>", "\x00z\x00", "é 你好  世界​", "x" * 3000,
           "  \n  \n x", "😀😀 é", " " * 5000, "it's (x).“y”—\"z\"", "a\r\nb\tc 12.5%"]
    documents = spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id", "text").unionByName(
        make([*ODD, *enumerate(odd, 10_000_000)]).select("doc_id", "text"))
    texts = [row["text"] or "" for row in documents.collect()]
    found = pieces.encode_documents(documents, model).collect()
    want = library.encode(texts, add_bos=True, add_eos=True)
    assert [row["ids"] for row in found] == want
    assert [row["decoded"] for row in found] == library.decode(want)


def test_digests_of_piece_ids(make, model):
    encoded = pieces.encode_documents(make([(1, "a"), (2, None)]), model)
    ids = {row["doc_id"]: row["ids"] for row in encoded.collect()}
    assert ids[2] == [1, 2]
    for row in pieces.digest_ids(encoded).collect():
        assert row["n_tokens"] == len(ids[row["doc_id"]])
        assert row["ids_sha256"] == hashlib.sha256(
            np.array(ids[row["doc_id"]], "<u4").tobytes()).hexdigest()
    assert pieces.digest_ids(encoded.where(F.lit(False))).count() == 0
