"""The whole corpus pipeline on a small made-up corpus."""

import random

import corpus_pipeline
from martlet.llm.rows import stored

# Made up for the test: a random key, and a name that only looks a little like one.
KEY, NAME = "q8Zk3LmN0pRt5VwX2yBc7DfG9sHj4Kd1", "Windows10Enterprise"


def made_up_corpus(spark, folder):
    """160 good texts, near copies of ten of them, junk, a null and an empty text."""
    rng = random.Random(6)
    words = [f"{a}{b}{c}" for a in ("ba", "ne", "to", "li") for b in ("ra", "mi", "so")
             for c in ("n", "st", "l", "")]
    texts = [" ".join(rng.choices(words, k=rng.randint(80, 200))) for _ in range(160)]
    texts[0] += f" the key is {KEY} here"
    texts[1] += f" it runs on {NAME} here"
    rows = dict(enumerate(texts)) | {1000 + n: f"{texts[n]} twice" for n in range(10, 20)}
    rows |= {2000 + n: " ".join(f"%%{rng.randrange(10 ** 6)}##" for _ in range(80)) for n in range(20)}
    rows |= {3000: None, 3001: ""}
    spark.createDataFrame(
        [(n, text, "xx", "web", len(text or "")) for n, text in rows.items()],
        "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(n, int(n < 2000), 0) for n in rows if n % 2 == 0],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return rows


def test_every_stage_does_its_work(spark, tmp_path):
    folder = str(tmp_path)
    texts = made_up_corpus(spark, folder)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), name)
        kept[name] = docs.collect()
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    assert {r.doc_id for r in kept["quality_rules"]} == {n for n in texts if n < 2000}
    assert {r.doc_id for r in kept["near_duplicates"]} == set(range(160))
    masked = {r.doc_id: r for r in kept["secret_scan"]}
    assert KEY not in masked[0].text and masked[0].text.endswith("the key is [secret] here")
    assert masked[1].text == texts[1] and masked[0].n_chars == len(masked[0].text)
    assert {r.doc_id for r in kept["source_mixture"]} <= set(range(160))
    mixed = sum(1 for _ in kept["source_mixture"])
    ends = [r for r in kept["packed_sequences"] if r.start + r.length == r.doc_tokens]
    assert len(ends) == mixed > 0
