"""Operators that relate documents to each other, against brute force."""

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from martlet.llm import mixing, neighbours, ngram_join, surrogates
from martlet.llm.components import connected_components


def plain_components(sets, percent):
    root = {doc_id: doc_id for doc_id in sets}

    def find(doc_id):
        while root[doc_id] != doc_id:
            doc_id = root[doc_id]
        return doc_id

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {doc_id: find(doc_id) for doc_id in sets}


def shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[at:at + n]) for at in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(spark, n, percent):
    """Families of edited copies, whose members differ by all amounts around the limit."""
    rng = random.Random(percent)
    texts = {1: None, 2: "", 3: "short", 4: "SHORT", 5: "two words"}
    for family in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice((6, 20, 60, 200)))]
        for _ in range(8):
            words = [w if rng.random() > 0.01 else f"x{rng.randrange(99)}" for w in base]
            texts[len(texts) + 1] = " ".join(words)
    rows = [(doc_id, text, 0) for doc_id, text in texts.items()] + [(None, "short", 0), (3, "short", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = ngram_join.link_documents(documents, n, percent).collect()
    want = plain_components({d: shingles(text, n) for d, text in texts.items()}, percent)
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"]} == want
    assert len(found) == len(rows)
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None]
    kept = ngram_join.keep_one_of_each(documents, n, percent)
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, *sorted(set(want.values()))]
    assert kept.columns == documents.columns


def test_unrelated_short_texts_seldom_meet():
    """Few of many random texts share a key, though most leave a segment empty."""
    rng = random.Random(8)
    hashes, seen = ngram_join.WordHashes(), {}
    allocation = ngram_join.Allocation(80, {}, np.zeros(0, np.uint64))
    for number in range(6000):
        text = " ".join(f"w{rng.randrange(10_000)}" for _ in range(12))
        for key in allocation.keys(ngram_join.shingle_set(text, 5, hashes)).tolist():
            seen.setdefault(key, set()).add(number)
    met = set().union(*(some for some in seen.values() if len(some) > 1))
    assert len(met) < 10


def test_near_duplicates_with_copies_in_several_partitions(spark):
    """Two linked sets, each there twice, and a third that is just too unlike both."""
    texts = {}
    for family in range(60):
        common = " ".join(f"f{family}w{n}" for n in range(8))
        for own in ("a", "b", "c d"):
            texts[len(texts)] = common + "".join(f" f{family}{word}" for word in own.split())
    texts |= {1000 + doc_id: text for doc_id, text in texts.items()}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert documents.rdd.getNumPartitions() > 1
    found = ngram_join.link_documents(documents, n=1, percent=80).collect()
    want = plain_components({d: shingles(text, 1) for d, text in texts.items()}, 80)
    assert {r["doc_id"]: r["component_id"] for r in found} == want


def test_near_duplicates_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.link_documents(empty).count() == 0


def test_every_allocation_keeps_similar_sets_together():
    """Sets at the limit share a key, with and without deletion segments."""
    rng = np.random.default_rng(5)
    for population in (1, 10 ** 12):
        made = ngram_join.Allocation(90, dict.fromkeys(range(99), population), np.zeros(0, np.uint64))
        for size in (9, 10, 11, 19, 20, 57, 200, 900):
            for _ in range(20):
                whole = rng.integers(0, 2 ** 63, size + size // 9, dtype=np.int64).view(np.uint64)
                one = np.unique(whole[:size])
                changed = size * 10 // 190  # as many on each side as the limit allows
                for other in (whole, np.concatenate([whole[changed:size], whole[size:size + changed]])):
                    other = np.unique(other)
                    both = len(np.intersect1d(one, other))
                    if 100 * both >= 90 * (len(one) + len(other) - both):
                        assert len(np.intersect1d(made.keys(one), made.keys(other))), size


def test_keys_of_a_set_do_not_multiply_with_the_table():
    """A text of 400 words sends as many keys among a million sets of its size as among a thousand."""
    text = " ".join(f"w{n}" for n in range(400))
    found = ngram_join.shingle_set(text, 5, ngram_join.WordHashes())
    few, many = (len(ngram_join.Allocation(80, dict.fromkeys(range(99), population),
                                           np.zeros(0, np.uint64)).keys(found))
                 for population in (1_000, 1_000_000))
    assert many <= few < len(found)


def test_components_of_chains_and_stars(spark):
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 120)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(n, 0) for n in range(1, 41)} | {(n, 100)
                                                                          for n in range(101, 120)}


def test_components_of_random_graphs(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    root = list(range(400))
    for a, b in edges:
        low, high = sorted((root[a], root[b]))
        root = [low if at == high else at for at in root]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(n, at) for n, at in enumerate(root) if at != n]


def test_components_take_few_tasks(spark):
    """Spark's driver keeps a record of every task: a round has five shuffles, a test for the end one."""
    edges = spark.createDataFrame([(n, n + 1) for n in range(10)], "a long, b long")
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions",
                                                      "spark.sql.adaptive.coalescePartitions.enabled",
                                                      "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for name, value in zip(before, ("50", "false", "-1"), strict=True):
            spark.conf.set(name, value)
        context.setJobGroup("components", "components of a chain")
        assert connected_components(edges).count() == 10
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    stages = {stage for job in tracker.getJobIdsForGroup("components")
              for stage in tracker.getJobInfo(job).stageIds}
    tasks = sum(found.numCompletedTasks for found in map(tracker.getStageInfo, stages) if found)
    assert tasks < 1500


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 16)).round(3)
    vectors[100:140] = vectors[100]  # equal vectors tie, and go by id
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, F.col("vec_id") % 50 == 0).collect()
    exact = vectors.astype(np.float32).astype(float)
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 2000, 50):
        scores = (unit @ unit[query]).round(12)
        want = sorted((n for n in range(2000) if n != query), key=lambda n: (-scores[n], n))[:5]
        got = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
        assert all(r["score"] == pytest.approx(scores[r["vec_id"]]) for r in got)
        hits += len(set(want) & {r["vec_id"] for r in got})
        if query == 100:
            assert [r["vec_id"] for r in got] == [101, 102, 103, 104, 105]
    assert hits >= 0.9 * 5 * 40 and {r["query_id"] for r in found} == set(range(0, 2000, 50))
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_blocks_bound_queries_and_vectors(spark):
    """Every query meets every vector of its part once, in groups of bounded size."""
    index = spark.range(600).select(F.xxhash64("id").alias("vector_id"), (F.col("id") % 2).alias("part"))
    visits = index.unionByName(index.withColumn("part", 1 - F.col("part")))
    pair = ["part", "block", "query_block"]
    queries, vectors = neighbours.in_blocks(visits, index, size=100)
    for side in (queries, vectors):
        assert side.groupBy(*pair).count().agg(F.max("count")).first()[0] < 150
    met = queries.withColumnRenamed("vector_id", "query").join(vectors, pair)
    assert met.count() == met.select("query", "vector_id").distinct().count() == 600 * 600


def test_many_queries_need_little_memory():
    rng = np.random.default_rng(2)
    queries, vectors = rng.normal(size=(3000, 4)), rng.normal(size=(10_000, 4))
    tracemalloc.start()
    found = list(neighbours.best_in_block(queries, vectors, [[n] for n in range(10_000)], 1))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [row for row, _, _ in found] == list(range(3000))
    assert peak < 3000 * 10_000 * 8 / 2


def test_mixture_meets_its_targets(spark):
    kinds = {"good": "calm clear prose", "toxic": "rude nasty words", "poor": "buy click now"}
    rows = [(n, f"{kinds[k]} number{n} " * 5) for n in range(600)
            for k in [("good", "good", "toxic", "poor")[n % 4]]]
    documents = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string") \
        .withColumn("copies", F.lit("x"))
    domains = spark.createDataFrame([(n, ("good", "good", "toxic", "poor")[n % 4])
                                     for n in range(300)], "doc_id long, domain string")
    found = mixing.mixed_documents(documents, domains, {"good": 0.8, "poor": 0.1, "toxic": 0.1}, 1.2)
    tokens = found.agg(F.sum("tokens"), *(F.sum(F.col("tokens") * F.col("rate") * F.col("domains")[n])
                                          for n in range(3))).first()
    assert [x / tokens[0] for x in tokens[1:]] == pytest.approx([0.96, 0.12, 0.12], abs=0.01)
    assert found.where("rate < 0").count() == 0
    mixed = mixing.mix_documents(documents, domains, {"good": 0.8, "poor": 0.1, "toxic": 0.1}, 1.2)
    assert mixed.columns == documents.columns
    assert mixed.where("doc_id < 600 and doc_id % 4 < 2").select("doc_id").distinct().count() == 300
    assert mixing.mixed_documents(documents.limit(0), domains.limit(0)).count() == 0


def test_rare_words_are_left_out_without_changing_the_classifier(spark):
    # Made-up texts for the test: two telling words, and one of its own in each text.
    rows = [(n, f"{'calm' if n % 5 else 'angry'} {'day' if n % 3 else 'night'} own{n}",
             "toxic" if n % 5 == 0 or n % 7 == 0 else "good") for n in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.fit_domains(documents.drop("domain"), documents.drop("text"), ["good", "toxic"])
    assert model.stages[-1].numFeatures < 20
    examples = mixing.with_features(documents).withColumn("label", F.expr("double(domain = 'toxic')"))
    plain = LogisticRegression(maxIter=60, regParam=mixing.PENALTY, elasticNetParam=1.0,
                               family="multinomial", standardization=False).fit(examples)
    found, wanted = ([row["probability"][0] for row in fitted.transform(examples).orderBy("doc_id")
                      .select("probability").collect()] for fitted in (model, plain))
    assert np.allclose(found, wanted, atol=1e-4)


def test_surrogates_follow_an_entity_through_its_spellings(spark):
    # Made-up personal data.
    texts = ["Herr Jonas Weber", "Herr Weber", "Herr Paul Weber", "Jo.Web@mail.example.com",
             "jo.web@MAIL.example.com", "4041 8949 7460 8795", "4041894974608795",
             "+1 (988) 555-2485", "+19885552485"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [row["text"] for row in surrogates.replace_personal_data(documents, "key").orderBy("doc_id").collect()]
    assert not set(new) & set(texts)
    title, first, family = new[0].split(" ")
    assert new[1] == f"{title} {family}" and new[2].split(" ")[::2] == [title, family]
    assert new[2].split(" ")[1] != first
    assert new[3] != new[4] and new[3].lower() == new[4]
    assert new[5].replace(" ", "") == new[6] and [len(w) for w in new[5].split(" ")] == [4] * 4
    assert new[7].startswith("+1 (") and "+" + "".join(filter(str.isdigit, new[7])) == new[8]


def test_numbers_of_a_crowded_form_get_stand_ins(spark):
    """All numbers of a form are taken, so that stand-ins must be longer."""
    # Made-up numbers.
    phones = [(f"+49{n:02}",) for n in range(100)]
    found = surrogates.draw_surrogates(spark.createDataFrame(phones, "original string"), "key").collect()
    new = {row["surrogate"] for row in found}
    assert len(new) == len(found) == 100 and not new & {phone for phone, in phones}
    signed = spark.createDataFrame([(n, f"score +{10000 + n}, +0012345678") for n in range(100)],
                                   "doc_id long, text string")
    assert surrogates.replace_personal_data(signed, "key").exceptAll(signed).count() == 0


def test_mixture_without_documents_of_a_domain(spark):
    rows = [(n, f"{('calm clear prose', 'rude nasty words')[n % 2]} number{n} " * 5) for n in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = [(n, ("good", "toxic")[n % 2]) for n in range(100)] + [(n, "poor") for n in range(900, 950)]
    found = mixing.mixed_documents(documents, spark.createDataFrame(labels, "doc_id long, domain string"),
                                   {"good": 0.6, "poor": 0.2, "toxic": 0.2}, 1.0)
    shares = found.agg(*(F.sum(F.col("tokens") * F.col("rate") * F.col("domains")[n]) / F.sum("tokens")
                         for n in range(3))).first()
    assert list(shares) == pytest.approx([0.75, 0, 0.25], abs=0.01)


def test_missed_targets_are_reported(spark):
    members = spark.createDataFrame([(10, [0.5, 0.5])], "tokens int, domains array<double>")
    with pytest.warns(RuntimeWarning, match="miss their shares"):
        mixing.fit_rates(members, [0.9, 0.1], 1.0)


def test_national_phone_numbers(spark):
    # Made-up numbers.
    phones = ["(415) 555-0132", "415-555-0132", "415.555.0133", "1-415-555-0134", "0171 2345678",
              "(030) 1234567", "030/12345679", "020 7946 0958", "01 23 45 67 89", "01712345670"]
    others = ["2024-01-02", "01.02.2024 12:30", "01-02-2024", "4155550132", "1,234,567.89", "0.1712345678",
              "100 200 300", "007", "12345", "08:15", "01/02/2024", "2024-01-02 03:04:05"]
    documents = spark.createDataFrame([(n, f"see {x}, or") for n, x in enumerate(phones + others)],
                                      "doc_id long, text string")
    new = [r["text"] for r in surrogates.replace_personal_data(documents, "key").orderBy("doc_id").collect()]
    assert new[len(phones):] == [f"see {x}, or" for x in others]
    for phone, text in zip(phones, new):
        assert phone not in text
        assert ["9" if c.isdigit() else c for c in text] == ["9" if c.isdigit() else c
                                                             for c in f"see {phone}, or"]
    assert "".join(filter(str.isdigit, new[0])) == "".join(filter(str.isdigit, new[1]))


def test_names_accounts_and_addresses_in_many_forms(spark):
    # Made-up personal data.
    found = {"John Smith": "", "Dr. Anna Berg": "Dr. ", "MR. JOHN SMITH": "MR. ", "Herr von Braun": "Herr von ",
             "Mr O'Brien": "Mr ", "Prof. Dr. Jonas Weber": "Prof. Dr. ", "Sarah van der Meer": "",
             "DE89 3704 0044 0532 0130 00": "DE", "GB29NWBK60161331926819": "GB",
             "2001:db8:85a3::8a2e:370:7334": "2001:db8:", "fe80:0:0:0:200:f8ff:fe21:67cf": "2001:db8:"}
    left = ["The New York Times", "at 12:30:45", "std::vector", "a::b", "New Year", "ISO 9001 2015 AB",
            "John said so", "00:1a:2b:3c:4d:5e", "AB12 is a code", "Chapter IV", "my dear Watson"]
    documents = spark.createDataFrame([(n, f"saw {x}'s dog") for n, x in enumerate([*found, *left])],
                                      "doc_id long, text string")
    new = [r["text"] for r in surrogates.replace_personal_data(documents, "key").orderBy("doc_id").collect()]
    assert new[len(found):] == [f"saw {x}'s dog" for x in left]
    for (original, start), text in zip(found.items(), new):
        assert text.startswith(f"saw {start}") and text.endswith("'s dog")
        assert not (set(original.removeprefix(start).split()) - {"van", "der"}) & set(
            text.removesuffix("'s dog").split())
    name, shouted = (new[at].removeprefix("saw ").removesuffix("'s dog") for at in (0, 2))
    assert shouted == f"MR. {name.upper()}"
    for text in new[7:9]:
        account = text.removeprefix("saw ").removesuffix("'s dog").replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_surrogates(spark):
    # Made-up personal data.
    text = ("Mr. John Smith wrote to Frau Muster, Г-н Иван Петров and Mr. John Smith at "
            "a.b-42@mail.example.com, +1 (988) 555-2485, 4041894974608795, 42.144.35.254.")
    rows = [(1, text), (2, text), (3, None), (4, ""), (5, "see a.b-42@mail.example.com"), (None, "x")]
    rows += [(100 + n, f"10.0.{n // 250}.{n % 250}") for n in range(500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("found", F.lit(1))
    made = surrogates.replace_personal_data(documents, "key")
    found = {row["doc_id"]: row["text"] for row in made.collect()}
    assert made.columns == documents.columns and len(found) == len(rows)
    assert found[1] == found[2] and found[3] is None and found[4] == "" and found[None] == "x"
    for secret in ("Smith", "Muster", "Петров", "a.b-42", "988", "4041894974608795", "42.144.35"):
        assert secret not in found[1]
    assert found[5].removeprefix("see ") in found[1]
    assert len({found[100 + n] for n in range(500)}) == 500
    card = next(w for w in found[1].replace(",", "").split() if len(w) == 16 and w.isdigit())
    total = sum(int(d) if at % 2 == 0 else sum(map(int, str(2 * int(d))))
                for at, d in enumerate(reversed(card)))
    assert total % 10 == 0
    assert surrogates.replace_personal_data(documents.limit(0), "key").count() == 0
