"""Mixing documents to target weights with soft domain membership.

A classifier trained on labelled documents gives each document a probability
of belonging to each domain.  Rates, the expected copies of each document, are
then fitted so that the expected tokens of each domain match their targets.
All steps are DataFrame operations and Spark ML.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.rows import read_table, stored

#: Labelled documents that the classifier is trained on, at most.
TRAINING_LIMIT = 10_000
#: Partitions of these examples.  Every step of the training is a job of its own, and
#: with so few partitions one of a single stage, which leaves little behind in the driver.
TRAINING_PARTITIONS = 4
FEATURES = 1 << 15
#: Weight of the sum of the coefficients' sizes in the classifier's loss.
PENALTY = 0.0008
#: Share of the tokens that each domain shall have after mixing.
TARGETS = {"good": 0.91, "poor": 0.04, "toxic": 0.05}
#: Tokens after mixing, as a multiple of those before.  A little above one,
#: so that no domain short of its target loses documents.
EPOCHS = 1.1
MAX_STEPS = 30
TOLERANCE = 1e-3


def domain_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from quality and toxicity labels."""
    return labels.where("doc_id is not null and quality is not null").select(
        "doc_id", F.when(F.col("quality") == 0, "poor").when(F.col("toxic") == 1, "toxic")
        .otherwise("good").alias("domain"))


def with_features(documents: DataFrame) -> DataFrame:
    """Adds ``tokens``, the number of words, and ``features``, which words occur."""
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\s.,;:]+"),
                     lambda word: word != "")
    counted = documents.withColumn("words", words).withColumn("tokens", F.size("words"))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="words",
                     outputCol="features").transform(counted).drop("words")


def fit_domains(documents: DataFrame, domains: DataFrame, names: list[str],
                limit: int = TRAINING_LIMIT) -> PipelineModel | None:
    """Train on up to ``limit`` labelled documents; None without two domains.

    The penalty keeps only words that tell domains apart, of the many that occur
    once or twice.  A word found in a smaller share of the examples than the penalty,
    or absent from so few, can lower the loss by less than its coefficient costs.  Such
    words are left out beforehand, which keeps the driver's vectors short.
    Labels are drawn by hash and broadcast, so texts stay where they are.
    """
    number = F.array_position(F.array(*map(F.lit, names)), F.col("domain")) - 1
    drawn = (domains.where(F.col("domain").isin(names)).dropDuplicates(["doc_id"])
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
             .select("doc_id", number.cast("double").alias("label")))
    examples = stored(with_features(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
                      .select("label", "features"), "domain-examples").coalesce(TRAINING_PARTITIONS)
    if examples.select("label").distinct().count() < 2:
        return None
    telling = VarianceThresholdSelector(varianceThreshold=PENALTY * (1 - PENALTY),
                                        outputCol="telling").fit(examples)
    column = "telling" if telling.selectedFeatures else "features"
    model = LogisticRegression(maxIter=60, regParam=PENALTY, elasticNetParam=1.0, featuresCol=column,
                               family="multinomial", standardization=False)
    return PipelineModel([telling, model.fit(telling.transform(examples))])


def rate(gradients: list[list[float]]) -> Column:
    """A document's rate after projected steps from 1 along ``gradients``."""
    steps = F.array(*(F.array(*map(F.lit, step)) for step in gradients))

    def along(step: Column) -> Column:
        return F.aggregate(F.zip_with("domains", step, lambda p, g: p * g), F.lit(0.0),
                           lambda total, x: total + x)

    return F.aggregate(steps, F.lit(1.0), lambda r, step: F.greatest(F.lit(0.0), r - along(step)))


def fit_rates(members: DataFrame, targets: list[float], epochs: float) -> list[list[float]]:
    """Projected-gradient least squares on the domains' token totals.

    Misses are weighted by the inverse of the domains' second moments, which
    allows steps of full length: a few suffice, however domains overlap.
    ``members`` has ``tokens`` and ``domains`` (probabilities).  Each step needs
    the domains' expected totals alone, which one aggregate sends to the driver;
    a rate is a function of its document's probabilities and the steps so far.
    Warns if the totals still miss their targets after the last step.
    """
    size = len(targets)
    cross = members.agg(F.sum("tokens"), *(
        F.sum(F.col("tokens") * F.col("domains")[i] * F.col("domains")[j])
        for i in range(size) for j in range(size))).first()
    if not cross[0]:
        return []
    curvature = np.array(cross[1:], float).reshape(size, size) / cross[0]
    weights = np.linalg.pinv(curvature, rcond=1e-6)
    wanted = epochs * np.array(targets) / sum(targets)
    gradients: list[list[float]] = []
    for step in range(MAX_STEPS + 1):
        now = rate(gradients) if gradients else F.lit(1.0)
        totals = members.agg(*(F.sum(F.col("tokens") * now * F.col("domains")[i])
                               for i in range(size))).first()
        off = np.array(totals, float) / cross[0] - wanted
        if np.abs(off).max() < TOLERANCE:
            break
        if step == MAX_STEPS:
            warnings.warn(f"domains miss their shares of the tokens by {off.round(4).tolist()}",
                          RuntimeWarning, stacklevel=2)
            break
        gradients.append((weights @ off).tolist())
    return gradients


def mixed_documents(documents: DataFrame, domains: DataFrame,
                    targets: dict[str, float] | None = None, epochs: float = EPOCHS) -> DataFrame:
    """Each document's tokens, domain probabilities, rate and copies.

    Returns doc_id, text_id, tokens, domains (in the order of ``targets``),
    rate and copies for each row of ``documents``.  ``domains`` has labelled
    doc_ids with the names that ``targets`` weighs.  Copies are the rate
    rounded up or down by a hash of doc_id, so that totals hold on average.
    Null and empty texts have no tokens and do not affect the fit.  Without
    labels of two domains every document counts as the first and is kept at
    that rate.  Domains without a labelled document in ``documents`` are left
    out, and the others share their targets.
    """
    targets = targets or TARGETS
    names = list(targets)
    domains = stored(domains.join(documents.select("doc_id").distinct(), "doc_id", "left_semi"),
                     "labelled")
    held = {row["domain"] for row in domains.where(F.col("domain").isin(names))
            .select("domain").distinct().collect()}
    fitted = [name for name in names if name in held]
    model = fit_domains(documents, domains, fitted) if len(fitted) > 1 else None
    rows = with_features(documents.select("doc_id", "text", F.xxhash64("text").alias("text_id")))
    if model is None:
        fitted = names[:1]
        chances = F.array(*(F.lit(float(at == 0)) for at in range(len(names))))
    else:
        rows = model.transform(rows)
        # Domains that no example names get no column of their own from the model.
        chances = F.array(*(
            F.get(vector_to_array("probability"), F.lit(fitted.index(name)))
            if name in fitted[:model.stages[-1].numClasses] else F.lit(0.0) for name in names))
    members = stored(rows.select("doc_id", "text_id", "tokens", chances.alias("domains")), "domains")
    wanted = [targets[name] * (name in fitted) for name in names]
    steps = fit_rates(members, wanted, epochs)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    return (members.withColumn("rate", rate(steps) if steps else F.lit(1.0))
            .withColumn("copies", F.floor(F.col("rate") + drawn)))


def mix_documents(documents: DataFrame, domains: DataFrame,
                  targets: dict[str, float] | None = None, epochs: float = EPOCHS) -> DataFrame:
    """``documents`` with each row repeated by its copies; 0 copies drop it."""
    copies = (mixed_documents(documents, domains, targets, epochs)
              .groupBy("doc_id", "text_id").agg(F.max("copies").alias("copies")))
    rows = documents.select(F.struct(*documents.columns).alias("row"),
                            F.xxhash64("text").alias("text_id"))
    return (rows.join(copies, F.col("row.doc_id").eqNullSafe(copies["doc_id"])
                      & (rows["text_id"] == copies["text_id"]))
            .where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*"))


def source_mixture_from(spark: SparkSession, folder: str) -> DataFrame:
    """Rates for all documents that bring the labelled domains to their targets."""
    found = mixed_documents(read_table(spark, folder, "documents"),
                            domain_labels(read_table(spark, folder, "labels")))
    return found.select("doc_id", "tokens",
                        *(F.col("domains")[at].alias(f"p_{name}") for at, name in enumerate(TARGETS)),
                        "rate", "copies")
