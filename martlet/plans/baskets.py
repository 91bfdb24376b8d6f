"""Market-basket reports: products bought together and co-purchase clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.session import checkpoint_root
from martlet.sources.exports import read_export


def baskets(items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs: each order's basket."""
    return items.select("order_id", "product_id").distinct()


def basket_product_pairs(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` baskets.

    A pair can reach the threshold only if both products are in that many
    baskets, and only baskets holding two such products can contribute, so
    both are pruned before the self-join on order_id.  Pair counts are
    combined map-side; the per-product basket counts are joined back on the
    surviving pairs only.

    Counts and pruned baskets are checkpointed before they are joined: Spark
    splits a hot product or a giant order only where both sides of a join are
    shuffled for it, which a side just grouped by the join key is not.
    """
    checkpoint_root(items.sparkSession)
    b = baskets(items)
    per_product = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    frequent = per_product.where(F.col("n") >= min_orders).select("product_id")
    kept = b.join(frequent, "product_id", "left_semi")
    useful = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("k")) \
        .where(F.col("k") >= 2).select("order_id").checkpoint()
    kept = kept.join(useful, "order_id", "left_semi").checkpoint()
    left = kept.select("order_id", F.col("product_id").alias("product_a"))
    right = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (left.join(right, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= min_orders))
    counts = per_product.select("product_id", "n")
    return (pairs.join(counts.select(F.col("product_id").alias("product_a"),
                                     F.col("n").alias("orders_a")), "product_a")
            .join(counts.select(F.col("product_id").alias("product_b"),
                                F.col("n").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders", "orders_a", "orders_b"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    d = _both_ways(edges)
    low = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    return (d.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = d.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    star = d.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return star.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def copurchase_components(spark: SparkSession, items: DataFrame) -> DataFrame:
    """Connected components of products linked by a shared order.

    Each basket is first turned into a star around its smallest product (one
    edge per basket line, never all pairs of a basket), which keeps the
    connectivity.  Alternating large-star and small-star rounds then shrink
    every component to a star around its smallest product_id; they need
    O(log n) rounds rather than one per hop of the graph's diameter.  Every
    step is a grouped minimum and a join.  The minimums are checkpointed, so
    that Spark can split the join on a hot product, and so are each round's
    edges, to cut the lineage.
    """
    checkpoint_root(spark)
    b = baskets(items)
    hub = b.groupBy("order_id").agg(F.min("product_id").alias("hub")).checkpoint()
    edges = (b.join(hub, "order_id").where(F.col("product_id") != F.col("hub"))
             .select(F.col("product_id").alias("a"), F.col("hub").alias("b"))
             .distinct().checkpoint())
    changed = 1
    while changed:
        fresh = _small_star(_large_star(edges)).checkpoint()
        changed = (fresh.join(edges, ["a", "b"], "left_anti").limit(1).count()
                   + edges.join(fresh, ["a", "b"], "left_anti").limit(1).count())
        edges = fresh
    # Converged: every non-root product points at its component's root.
    parent = edges.groupBy("a").agg(F.min("b").alias("component"))
    products = b.select("product_id").distinct()
    labelled = products.join(parent.withColumnRenamed("a", "product_id"), "product_id", "left") \
        .select("product_id", F.coalesce("component", "product_id").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("product_id", "component", "size")


def basket_product_pairs_from(spark: SparkSession, folder: str) -> DataFrame:
    return basket_product_pairs(read_export(spark, folder, "order_items"))


def product_copurchase_components_from(spark: SparkSession, folder: str) -> DataFrame:
    return copurchase_components(spark, read_export(spark, folder, "order_items"))


# Reference SQL (DuckDB).
BASKET_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p.product_a, p.product_b, p.orders, na.n AS orders_a, nb.n AS orders_b
FROM p JOIN n na ON na.product_id = p.product_a JOIN n nb ON nb.product_id = p.product_b"""

PRODUCT_COPURCHASE_COMPONENTS_SQL = """
WITH RECURSIVE b AS (SELECT DISTINCT order_id, product_id FROM order_items),
e AS (SELECT DISTINCT x.product_id AS a, y.product_id AS c FROM b x JOIN b y USING (order_id)),
reach(a, c) AS (SELECT a, c FROM e UNION SELECT r.a, e.c FROM reach r JOIN e ON r.c = e.a),
comp AS (SELECT a AS product_id, min(c) AS component FROM reach GROUP BY 1)
SELECT product_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""
