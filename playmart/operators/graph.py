"""Graph algorithms as iterated DataFrame jobs: connected components by
rewiring edges into stars, and weighted PageRank by power iteration.

Vertices and edges are DataFrames, each round is a few joins and hash
aggregations, and the current edges or ranks are checkpointed to the shared
folder so the plan and lineage stay short. The driver only sees a number or
two per round (what changed), never the graph.

For PageRank the edges, usually far larger than the vertices, are written
once as a table bucketed on their source below the shared folder. A bucketed read
keeps its hash partitioning (a checkpoint does not, under adaptive
execution), so each round's join on the source moves only vertex values,
never the edges.
"""

from __future__ import annotations

import itertools
import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.identity import assign_unique_ids
from playmart.session import fresh_dir, shared_dir

CHECKPOINT_EVERY = 5


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df.cache()


class BucketedCopy:
    """A table of ``df`` bucketed on ``key``, managed by a scratch database
    whose folder is new and below the shared folder; ``drop`` drops both,
    which removes their files."""

    def __init__(self, df: DataFrame, key: str, label: str):
        spark = df.sparkSession
        self.spark = spark
        tag = f"{label.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
        self.database = f"playmart_scratch_{tag}"
        self.name = f"`{self.database}`.`{tag}`"
        self.path = fresh_dir(spark, label)
        spark.sql(f"CREATE DATABASE `{self.database}` LOCATION '{self.path}'")
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.bucketBy(buckets, key).sortBy(key).format("parquet").saveAsTable(self.name)
        self.df = spark.table(self.name)

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.min("dst").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every vertex's larger neighbours to its smallest one (or itself)."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (both.join(_smallest_neighbour(both), "src").where("dst > src")
            .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them.
    Every edge points from the larger to the smaller id."""
    found = edges.join(_smallest_neighbour(edges), "src")
    return (found.select("src", "least").unionByName(found.select(F.col("dst").alias("src"), "least"))
            .where("src > least").select("src", F.col("least").alias("dst")).distinct())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each vertex.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` and is
    treated as undirected; edges with a null end are ignored. Alternating
    large-star and small-star steps rewire the edges until every component is
    a star around its smallest id. The rounds grow with the logarithm of the
    longest path, and they run until nothing changes.
    """
    shared_dir(edges.sparkSession)
    stars = (edges.where("src <> dst")
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint(eager=True))
    seen = None
    while True:
        # The number of edges and a checksum over them tell whether a round changed any.
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        stars = _small_star(_large_star(stars)).checkpoint(eager=True)
    return (vertices.select("id").distinct()
            .join(stars.select(F.col("src").alias("id"), F.col("dst").alias("component")), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             relative_accuracy: float = 1e-6) -> DataFrame:
    """(id, rank) by weighted PageRank; ranks sum to 1.

    ``edges`` has ``src``, ``dst`` and ``weight``; a vertex passes its rank
    to its successors in proportion to edge weight, and vertices without
    out-edges spread theirs evenly over all vertices. The rounds move
    numbers in place of the ids.

    If a round changes no rank by more than a share c of it, then no rank is
    off by more than about c * (j + 1), where j is the number of steps after
    which all rank still under way, damping^j / (1 - damping), is less than the
    smallest rank, (1 - damping) / n. The rounds end when that is within
    ``relative_accuracy``, which needs few more of them in a larger graph.

    Groups of vertices that no edge leaves get their share of the rank slowest:
    their error shrinks by ``damping`` each round. Some rounds (10, 20, 40, ...)
    therefore add what such errors will sum up to, until that once fails to help.
    """
    shared_dir(vertices.sparkSession)
    nodes = assign_unique_ids(vertices.select("id").distinct(), "node").checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    steps = math.ceil(math.log(base * (1.0 - damping)) / math.log(damping))
    tolerance = relative_accuracy / (steps + 2)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    ends = [nodes.select(F.col("id").alias(end), F.col("node").alias(f"{end}_node")) for end in ("src", "dst")]
    stored = BucketedCopy(edges.join(out_weight, "src").join(ends[0], "src").join(ends[1], "dst")
                           .select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst"),
                                   (F.col("weight") / F.col("total")).alias("p")),
                           "src", "pagerank-edges")
    try:
        share = stored.df
        sources = share.select(F.col("src").alias("node"), F.lit(True).alias("has_out")).distinct()
        ranks = (nodes.select("node").join(sources, "node", "left")
                 .select("node", F.col("has_out").isNull().alias("dangling"), F.lit(1.0 / n).alias("rank"))
                 .checkpoint(eager=True))
        dangling_rank = F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling_mass")
        dangling_mass = ranks.agg(dangling_rank).first()[0] or 0.0
        leap, change_at_leap = 10, math.inf
        for round_no in itertools.count(1):
            passed = (share.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                      .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("rank")).alias("inflow")))
            new = (ranks.join(passed, "node", "left")
                   .select("node", "dangling", F.col("rank").alias("old"),
                           (F.lit(base + damping * dangling_mass / n)
                            + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")))
            new = _cut(new, round_no)
            # One pass over the new ranks (each row carries its old rank) gives
            # both the change and the next round's dangling mass.
            stats = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("change"),
                            dangling_rank).first()
            ranks.unpersist()
            ranks = new
            dangling_mass = stats["dangling_mass"] or 0.0
            if stats["change"] < tolerance:
                break
            if stats["change"] >= change_at_leap:
                leap = 0
            change_at_leap = math.inf
            if round_no == leap:
                settled = (F.col("rank") - F.lit(damping) * F.col("old")) / F.lit(1.0 - damping)
                ranks = new.withColumn("rank", F.greatest(settled, F.lit(base))).checkpoint(eager=True)
                new.unpersist()
                dangling_mass = ranks.agg(dangling_rank).first()[0] or 0.0
                leap, change_at_leap = 2 * leap, stats["change"]
        # The result must not depend on the edge table once it is removed.
        return nodes.join(ranks, "node").select("id", "rank").checkpoint(eager=True)
    finally:
        stored.drop()
