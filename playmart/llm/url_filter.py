"""URL verdicts from rules and from trust that spreads over the host graph.

Rules allow or block a host with its subdomains below a path. Where none
fits, the host decides: trust starts at hosts with allowed pages and follows
their links (personalised PageRank), distrust starts at hosts with blocked
pages and runs against the links, to those who link to them. A host is blocked
if its distrust outweighs its trust and amounts to a good part of its pages.

All of it is DataFrame work on hosts and host edges; pages are read once for
their links and once for their verdicts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.graph import BucketedCopy
from playmart.session import read_table, shared_dir

DAMPING = 0.85
#: Rounds stop once what is left to spread can change no score by more than this share.
TOLERANCE = 0.01
#: A host is blocked from as much distrust on as an unlinked host has with this
#: share of its pages blocked by rules.
BLOCK_SHARE = 0.5


@dataclass(frozen=True)
class Rule:
    verdict: str  # allow or block
    host: str
    path: str = "/"


RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z in lower case) and ``path`` of ``url``; both
    empty if it is null or has no ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def with_rule(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` (host, path) with ``rule`` and its ``rule_verdict``: the longest
    rule that fits, null if none does."""
    fitting = [F.when(((F.col("host") == r.host) | F.endswith("host", F.lit(f".{r.host}")))
                      & F.startswith("path", F.lit(r.path)),
                      F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return (pages.withColumn("_rule", F.coalesce(*fitting, none))
            .withColumns({"rule": F.col("_rule.rule"), "rule_verdict": F.col("_rule.verdict")}).drop("_rule"))


def host_edges(pages: DataFrame) -> DataFrame:
    """(src, dst, weight) between different hosts, from ``pages`` (host, html).

    An edge weighs as many pages as link across it. A host and its parent
    domain (two labels at least) mostly have one owner and also count as linked
    both ways, by as many pages as the host has.
    """
    targets = F.array_distinct(F.transform(
        F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1)),
        lambda t: F.translate(t, _UPPER, _LOWER)))
    links = (pages.where("host <> ''").select(F.col("host").alias("src"), F.explode(targets).alias("dst"))
             .where("src <> dst").groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight")))
    hosts = (pages.where("host <> ''").select("host", F.lit(1.0).alias("pages"))
             .unionByName(links.select(F.col("dst").alias("host"), F.lit(0.0).alias("pages")))
             .groupBy("host").agg(F.greatest(F.sum("pages"), F.lit(1.0)).alias("weight")))
    parents = (hosts.select("host", F.expr("substring(host, instr(host, '.') + 1)").alias("parent"), "weight")
               .where("instr(host, '.') > 0 and instr(parent, '.') > 0"))
    family = (parents.select(F.col("host").alias("src"), F.col("parent").alias("dst"), "weight")
              .unionByName(parents.select(F.col("parent").alias("src"), F.col("host").alias("dst"), "weight")))
    return links.unionByName(family).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def spread(seeds: DataFrame, edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(host, kind, score): personalised PageRank of every kind of seed at once.

    ``seeds`` has host, kind and score; ``edges`` has kind, src, dst and weight.
    Each round passes the share ``damping`` of what arrived last round on along
    the edges, so after k rounds the rest is below damping ** k of the seeds;
    rounds go on until it is below ``tolerance``.
    """
    # One column for both keys: edges are stored bucketed on it and stay in place.
    def node(host: str) -> F.Column:
        return F.concat_ws(" ", "kind", host)

    total = edges.groupBy("kind", "src").agg(F.sum("weight").alias("total"))
    shares = edges.join(total, ["kind", "src"]).select(
        node("src").alias("node"), node("dst").alias("next"), (F.col("weight") / F.col("total")).alias("share"))
    # A link from every host to itself, without a share, carries its score on.
    hosts = (shares.select(F.explode(F.array("node", "next")).alias("node"))
             .unionByName(seeds.select(node("host").alias("node"))).distinct())
    stored = BucketedCopy(shares.unionByName(hosts.select("node", F.col("node").alias("next"),
                                                          F.lit(None).cast("double").alias("share"))),
                          "node", "host-edges")
    # Per host: the score so far, and what arrived last round and moves on now.
    state = seeds.select(node("host").alias("node"), (F.col("score") * (1 - damping)).alias("score"),
                         F.col("score").alias("moving"))
    arrived = F.coalesce(F.col("moving") * F.col("share") * damping, F.lit(0.0))
    try:
        left, rounds = 1.0, 0
        while left > tolerance:
            state = (state.join(stored.df, "node").select(
                F.col("next").alias("node"), arrived.alias("moving"),
                F.when(F.col("share").isNull(), F.col("score")).otherwise(arrived * (1 - damping)).alias("score"))
                .groupBy("node").agg(F.sum("score").alias("score"), F.sum("moving").alias("moving")))
            left, rounds = left * damping, rounds + 1
            if rounds % 5 == 0 or left <= tolerance:  # keep the plan short, and need no edges after the last round
                state = state.checkpoint(eager=True)
    finally:
        stored.drop()
    return state.select(F.expr("substring(node, instr(node, ' ') + 1)").alias("host"),
                        F.substring_index("node", " ", 1).alias("kind"), "score")


def judge_urls(pages: DataFrame, rules: list[Rule] = RULES, block_share: float = BLOCK_SHARE) -> DataFrame:
    """``pages`` (url, html) with host, path, rule and verdict (allow or block);
    existing columns of these names are replaced, all others pass unchanged.

    A null url, or one without ``://``, has an empty host and path, fits no
    rule and is allowed, as are hosts that neither trust nor distrust reaches.
    Null html has no links. Repeated pages count as pages of their host.
    """
    shared_dir(pages.sparkSession)
    judged = with_rule(with_host_and_path(pages), rules)
    hosts = judged.where("host <> ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("rule_verdict") == "allow").alias("trust"),
        F.count_if(F.col("rule_verdict") == "block").alias("distrust"))
    seeds = hosts.select("host", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(kind).cast("double").alias("score"))
        for kind in ("trust", "distrust")]))).where("score > 0")
    edges = host_edges(judged).checkpoint(eager=True)
    both_ways = (edges.withColumn("kind", F.lit("trust"))
                 .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight",
                                           F.lit("distrust").alias("kind"))))
    scores = spread(seeds, both_ways).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("score"))).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("score"))).alias("distrust"))
    # Seeds are pages, of which a host without links keeps the share 1 - DAMPING.
    blocked = (scores.join(hosts.select("host", "pages"), "host")
               .where((F.col("distrust") > F.coalesce("trust", F.lit(0.0)))
                      & (F.col("distrust") >= block_share * (1 - DAMPING) * F.col("pages")))
               .select(F.col("host").alias("_blocked_host")))
    return (judged.join(blocked, F.col("host") == F.col("_blocked_host"), "left")
            .withColumn("verdict", F.coalesce("rule_verdict", F.when(F.col("_blocked_host").isNotNull(), "block"),
                                              F.lit("allow")))
            .drop("rule_verdict", "_blocked_host"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL, with the rule that decided, if any."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
