"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage


def _towards_smallest(pairs: DataFrame, keep_self: bool) -> DataFrame:
    """Move the neighbours ``b`` of every ``a`` to the smallest id around ``a``.

    The minimum is combined before the shuffle and joined back, so a node with
    very many neighbours is never gathered in one task: its rows can be split
    by adaptive execution.
    """
    smallest = pairs.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", (F.least("a", "m") if keep_self else F.col("m")).alias("m"))
    return pairs.join(smallest, "a")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest id it can reach.

    ``links`` holds undirected links in columns ``left`` and ``right``; self
    links, repeats and links with a null end are ignored. Returns ``node`` and ``component``, one row per node
    that has a link; an empty link table gives an empty result. Each round is
    written to the shared work folder, so lost executors cost one round at most.
    """
    a, b = F.greatest(left, right), F.least(left, right)
    links = stage(links.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
                  .select(a.alias("a"), b.alias("b")).distinct(), "links")
    seen = _fingerprint(links)
    while seen[0]:
        both = links.union(links.select("b", "a"))
        large = _towards_smallest(both, keep_self=True).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        small = _towards_smallest(large, keep_self=False)
        small = small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        links = stage(small.select("x.a", "x.b").where("a != b").distinct(), "links")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
