"""Connected components of a graph given as a table of links, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle.session import stored


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; the root is the component's smallest node.

    Each round links every node's larger neighbours to the smallest node it sees, then the
    smaller ones too (the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). Minima are aggregated before the shuffle
    and the join back to the links can be split, so a node with very many links is no
    bottleneck. Rounds grow with the logarithm of a component's length. Null ends and self
    links are ignored; repeated links change nothing; no links give no rows.
    """
    links = links.select("a", "b").filter("a <> b")
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    for _ in range(max_rounds):
        after = stored(_small_star(_large_star(links)), "links")
        # Both tables are sets of links: same size and no link outside the other means equal.
        if after.count() == links.count() and after.join(links, ["a", "b"], "left_anti").isEmpty():
            stars = after
            break
        links = after
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
