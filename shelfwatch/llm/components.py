"""Groups of linked rows, found over a distributed list of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.sources.storage import work_root

#: Links in a partition. Each partition costs a few files in every round, however few rows it has.
LINKS = 1 << 18


def stored(df: DataFrame) -> DataFrame:
    """The rows, kept in the session's checkpoint folder, so that lost executors can't take them along."""
    work_root(df.sparkSession)  # sets a folder on a local master that has none
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """The smallest id (``component``) that can be reached from each ``id`` by ``links`` (a, b).

    Every round ties all neighbours of an id to the smallest of them, first the larger ones and
    then the smaller ones, until each group is a star around its smallest id. The number of
    rounds grows with the logarithm of the longest chain. Ids without links aren't returned.
    """
    stars, seen = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
        parts = max(stars.sparkSession.sparkContext.defaultParallelism, state[0] // LINKS)
        stars = stars.coalesce(parts)
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).coalesce(parts).distinct().coalesce(parts)
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(small.coalesce(parts).union(lowest.coalesce(parts)).distinct().coalesce(parts))
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())


def tied(one: np.ndarray, other: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each of ``ids`` can reach by the links between their places."""
    one, other = np.concatenate([one, other]), np.concatenate([other, one])
    order = np.argsort(one, kind="stable")
    one, other = one[order], other[order]
    starts = np.flatnonzero(np.append(True, one[1:] != one[:-1])) if len(one) else np.zeros(0, int)
    lowest = ids.copy()
    while len(starts):
        new = np.minimum(lowest[one[starts]], np.minimum.reduceat(lowest[other], starts))
        if (new == lowest[one[starts]]).all():
            break
        lowest[one[starts]] = new
    return lowest
