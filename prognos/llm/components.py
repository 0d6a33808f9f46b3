"""Connected components of a link table, without collecting links anywhere.

Tasks first join the links they hold themselves (``local_roots``); what is left
is a small forest of edges that ``connected_components`` contracts with the
alternating large-star / small-star steps of Kiveris et al. (2014).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.session import checkpoint_dir


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (each item's smallest known member) after also linking items ``a[i]`` and ``b[i]``."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = root[root]
            if (up == root).all():
                break
            root = up


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 60) -> DataFrame:
    """(id, component): for every linked id the smallest id that its links reach.

    ``edges`` may repeat, point either way, link an id with itself or hold
    NULLs (ignored).  Ids without a link to another id are not returned.  Each
    round is cut with a reliable checkpoint, so a lost executor costs one round.
    """
    checkpoint_dir(edges.sparkSession)
    low, high = F.least(F.col(a), F.col(b)), F.greatest(F.col(a), F.col(b))
    e = (edges.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
         .select(high.alias("u"), low.alias("v")).distinct().checkpoint())
    for _ in range(max_rounds):
        # Every id's larger neighbours move to the smallest id next to it ...
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        near = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")).checkpoint()
        large = (both.join(near, "u").filter((F.col("v") > F.col("u")) & (F.col("v") != F.col("m")))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().checkpoint())
        # ... then each id and its smaller neighbours move to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n")).checkpoint()
        stars = least.select("u", F.col("m").alias("v"))
        moved = (large.join(least.filter("n > 1"), "u").filter(F.col("v") != F.col("m"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        e = stars.unionByName(moved).distinct().checkpoint()
        # Done when no id is both a member of one star and the centre of another.
        roots = e.select(F.col("v").alias("u")).distinct()
        several = e.groupBy("u").count().filter("count > 1")
        if e.join(roots, "u", "left_semi").isEmpty() and several.isEmpty():
            members = e.select(F.col("u").alias("id"), F.col("v").alias("component"))
            return members.unionByName(e.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
