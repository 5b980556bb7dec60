"""Connected components of a link table of any size.

Alternating star contraction: every round points each vertex at the smallest
vertex it has heard of, so the links turn into one star per component.  Rounds
grow with the logarithm of the longest chain.  Nothing is collected but one row
of counts per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.sources.staging import staged


def _smallest(links: DataFrame) -> DataFrame:
    """Smallest neighbour of every vertex.

    Written apart from the links that it is joined with, so that Spark can split
    those of a vertex with very many over several tasks.
    """
    return staged(links.groupBy("src").agg(F.min("dst").alias("low")), "smallest")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, root`` for every vertex that is not the smallest of its component.

    ``links`` holds ``src, dst`` of one type in any direction; repeats,
    self-links and nulls are harmless.  Vertices missing from the result are
    their own root.
    """
    links = (links.where(F.col("src") != F.col("dst"))
                  .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    links = staged(links, "links")
    previous = None
    while True:
        state = links.agg(F.count(F.lit(1)).alias("links"),
                          F.bit_xor(F.xxhash64("src", "dst")).alias("mark")).first()
        if state.links == 0 or state == previous:
            return links.select(F.col("src").alias("id"), F.col("dst").alias("root"))
        previous = state
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        # Larger neighbours move to the smallest vertex around src ...
        large = (both.join(_smallest(both), "src").where(F.col("dst") > F.col("src"))
                     .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct())
        large = staged(large, "links")
        # ... then smaller neighbours do, and src follows them.
        small = large.join(_smallest(large), "src")
        links = staged(small.select(F.explode(F.array(F.struct("dst", "low"), F.struct(F.col("src").alias("dst"), "low")))
                                     .alias("link"))
                            .select(F.col("link.dst").alias("src"), F.col("link.low").alias("dst"))
                            .where(F.col("src") != F.col("dst")).distinct(), "links")
