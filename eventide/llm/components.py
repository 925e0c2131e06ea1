"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import stored


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Reconnect each node's neighbours to the smallest node among them and itself.

    ``larger_only`` moves the neighbours above a node; otherwise the node and
    its neighbours below it move.  Both keep every component connected.
    """
    if larger_only:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hub = around.groupBy("a").agg(F.least("a", F.min("b")).alias("hub"))
        moved = around.join(hub, "a").where("b > a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
    else:
        hub = links.groupBy("a").agg(F.min("b").alias("hub"))
        moved = (links.join(hub, "a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
                 .unionByName(hub.select("a", F.col("hub").alias("b"))))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of a link table (a, b) of longs.

    The root is the smallest node of the component and is itself not listed.
    Links may repeat and come in either direction.  Each pass is written to
    the shared checkpoint folder, so that plans stay short and lost executors
    cost one pass; the passes grow with the logarithm of the longest chain.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    before = links.agg(mark, F.count("*")).first()
    while before[1]:
        links = stored(_toward_smallest(_toward_smallest(links, True), False), "links")
        after = links.agg(mark, F.count("*")).first()
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
