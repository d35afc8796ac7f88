"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.tables import kept


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the
    smallest node that links reach.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour first to its larger neighbours, then to its smaller ones. Each
    round needs only aggregates that combine before the shuffle and equi-joins
    on the node, and the number of rounds grows with the logarithm of the
    longest chain. Rounds are written to the shared folder. Links with a null
    end or from a node to itself are ignored.
    """
    edges = kept(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                 "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(edges.select("v", "v")).distinct())
        seen = state
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("low"))
        up = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = up.groupBy("u").agg(F.min("v").alias("low"))
        down = up.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = kept(down.union(low).distinct(), "links")
