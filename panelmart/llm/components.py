"""Connected components of a graph given as edges, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.common import cut


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of ``edges``; root is the component's smallest node.

    Alternates two star steps. The large star links each node's larger neighbours to its
    smallest neighbour; the small star links a node and its smaller neighbours to the
    smallest of them. Components end as stars after about log(n) rounds, however long
    their chains are. A row only ever holds one edge and the minimum of a neighbourhood is
    aggregated before the shuffle, so no neighbourhood is gathered in one place.
    """
    links = cut(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                .where("u > v").distinct())
    nodes = links.select(F.col("u").alias("node")).union(links.select("v")).distinct()
    state = None
    while True:
        links = _star(links, large=True)
        links = cut(_star(links, large=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
    return (nodes.join(links, nodes["node"] == links["u"], "left")
            .select("node", F.coalesce("v", "node").alias("root")))


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step over links u > v; the result again holds links u > v, each once."""
    if large:
        around = links.select("u", "v").union(links.select(F.col("v"), F.col("u")))
    else:
        around = links
    lowest = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    joined = around.join(lowest, "u")
    if large:
        out = joined.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        out = (joined.select(F.col("v").alias("u"), F.col("low").alias("v"))
               .union(lowest.select("u", F.col("low").alias("v"))))
    return out.where("u > v").distinct()
