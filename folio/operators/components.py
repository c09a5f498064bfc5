"""Connected components of a graph too large for one machine.

Each round links every node to the smallest node it knows of, first for
larger neighbours, then for smaller ones, until all nodes of a component
point at its smallest node. Neighbour lists are never built: a round only
takes minima, which are reduced before they are shuffled, so a node with a
third of all links costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import materialize


def _least(links: DataFrame, node: str, other: str) -> DataFrame:
    return links.groupBy(node).agg(F.min(other).alias("least"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component``, its smallest node, for every node with a link.

    ``left`` and ``right`` name the linked columns, of one orderable type.
    Links with a null end and links of a node to itself connect nothing.
    Repeated links and links in both directions are fine; no link gives no row.
    """
    a, b = F.col(left), F.col(right)
    links = materialize(links.where(a != b)
                        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
                        .distinct(), "links")
    while not _is_settled(links):
        both = links.union(links.select("parent", "node"))
        least = _least(both, "node", "parent").select(
            "node", F.least("node", "least").alias("least"))
        larger = (both.join(least, "node").where("parent > node")
                  .select(F.col("parent").alias("node"), F.col("least").alias("parent"))
                  .distinct())
        larger = materialize(larger, "links")
        least = _least(larger, "node", "parent")
        smaller = (larger.join(least, "node").where("parent > least")
                   .select(F.col("parent").alias("node"), F.col("least").alias("parent")))
        links = materialize(smaller.union(least.withColumnRenamed("least", "parent")).distinct(),
                            "links")
    roots = links.select("parent").distinct()
    return (links.select("node", F.col("parent").alias("component"))
            .union(roots.select("parent", "parent")))


def _is_settled(links: DataFrame) -> bool:
    """Whether each node has one parent and no parent is itself a node with a parent."""
    ends = links.groupBy("node").count().select("node", "count").union(
        links.select("parent").distinct().select("parent", F.lit(1).cast("long")))
    return ends.groupBy("node").agg(F.sum("count").alias("n")).where("n > 1").isEmpty()
