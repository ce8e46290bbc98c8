"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kapflow.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of the links, given by two long columns.

    Each round draws a random order of the vertices (a hash, which maps longs
    one to one), merges every vertex into its first neighbour and relabels the
    links. That removes a constant share of the vertices on average, whatever
    the shape of the graph, so the rounds grow with the logarithm of its size.
    Afterwards the rounds' mappings are followed from first to last.
    Component ids are arbitrary longs. Links from a vertex to itself and
    links with a null end are ignored.
    """
    shared_dir(links.sparkSession)
    one, other = links.columns
    ends = links.select(F.col(one).alias("a"), F.col(other).alias("b"))
    edges = (ends.union(ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
             .where("a <> b").distinct().checkpoint())
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(rounds))
        merged = edges.groupBy("a").agg(
            F.least(F.xxhash64(seed, F.col("a")), F.min(F.xxhash64(seed, F.col("b")))).alias("to")).checkpoint()
        rounds.append(merged)
        edges = (edges.join(merged.withColumnRenamed("to", "x"), "a")
                 .join(merged.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
                 .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct().checkpoint())
    if not rounds:
        return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("a").alias("to"), F.col("to").alias("end"))
        found = rounds.pop().join(later, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
    return found.select(F.col("a").alias("vertex"), F.col("to").alias("component"))
