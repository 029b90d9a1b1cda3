"""Components of a graph of numbered vertices, from its links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.session import checkpoint_dir


def _shape(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


# Edges that one partition should hold at least: small graphs are kept in few files.
ROWS_PER_PARTITION = 50_000


def components(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """(vertex, component) for every vertex in ``links`` (a, b): the smallest vertex it can reach.

    Every round first hangs each vertex's larger neighbours, then the vertex and its smaller ones,
    below the smallest vertex around, until nothing moves.  A component becomes a star in a number
    of rounds that grows with the logarithm of its size.  Links may repeat and have any direction.
    With a number of ``rounds``, it stops there; large components may then still have several parts.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    shape, before = _shape(edges), None
    done = 0
    while shape != before and done != rounds:
        done += 1
        edges = edges.coalesce(1 + shape[0] // ROWS_PER_PARTITION)
        both = edges.select(F.col("high").alias("v"), F.col("low").alias("u")).unionByName(
            edges.select(F.col("low").alias("v"), F.col("high").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m"))
        hung = edges.join(least, edges["low"] == least["v"]).select("high", F.least("low", "m").alias("low"))
        least = hung.groupBy("high").agg(F.min("low").alias("m"))
        edges = (hung.join(least, "high").where(F.col("low") != F.col("m")).select(F.col("low").alias("high"), F.col("m").alias("low"))
                 .unionByName(least.select("high", F.col("m").alias("low"))).distinct().checkpoint())
        shape, before = _shape(edges), shape
    tops = edges.select(F.col("low").alias("vertex")).distinct()
    found = edges.select(F.col("high").alias("vertex"), F.col("low").alias("component")).unionByName(
        tops.select("vertex", F.col("vertex").alias("component")))
    return found if rounds is None else found.groupBy("vertex").agg(F.min("component").alias("component"))
