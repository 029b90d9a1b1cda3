"""Connected components by alternating large-star and small-star rounds.

Every vertex gets a number: labelled vertices first, ordered by label, then
relay vertices (null label).  The rounds carry these numbers alone.  A large-star round links every
vertex to the least number in its larger neighbours' neighbourhoods; a
small-star round links every vertex and its smaller neighbours to the least
of them.  Alternating the two turns each component into a star around its
least number in a number of rounds logarithmic in the component size (not its
diameter), with every round a group-by and a join over the edge list, never
a list of all pairs in a component.  Each round's edges are checkpointed to
the shared checkpoint folder, so the lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.session import checkpoint_dir, work_dir
from filingspark.sources.sinks import store


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.filter(F.col("a") != F.col("b")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("a").agg(F.min("b").alias("_m"))
    m = F.least(F.col("a"), F.col("_m"))
    out = (e.join(low, "a").filter(F.col("b") > F.col("a"))
           .select(F.col("b").alias("a"), m.alias("b")))
    return _undirected(out)


def _small_star(e: DataFrame) -> DataFrame:
    smaller = e.filter(F.col("b") < F.col("a"))
    low = smaller.groupBy("a").agg(F.min("b").alias("_m"))
    spokes = smaller.join(low, "a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
    hubs = low.select("a", F.col("_m").alias("b"))
    return _undirected(spokes.unionByName(hubs))


def connected_components(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Least label of every vertex's component.

    ``edges`` has columns ``(src, dst)`` and is taken as undirected;
    ``labels`` has ``(vertex, label)`` for every vertex, with a null label
    for vertices that relay connections but never name a component.
    Returns ``(vertex, label)``.
    """
    checkpoint_dir(labels.sparkSession)
    # Stored, since the numbers hold only for one evaluation.
    keyed = store(labels.select("vertex", "label").orderBy(F.col("label").asc_nulls_last())
                  .withColumn("key", F.monotonically_increasing_id()), f"{work_dir(labels.sparkSession, 'components')}/vertices")
    keys = keyed.select(F.col("vertex").alias("_v"), "key")
    e = (edges.join(keys.withColumnRenamed("key", "a"), edges["src"] == keys["_v"]).drop("_v")
         .join(keys.withColumnRenamed("key", "b"), F.col("dst") == F.col("_v")).select("a", "b"))
    e = _undirected(e).checkpoint()
    size = e.count()
    same = False
    while not same:
        nxt = _small_star(_large_star(e)).checkpoint()
        nxt_size = nxt.count()
        same = nxt_size == size and nxt.join(e, ["a", "b"], "left_anti").limit(1).count() == 0
        e, size = nxt, nxt_size
    root = e.groupBy("a").agg(F.min("b").alias("_m")).select(
        F.col("a").alias("key"), F.least(F.col("a"), F.col("_m")).alias("_root"))
    # Each component's least vertex gives its label.
    names = keyed.select(F.col("key").alias("_root"), F.col("label").alias("_label"))
    found = root.join(names, "_root").select("key", F.lit(True).alias("_linked"), "_label")
    return (keyed.join(found, "key", "left")
            .select("vertex", F.when(F.col("_linked"), F.col("_label")).otherwise(F.col("label")).alias("label")))
