"""Spellings of one contributor's name at the same address."""

from __future__ import annotations

from unicodedata import combining, normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark.functions.text import name_key, strip_ws
from filingspark.operators.graph import connected_components
from filingspark.sources.sinks import store

ADDRESS = ["address1_key", "address2_key", "zip5"]


def _plain(names: pa.Array) -> pa.Array:
    return pa.array(["".join(c for c in normalize("NFD", name) if c.isalnum() and not combining(c)) for name in names.to_pylist()], pa.string())


def compared_name(key: Column) -> Column:
    """A name key for comparison: first name first, letters and digits alone, accents dropped."""
    comma = F.instr(key, ",")
    first_last = F.when(comma > 0, F.concat(F.substr(key, comma + 1), F.substr(key, F.lit(1), comma - 1))).otherwise(key)
    return F.arrow_udf(_plain, "string")(first_last)


def _marks(name: str) -> Column:
    """Keys that two names share exactly if they are equal or one slip apart: (kind, key) for each place in the name.

    Names with one character replaced agree without it, names with two neighbours swapped agree once
    these are sorted, and a name with one character more holds the other one.
    """
    text, size = F.col(name), F.length(name)
    places = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))

    def without(i: Column, n: int) -> tuple[Column, Column]:
        return F.substr(text, F.lit(1), i - 1), F.substr(text, i + n)

    def replaced(i: Column) -> Column:
        left, right = without(i, 1)
        return F.struct(F.lit("replaced").alias("kind"), F.concat(i.cast("string"), F.lit(" "), left, right).alias("key"), F.lit(False).alias("whole"))

    def longer(i: Column) -> Column:
        return F.struct(F.lit("longer").alias("kind"), F.concat(*without(i, 1)).alias("key"), F.lit(False).alias("whole"))

    def swapped(i: Column) -> Column:
        left, right = without(i, 2)
        a, b = F.substr(text, i, F.lit(1)), F.substr(text, i + 1, F.lit(1))
        return F.struct(F.lit("swapped").alias("kind"), F.concat(i.cast("string"), F.lit(" "), left, F.least(a, b), F.greatest(a, b), right).alias("key"), F.lit(False).alias("whole"))

    own = F.array(F.struct(F.lit("longer").alias("kind"), text.alias("key"), F.lit(True).alias("whole")))
    return F.concat(own, F.transform(places, replaced), F.transform(places, longer), F.transform(F.filter(places, lambda i: i < size), swapped))


def spelling_clusters(cards: DataFrame, folder: str) -> DataFrame:
    """Every name at every address with the least name of its cluster.

    Names are linked if they are equal or one slip of the pen apart: a character more, less or
    replaced, or two neighbours swapped.  They meet under keys made from each name alone, so names at
    a busy address are never compared pair by pair.  Intermediate results are stored below ``folder``.
    """
    zip5 = F.coalesce(F.substr(strip_ws("zipcode"), F.lit(1), F.lit(5)), F.lit(""))
    keys = [F.coalesce(name_key(c), F.lit("")).alias(alias) for c, alias in (("address1", ADDRESS[0]), ("address2", ADDRESS[1]), ("contributor", "name_key"))]
    names = (cards.select(*keys, zip5.alias("zip5")).where("name_key != '' AND address1_key != ''")
             .groupBy(*ADDRESS, "name_key").agg(F.count("*").alias("n_cards")))
    names = store(names.withColumn("plain", compared_name(F.col("name_key"))), f"{folder}/names")
    # Names that are equal when compared form one vertex.
    vertex = F.struct(*ADDRESS, "plain")
    vertices = names.groupBy(*ADDRESS, "plain").agg(F.min("name_key").alias("label"))
    marks = vertices.select(*ADDRESS, "plain", F.explode(_marks("plain")).alias("mark")).select(*ADDRESS, "plain", "mark.*").distinct()
    met = marks.groupBy(*ADDRESS, "kind", "key").agg(
        F.min("plain").alias("low"), F.max("plain").alias("high"), F.max(F.when(F.col("whole"), F.col("plain"))).alias("held")
    ).where("low != high AND (kind != 'longer' OR held IS NOT NULL)")
    hub = F.struct(*ADDRESS, F.coalesce("held", "low").alias("plain"))
    links = store(marks.join(met, [*ADDRESS, "kind", "key"]).select(vertex.alias("src"), hub.alias("dst")).where("src != dst").distinct(), f"{folder}/links")
    found = connected_components(links, vertices.select(vertex.alias("vertex"), "label"))
    clusters = found.select("vertex.*", F.col("label").alias("_name"))
    rows = store(names.join(clusters, [*ADDRESS, "plain"]), f"{folder}/clusters")
    sizes = rows.groupBy(*ADDRESS, "_name").agg(F.count("*").alias("n_names"), F.min("name_key").alias("cluster"))
    return rows.join(sizes, [*ADDRESS, "_name"]).select(*ADDRESS, "name_key", "cluster", "n_cards", "n_names")
