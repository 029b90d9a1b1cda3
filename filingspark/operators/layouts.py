"""Layout documents: the field lists of each period's export tables.

A document has two header lines; then a line of dashes opens a table titled
by the line above it, and every following line up to a blank line is a
field ``NAME  TYPE``.  The whole parse is a per-document window over the
exploded lines: blank lines cut a document into segments, the first dash
line of a segment opens a table, and the rest of the segment are its fields.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingspark.functions.text import path_segment, strip_ws
from filingspark.schemas import AMOUNT_COLUMNS, SOURCE_COLUMNS

# Declared field types and how each is stored.
STORAGE_TYPES = {"VARCHAR": "string", "INT": "integer", "MONEY": "decimal(18,2)"}
FIELD_PATTERN = r"^([A-Z0-9]+)(?U)\s+(VARCHAR|INT|MONEY)"


def layout_catalog(docs: DataFrame) -> DataFrame:
    """One row per field line: ``(year, period, table_title, ordinal,
    column, sql_type, storage_type)``; a malformed line keeps its text as
    ``column`` with null types."""
    lines = (docs.select("path", F.posexplode(F.split("text", r"\r?\n")).alias("pos", "line"))
             .filter(F.col("pos") >= 2)
             .withColumn("t", strip_ws("line")))
    doc = Window.partitionBy("path").orderBy("pos")
    blank = F.col("t") == ""
    lines = (lines.withColumn("seg", F.sum(blank.cast("int")).over(
                 doc.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("prev", F.lag("t").over(doc)))
    seg = Window.partitionBy("path", "seg")
    is_dash = F.col("t").rlike("^-+$")
    lines = (lines.withColumn("opener", F.min(F.when(is_dash, F.col("pos"))).over(seg))
             .withColumn("table_title",
                         F.max(F.when(F.col("pos") == F.col("opener"), F.col("prev"))).over(seg)))
    fields = lines.filter(~blank & (F.col("pos") > F.col("opener")))
    ordinal = F.row_number().over(Window.partitionBy("path", "seg").orderBy("pos"))
    sql_type = F.regexp_extract("t", FIELD_PATTERN, 2)
    ok = F.col("t").rlike(FIELD_PATTERN)
    storage = F.create_map(*[x for k, v in STORAGE_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return fields.select(
        path_segment("path", 1).alias("year"),
        path_segment("path", 2).alias("period"),
        "table_title",
        ordinal.cast("int").alias("ordinal"),
        F.when(ok, F.regexp_extract("t", FIELD_PATTERN, 1)).otherwise(F.col("t")).alias("column"),
        F.when(ok, sql_type).alias("sql_type"),
        F.when(ok, storage[sql_type]).alias("storage_type"))


def nested_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog nested as one row per year and period holding its tables,
    each with its ordered fields."""
    field = F.struct("ordinal", "column", "sql_type", "storage_type")
    tables = (catalog.groupBy("year", "period", "table_title")
              .agg(F.sort_array(F.collect_list(field)).alias("fields")))
    return (tables.groupBy("year", "period")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("table_title").alias("title"),
                                                      "fields"))).alias("tables")))


# Columns of the exports that hold whole numbers.
INT_COLUMNS = ["eyear", "cycle"]


def expected_fields(spark: SparkSession) -> DataFrame:
    """(title, at, name, type) of every column that the ingest binds by position."""
    rows = [(kind.upper(), at, name, "INT" if name in INT_COLUMNS else "MONEY" if name in AMOUNT_COLUMNS[kind] else "VARCHAR")
            for kind, names in SOURCE_COLUMNS.items() for at, name in enumerate(names)]
    return spark.createDataFrame(rows, "title string, at int, name string, type string")


def schema_differences(docs: DataFrame) -> DataFrame:
    """(year, period, table_title, column, problem) for every way in which a layout document departs from the ingest's schema.

    Titles and column names compare without case.  A whole table is 'missing_table' or
    'unknown_table'; its columns are 'missing_column', 'unknown_column', 'wrong_type' or, where the
    line can't be read, 'malformed'; a table whose expected columns stand in another order is
    'wrong_order'.  A repeated column counts at its first place for the order, and each place is checked for its type.
    """
    document, table = ["year", "period"], ["year", "period", "title"]
    expected = F.broadcast(expected_fields(docs.sparkSession))
    titles = F.broadcast(expected_fields(docs.sparkSession).select("title").distinct())
    found = layout_catalog(docs).select(*document, F.upper("table_title").alias("title"), "ordinal", "sql_type", "column", F.lower("column").alias("name"))
    tables = found.select(*table).distinct()
    periods = docs.select(path_segment("path", 1).alias("year"), path_segment("path", 2).alias("period")).distinct()
    known = found.join(titles, "title", "left_semi")
    fields = known.where("sql_type IS NOT NULL").join(expected, ["title", "name"], "left")
    wanted = tables.join(expected, "title")
    firsts = fields.where("at IS NOT NULL").groupBy(*table, "at").agg(F.min("ordinal").alias("first"))
    turned = F.lag("first").over(Window.partitionBy(*table).orderBy("at")) > F.col("first")

    def problem(rows: DataFrame, kind: str, column: str = "CAST(NULL AS STRING)") -> DataFrame:
        return rows.select(*document, F.col("title").alias("table_title"), F.expr(column).alias("column"), F.lit(kind).alias("problem"))

    parts = [
        problem(periods.crossJoin(titles).join(tables, table, "left_anti"), "missing_table"),
        problem(tables.join(titles, "title", "left_anti"), "unknown_table"),
        problem(wanted.join(fields.select(*table, "name"), [*table, "name"], "left_anti"), "missing_column", "name"),
        problem(fields.where("at IS NULL"), "unknown_column", "name"),
        problem(fields.where("type != sql_type"), "wrong_type", "name"),
        problem(known.where("sql_type IS NULL"), "malformed", "`column`"),
        problem(firsts.withColumn("turned", turned).where("turned"), "wrong_order")]
    return reduce(DataFrame.unionByName, parts).distinct()
