"""Format checks and nested-record jobs over the fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.functions.formats import email, url_http, uuid_hex
from filingspark.operators import records as R
from filingspark.operators.quality import validate
from filingspark.session import work_dir
from filingspark.sources.tables import read_table

# Declared formats of the fetched pages' text columns.
PAGE_RULES = {
    "portal_pages": ("fetch_id", {"request_id": "uuid_hex", "url": "url_http"}),
    "summary_pages": ("page_id", {"url": "url_http", "contact_email": "email"}),
}

RESPONSE_PATH = "headers.content_length"


def uuid_check(spark: SparkSession, root: str) -> DataFrame:
    """Request ids checked as hex UUIDs."""
    p = read_table(spark, root, "portal_pages").filter(F.col("request_id").isNotNull())
    return p.select("fetch_id", "request_id", uuid_hex("request_id").alias("valid"))


def url_check(spark: SparkSession, root: str) -> DataFrame:
    """Page URLs of both page tables checked as HTTP URLs."""
    parts = []
    for table, key in [("portal_pages", "fetch_id"), ("summary_pages", "page_id")]:
        df = read_table(spark, root, table).filter(F.col("url").isNotNull())
        parts.append(df.select(F.lit(table).alias("source_table"),
                               F.col(key).cast("bigint").alias("row_id"), "url",
                               url_http("url").alias("valid")))
    return parts[0].unionByName(parts[1])


def email_check(spark: SparkSession, root: str) -> DataFrame:
    """Contact addresses checked as e-mail addresses."""
    p = read_table(spark, root, "summary_pages").filter(F.col("contact_email").isNotNull())
    return p.select("page_id", "contact_email", email("contact_email").alias("valid"))


def format_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Violations of the pages' declared formats; the valid rows of each
    table are stored separately under ``out/valid/<table>``."""
    out = out or work_dir(spark, "format_validation")
    checked = {}
    for table, (key, rules) in PAGE_RULES.items():
        checked[table] = validate(read_table(spark, root, table), key, rules, table)
    result = None
    for table, (valid, broken) in checked.items():
        valid.write.mode("overwrite").parquet(f"{out}/valid/{table}")
        result = broken if result is None else result.unionByName(broken)
    return result


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "summary_pages").select("page_id", "response")


def nested_field_get(spark: SparkSession, root: str, path: str = RESPONSE_PATH) -> DataFrame:
    """One leaf of each page's fetch response."""
    df = _responses(spark, root)
    return df.select("page_id", R.get_path(df, "response", path).alias("value"))


def nested_field_set(spark: SparkSession, root: str, path: str = "headers.content_type",
                     value: str = "text/html") -> DataFrame:
    """Each page's fetch response with one leaf replaced."""
    df = _responses(spark, root)
    return df.select("page_id", R.set_path(df, "response", path, value).alias("response"))


def nested_field_drop(spark: SparkSession, root: str, path: str = RESPONSE_PATH) -> DataFrame:
    """Each page's fetch response without one field."""
    df = _responses(spark, root)
    return df.select("page_id", R.drop_path(df, "response", path).alias("response"))


# Record layout built by nested_remap: defaults, and where values come from.
REMAP_TEMPLATE = {"http.status": 0, "http.type": "unknown", "timing.ms": -1, "source": "summary"}
REMAP_COPY = {"status": "http.status", "headers.content_type": "http.type", "elapsed_ms": "timing.ms"}


def nested_remap(spark: SparkSession, root: str) -> DataFrame:
    """Each page's fetch response copied into a fresh record of defaults."""
    df = _responses(spark, root)
    return df.select("page_id", R.remap(df, "response", REMAP_COPY, REMAP_TEMPLATE).alias("record"))
