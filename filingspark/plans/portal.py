"""Jobs over the export portal's pages, the file store and layout documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.operators import files as FS
from filingspark.operators import layouts as L
from filingspark.operators import portal as PT
from filingspark.session import work_dir
from filingspark.sources.sinks import store, write_table
from filingspark.sources.tables import read_export, read_table


def _portal(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "portal_pages")


def index_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct labelled links of the portal's index pages."""
    return PT.index_links(_portal(spark, root).filter(F.col("kind") == "index"))


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    ok = _portal(spark, root).filter(F.col("status") == 200)
    links = PT.index_links(ok.filter(F.col("kind") == "index"))
    files = PT.listing_files(ok.filter(F.col("kind") == "listing"))
    return PT.file_manifest(links, files)


def export_file_manifest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every downloadable export file with year, period, name, size text and
    URL; the manifest is stored as a table."""
    out = out or work_dir(spark, "export_file_manifest")
    return store(_manifest(spark, root), f"{out}/manifest")


def refresh_plan(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    """Fetch decision for each manifest file with a URL."""
    fetches = (_portal(spark, root).filter(F.col("kind") == "file")
               .groupBy("url")
               .agg(F.max_by("content_length", F.struct("fetched_at", "fetch_id")).alias("remote_size")))
    return FS.refresh_plan(_manifest(spark, root), fetches,
                           read_table(spark, root, "stored_files"), force)


def filer_request_list(spark: SparkSession, root: str) -> DataFrame:
    """Summary pages to request, one per distinct filer id of the filer exports."""
    return PT.filer_requests(read_export(spark, root, "filer"))


def layout_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Field catalog of every period's layout document; also written nested
    by year and period as JSON."""
    out = out or work_dir(spark, "layout_catalog")
    catalog = store(L.layout_catalog(read_table(spark, root, "layout_docs")), f"{out}/catalog")
    write_table(L.nested_catalog(catalog), f"{out}/catalog_json", ["year"], fmt="json")
    return catalog
