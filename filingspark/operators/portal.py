"""The export portal's pages: index links, file manifest and request list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.functions.text import has_filer_id, onclick_url, strip_ws
from filingspark.sources.documents import page_anchors

# Address of a filer's annual summary page, followed by the encoded filer id.
SUMMARY_URL = "https://summary.filings.example/cfo/summary.aspx?Filer="


def index_links(index_pages: DataFrame) -> DataFrame:
    """Distinct ``(label, href)`` of anchors inside ``td.listText`` cells.

    Labels are trimmed; a missing href is ''; empty labels and 'more...'
    are dropped.
    """
    a = page_anchors(index_pages).filter("in_list_text")
    label = strip_ws("text")
    return (a.select(label.alias("label"), F.coalesce("href", F.lit("")).alias("href"))
            .filter((F.col("label") != "") & (F.col("label") != "more..."))
            .distinct())


def listing_files(listing_pages: DataFrame) -> DataFrame:
    """File anchors of listing pages: ``(url_of_page, filename, filesize, url)``."""
    a = page_anchors(listing_pages).filter("in_list_subtitle AND in_outer_table")
    tokens = F.split(strip_ws("text"), r"(?U)\s+")
    return (a.join(listing_pages.select("fetch_id", F.col("url").alias("page_url")), "fetch_id")
            .select("page_url", "fetch_id", "position",
                    F.get(tokens, 0).alias("filename"),
                    F.get(tokens, 1).alias("filesize"),
                    onclick_url("onclick").alias("url")))


def file_manifest(links: DataFrame, files: DataFrame) -> DataFrame:
    """One row per listed file of every labelled listing page.

    A label must split on '_' into exactly two parts, the year and period;
    the destination is ``year/period/filename``.
    """
    parts = F.split("label", "_")
    labelled = (links.filter(F.size(parts) == 2)
                .select(F.get(parts, 0).alias("year"), F.get(parts, 1).alias("period"),
                        F.col("href").alias("page_url")))
    return (labelled.join(files, "page_url")
            .select("year", "period", "filename", "filesize", "url",
                    F.concat_ws("/", "year", "period", "filename").alias("dest")))


def form_encode(c: str) -> F.Column:
    """Query-string encoding of text: letters, digits and '_.-~' kept, space
    as '+', everything else as %XX of its UTF-8 bytes."""
    encoded = F.url_encode(F.col(c))
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def filer_requests(filer_ids: DataFrame) -> DataFrame:
    """Distinct filer ids with their summary page URL and destination file."""
    ids = filer_ids.select("filerid").filter(has_filer_id("filerid")).distinct()
    return ids.select("filerid",
                      F.concat(F.lit(SUMMARY_URL), form_encode("filerid")).alias("url"),
                      F.concat(F.lit("cfo/"), "filerid", F.lit(".html")).alias("dest"))
