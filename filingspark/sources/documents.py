"""Turning tables of saved pages into tables of extracted rows.

HTML is the one input Spark's built-in functions cannot read (pages are not
well-formed XML), so each page is parsed inside the tasks with
``mapInArrow``: Arrow batches of pages in, Arrow batches of extracted rows
out.  Everything after extraction (pairing rules, de-duplication, typing)
is done with built-in column expressions.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from filingspark.sources import html as _html
from filingspark.sources.html import anchors, summary_page

# Workers receive the parser by value, so the package need not be installed
# on the executors.
cloudpickle.register_pickle_by_value(_html)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_CELL_SCHEMA = (
    "page_id bigint, filer_id string, status string, pair int, year string, row int, "
    "label string, col int, metric_name string, value_text string")

ANCHOR_SCHEMA = (
    "fetch_id bigint, position int, text string, href string, onclick string, "
    "in_list_text boolean, in_list_subtitle boolean, in_outer_table boolean")


# Pages parsed before their rows are handed back.
PAGES_AT_ONCE = 100


def _few_pages(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _summary_batches(batches):
    for batch in _few_pages(batches):
        cols = {n: [] for n in ["page_id", "filer_id", "status", "pair", "year", "row", "label",
                                "col", "metric_name", "value_text"]}
        page_ids = batch.column("page_id").to_pylist()
        filer_ids = batch.column("filer_id").to_pylist()
        pages = batch.column("html").to_pylist()
        for page_id, filer_id, page in zip(page_ids, filer_ids, pages):
            status, cells = summary_page(page)
            rows = [(None, None, None, None, None, None, None)] if not cells else cells
            for i, cell in enumerate(rows):
                cols["page_id"].append(page_id)
                cols["filer_id"].append(filer_id)
                cols["status"].append(status if i == 0 else None)
                for name, value in zip(["pair", "year", "row", "label", "col", "metric_name",
                                        "value_text"], cell):
                    cols[name].append(value)
        yield pa.RecordBatch.from_pydict(cols, schema=_SUMMARY_ARROW)


_SUMMARY_ARROW = pa.schema([
    ("page_id", pa.int64()), ("filer_id", pa.string()), ("status", pa.string()),
    ("pair", pa.int32()), ("year", pa.string()), ("row", pa.int32()), ("label", pa.string()),
    ("col", pa.int32()), ("metric_name", pa.string()), ("value_text", pa.string())])


def summary_page_cells(pages: DataFrame) -> DataFrame:
    """Raw cells of annual-summary pages ``(page_id, filer_id, html)``.

    Each page gives its status on its first output row ('ok', 'no_summary'
    or 'odd_table_count'); cell columns are null on a row that is only a
    status.
    """
    return pages.select("page_id", "filer_id", "html").mapInArrow(_summary_batches,
                                                                 SUMMARY_CELL_SCHEMA)


_ANCHOR_ARROW = pa.schema([
    ("fetch_id", pa.int64()), ("position", pa.int32()), ("text", pa.string()),
    ("href", pa.string()), ("onclick", pa.string()), ("in_list_text", pa.bool_()),
    ("in_list_subtitle", pa.bool_()), ("in_outer_table", pa.bool_())])


def _anchor_batches(batches):
    for batch in _few_pages(batches):
        cols = {f.name: [] for f in _ANCHOR_ARROW}
        for fetch_id, page in zip(batch.column("fetch_id").to_pylist(),
                                  batch.column("html").to_pylist()):
            for pos, (text, href, onclick, lt, st, ot) in enumerate(anchors(page)):
                for name, value in zip(cols, (fetch_id, pos, text, href, onclick, lt, st, ot)):
                    cols[name].append(value)
        yield pa.RecordBatch.from_pydict(cols, schema=_ANCHOR_ARROW)


def page_anchors(pages: DataFrame) -> DataFrame:
    """Every anchor of pages ``(fetch_id, html)`` with its enclosing context."""
    return pages.select("fetch_id", "html").mapInArrow(_anchor_batches, ANCHOR_SCHEMA)
