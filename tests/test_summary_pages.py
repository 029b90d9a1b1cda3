"""Summary cells against an independent, regular-expression reading of the pages."""

import re
from decimal import Decimal, InvalidOperation

import pyarrow as pa
import pytest

from filingspark.plans import annual
from filingspark.sources.documents import _summary_batches
from filingspark.sources.tables import read_table
from tests.conftest import data_root

DIV = re.compile(r'<div id="ctl00_ContentPlaceHolder1_divCFSummary">(.*?)</div>', re.S)
TABLE = re.compile(r"<table[^>]*>(.*?)</table>", re.S)
TAG = re.compile(r"<[^>]+>")


def rows_of(table_html):
    rows = []
    for chunk in re.split(r"<tr[^>]*>", table_html)[1:]:
        cells = [TAG.sub("", c) for c in re.split(r"<t[dh][^>]*>", chunk)[1:]]
        rows.append(cells)
    return rows


def money(text):
    t = re.sub(r"[$,\s]", "", text)
    neg = t.startswith("(") and t.endswith(")")
    t = t[1:-1] if neg else t
    if t == "":
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None
    return -v if neg else v


def expected_cells(pages):
    latest = {}
    for p in pages:
        key = (p.fetched_at, p.page_id)
        if p.filer_id not in latest or key > latest[p.filer_id][0]:
            latest[p.filer_id] = (key, p.html)
    out = {}
    for filer, (_, html) in latest.items():
        m = DIV.search(html)
        if not m:
            continue
        tables = TABLE.findall(m.group(1))
        if len(tables) % 2:
            continue
        years = {}
        for i in range(0, len(tables), 2):
            year_rows = rows_of(tables[i])
            year = year_rows[0][1].strip() if year_rows and len(year_rows[0]) > 1 else ""
            if year:
                years[year] = rows_of(tables[i + 1])
        for year, data in years.items():
            if len(data) < 2:
                continue
            metrics = [c.strip().lower().replace(" ", "_") for c in data[1][1:]]
            cells = {}
            for row in data[2:]:
                label = row[0].strip() if row else ""
                for j, metric in enumerate(metrics):
                    value = money(row[j + 1]) if j + 1 < len(row) else None
                    cells[(label, metric)] = value
            for metric in set(metrics):
                if any(v is not None for (l, m2), v in cells.items() if m2 == metric):
                    for (label, m2), v in cells.items():
                        if m2 == metric:
                            out[(filer, year, label, metric)] = v
    return out


@pytest.mark.parametrize("dataset", ["odd", "sf0.001", "sf0.01"])
def test_cells_match_independent_reading(spark, dataset):
    root = data_root(dataset)
    pages = read_table(spark, root, "summary_pages").collect()
    want = expected_cells(pages)
    rows = annual.summary_cells(spark, root).collect()
    got = {(r.filer_id, r.year, r.label, r.metric): r.value for r in rows}
    assert len(rows) == len(got)
    assert got == want


def test_page_text_is_not_shuffled(spark):
    cells = annual.summary_cells(spark, data_root("sf0.001"))
    plan = cells._jdf.queryExecution().optimizedPlan().toString()
    parsing = plan[plan.index("MapInArrow"):]
    assert "Repartition" not in parsing and "Join" not in parsing.split("Relation")[0]


def test_rows_are_handed_back_after_a_few_pages():
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(250)), "filer_id": ["f"] * 250, "html": ["<p>no summary</p>"] * 250})
    found = list(_summary_batches([pages]))
    assert [batch.num_rows for batch in found] == [100, 100, 50]
    assert [i for batch in found for i in batch.column("page_id").to_pylist()] == list(range(250))
