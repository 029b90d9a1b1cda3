"""Summary pages to annual rows: parsing, cycle choice and roll-up."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from filingspark.operators import annual as A
from filingspark.sources.html import summary_page

CELL = "filer_id string, year string, label string, metric string, value decimal(18,2)"

REGULAR = [("1", "PRIMARY"), ("2", "PRIMARY"), ("3", "PRIMARY"), ("4", "ELECTION"), ("5", "ELECTION"),
           ("6", "ELECTION"), ("7", "ANNUAL"), ("10", "PRIMARY"), ("11", "ELECTION")]


def _page(year_html: str, rows: list[str]) -> str:
    body = "".join(rows)
    return ('<html><body><div id="ctl00_ContentPlaceHolder1_divCFSummary">'
            f'<table><tr><td>Year</td><td>{year_html}</td></tr></table>'
            '<table><tr><td colspan="3">Summary</td></tr>'
            '<tr><td>Cycle</td><td>Total Expenditures</td><td>Value of In-Kind Contributions</td></tr>'
            f'{body}</table></div></body></html>')


def test_parser_closes_unclosed_rows_and_cells():
    page = _page("<span>2014</span>", ["<tr><td>1<td>$1,000.50<td>(2.00)",
                                       "<tr><td> Totals </td><td>5</td><td></td></tr>"])
    status, cells = summary_page(page)
    assert status == "ok"
    labels = [(c[3], c[5], c[6]) for c in cells]
    assert labels == [("1", "Total Expenditures", "$1,000.50"), ("1", "Value of In-Kind Contributions", "(2.00)"),
                      ("Totals", "Total Expenditures", "5"), ("Totals", "Value of In-Kind Contributions", "")]


def test_page_failures():
    assert summary_page("<html><body>error</body></html>")[0] == "no_summary"
    odd = ('<div id="ctl00_ContentPlaceHolder1_divCFSummary"><table><tr><td>Year</td>'
           '<td>2014</td></tr></table></div>')
    assert summary_page(odd) == ("odd_table_count", [])


def test_money_text(spark):
    df = spark.createDataFrame([("$1,250.00",), ("(81.74)",), ("($5,910.45)",), ("",), (" 7 ",), ("abc",)], "t string")
    got = [r.v for r in df.select(A.money_text("t").alias("v")).collect()]
    assert got == [D("1250.00"), D("-81.74"), D("-5910.45"), None, D("7.00"), None]


def test_cells_from_pages(spark):
    pages = spark.createDataFrame([
        (1, "G1", "2020-01-01 00:00:00", _page("<span>2014</span>", [
            "<tr><td>1</td><td>10</td><td></td></tr>", "<tr><td>Totals</td><td>10</td><td></td></tr>"])),
        (2, "G1", "2021-01-01 00:00:00", _page("<span>2015</span>", [
            "<tr><td>7</td><td>3</td><td></td></tr>", "<tr><td>Totals</td><td>3</td><td></td></tr>"])),
        (3, "G2", "2021-01-01 00:00:00", "<html>no summary</html>"),
    ], "page_id bigint, filer_id string, fetched_at string, html string").withColumn(
        "fetched_at", F.to_timestamp("fetched_at"))
    parsed = A.parsed_pages(pages)
    cells = sorted(tuple(r) for r in A.summary_cells(parsed).collect())
    # The latest page of G1 wins; the in-kind column is null everywhere and dropped.
    assert cells == [("G1", "2015", "7", "total_expenditures", D("3.00")),
                     ("G1", "2015", "Totals", "total_expenditures", D("3.00"))]
    assert [tuple(r) for r in A.page_rejects(parsed).collect()] == [("G2", None, "no_summary")]


def _cells(spark):
    rows = []
    spec = {
        "G1": [("1", 10, 90), ("7", 20, 70), ("10", 5, 85), ("Totals", 35, None)],
        "G2": [("2", 4, 40), ("11", 5, 33), ("Totals", 9, None)],
        "G3": [("8", 1, 6), ("9", 2, 4), ("Totals", 3, None)],
        "G4": [("1", 1, 8), ("9", 2, 6), ("Totals", 3, None)],
        "G5": [("12", 1, 5), ("Totals", 1, None)],
        "G6": [("1", 1, 12), ("2", 2, None), ("Totals", 3, None)],
        "G7": [("1", 1, 5)],
    }
    for filer, labels in spec.items():
        for label, flow, balance in labels:
            rows.append((filer, "2014", label, "total_expenditures", None if flow is None else D(flow)))
            rows.append((filer, "2014", label, "ending_cash_balance", None if balance is None else D(balance)))
    return spark.createDataFrame(rows, CELL)


def test_worked_roll_up(spark):
    cells = _cells(spark)
    regular = spark.createDataFrame(REGULAR, "code string, grp string")
    rolled = {(r.filer_id, r.metric): r for r in A.total_or_latest(cells, regular).collect()}
    def pick(filer):
        exp, bal = rolled[(filer, "total_expenditures")], rolled[(filer, "ending_cash_balance")]
        return exp.most_recent_cycle, float(exp.value), None if bal.value is None else float(bal.value)
    assert pick("G1") == ("7", 35, 70)
    assert pick("G2") == ("2", 9, 40)
    assert pick("G3") == ("9", 3, 4)
    assert pick("G4") == ("1", 3, 8)
    assert pick("G6") == ("2", 3, None)
    assert ("G5", "total_expenditures") not in rolled and ("G7", "total_expenditures") not in rolled
    rejects = {(r.filer_id, r.reason) for r in A.year_rejects(cells, regular).collect()}
    assert rejects == {("G5", "no_cycle"), ("G7", "no_totals_row")}


def test_directory_takes_whole_last_row(spark):
    cols = ["filerid", "year", "period", "source_file", "line_no"] + A.FILER_ATTRIBUTES
    def row(year, period, line, name, city):
        values = {"filername": name, "city": city}
        return ("X", year, period, f"{year}/{period}/Filer.txt", line) + tuple(values.get(a) for a in A.FILER_ATTRIBUTES)
    df = spark.createDataFrame([row("2014", "2", 1, "OLD", "A"), row("2014", "10", 1, "NEW", None),
                                row("2013", "7", 9, "OLDER", "B")],
                               ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in cols))
    (r,) = A.filer_directory(df).collect()
    assert (r.filername, r.city) == ("NEW", None)


@pytest.mark.parametrize("job", ["summary_cells", "total_or_latest", "annual_summary_pivot",
                                 "annual_summary_load", "summary_rejects"])
def test_annual_jobs_run_on_odd_tables(spark, odd_root, job):
    from filingspark.plans import annual
    df = getattr(annual, job)(spark, odd_root)
    assert df.count() > 0


def test_load_has_no_violating_rows(spark, small_root):
    from filingspark.plans import annual
    loaded = annual.annual_summary_load(spark, small_root)
    violations = annual.annual_table_violations(spark, small_root)
    bad = {(r.filer_id, r.year) for r in violations.collect()}
    keys = [(r.filer_id, r.year) for r in loaded.collect()]
    assert len(keys) == len(set(keys))
    assert not bad & set(keys)
    enriched = annual.annual_summary_enriched(spark, small_root).count()
    assert len(keys) + len(bad) == enriched
