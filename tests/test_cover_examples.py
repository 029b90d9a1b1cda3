"""The cover page on a hand-worked period: filers F1-F4 with every case of
missing and null amounts (the figures follow the report's formula tree)."""

from decimal import Decimal as D

from filingspark.operators import cover as C
from filingspark.operators.periods import complete_periods

K = "year string, period string, filerid string"


def _frames(spark):
    filer = spark.createDataFrame(
        [("2014", "1", "F1", D("100"), D("10")), ("2014", "1", "F2", D("50"), D("5")),
         ("2014", "1", "F2", D("50"), D("7")), ("2014", "1", "F3", D("20"), None),
         ("2014", "1", "F4", None, None)],
        f"{K}, beginning decimal(18,2), monetary decimal(18,2)")
    contrib = spark.createDataFrame(
        [("2014", "1", "F1", "IA", D("100"), D("60"), None),
         ("2014", "1", "F1", "IB", D("75"), None, None),
         ("2014", "1", "F1", "IC", D("1000"), None, None),
         ("2014", "1", "F1", "ID", D("300"), None, D("400")),
         ("2014", "1", "F1", "IIF", D("999"), None, None),
         ("2014", "1", "F2", "IB", D("80"), None, None),
         ("2014", "1", "F3", "IA", None, None, None),
         ("2014", "1", "F9", "IA", D("55"), None, None)],
        f"{K}, section string, contamt1 decimal(18,2), contamt2 decimal(18,2), contamt3 decimal(18,2)")
    receipt = spark.createDataFrame([("2014", "1", "F1", D("2.50"))], f"{K}, recamt decimal(18,2)")
    expense = spark.createDataFrame(
        [("2014", "1", "F1", D("500")), ("2014", "1", "F1", D("-20")), ("2014", "1", "F2", D("30")),
         ("2014", "1", "F4", D("15"))], f"{K}, expamt decimal(18,2)")
    return filer, contrib, receipt, expense


def _num(v):
    return None if v is None else float(v)


def test_worked_cover_page(spark):
    filer, contrib, receipt, expense = _frames(spark)
    rows = C.cover_page(filer, contrib, receipt, expense).collect()
    got = sorted((r.filerid, *[_num(r[c]) for c in C.COVER_COLUMNS[3:]]) for r in rows)
    want = sorted([
        ("F1", 100, 10, 235, 1700, 2.5, 1947.5, 2047.5, 480, 1567.5),
        ("F2", 100, 12, 80, None, None, 92, 192, 30, 162),
        ("F2", 100, 12, 80, None, None, 92, 192, 30, 162),
        ("F3", 20, None, 0, None, None, 0, 20, None, None),
        ("F4", None, None, None, None, None, None, None, 15, None),
    ])
    assert got == want


def test_transactions_without_filer_row_stay_in_their_tables(spark):
    filer, contrib, receipt, expense = _frames(spark)
    bands = {(r.filerid, r.band): r for r in C.band_subtotals(contrib).collect()}
    assert float(bands[("F9", "50_to_250")].pac) == 55
    assert float(bands[("F3", "50_to_250")].subtotal) == 0
    assert "F9" not in {r.filerid for r in C.cover_page(filer, contrib, receipt, expense).collect()}


def test_gate_drops_incomplete_periods(spark):
    filer = spark.createDataFrame([("2014", "1", "A"), ("2014", "2", "B")], K)
    contrib = spark.createDataFrame([("2014", "1", "A"), ("2014", "2", "B")], K)
    receipt = spark.createDataFrame([("2014", "1", "A")], K)
    expense = spark.createDataFrame([("2014", "1", "A"), ("2014", "2", "B")], K)
    tables = {"filer": filer, "contrib": contrib, "receipt": receipt, "expense": expense}
    assert [(r.year, r.period) for r in complete_periods(tables).collect()] == [("2014", "1")]


def test_cover_page_does_not_depend_on_partitioning(spark, small_root):
    from filingspark.plans import cover
    base = sorted(map(tuple, cover.cover_page(spark, small_root).collect()))
    for n in (1, 3, 17):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            again = sorted(map(tuple, cover.cover_page(spark, small_root).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert again == base
