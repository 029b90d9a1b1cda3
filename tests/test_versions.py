"""Published versions of the filing tables: additions, rebuilds, stopped runs."""

from decimal import Decimal

import pytest

from filingspark.plans import versions as V
from filingspark.plans.exports import ingest_filing_exports, scan_debt_rows, stored_typed
from filingspark.schemas import EXPORT_TABLES, raw_schema


def _raw(spark, debts):
    """Export rows made up for the test: debts as (period, filer id, amount text), nothing else."""
    frames = {kind: spark.createDataFrame([], raw_schema(kind)) for kind in EXPORT_TABLES}
    names = raw_schema("debt").names
    rows = [{**dict.fromkeys(names), "year": "2014", "period": p, "filerid": f, "dbtamt": a, "source_file": "d", "line_no": i}
            for i, (p, f, a) in enumerate(debts)]
    frames["debt"] = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], raw_schema("debt"))
    return frames


FIRST = [("1", "a", "1.00"), ("1", "a", "x"), ("2", "b", "2.00"), ("4", None, "1")]
SECOND = [("1", "a", "5.00"), ("3", "c", "3.00"), ("3", "c", "3.00")]


def _totals(spark, store):
    return {(r.version, r.period): (r.accepted, r.rejected, r.amount_total) for r in V.version_totals(spark, store).collect()}


def test_versions(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    assert V.publish_version(spark, _raw(spark, FIRST), store) == 1
    one = {(1, "1"): (1, 1, Decimal("1.00")), (1, "2"): (1, 0, Decimal("2.00"))}
    assert _totals(spark, store) == one
    with monkeypatch.context() as stopped:
        stopped.setattr(V, "write_merge", lambda *a: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            V.publish_version(spark, _raw(spark, SECOND), store, force=True)
    assert _totals(spark, store) == one
    assert V.publish_version(spark, _raw(spark, SECOND), store) == 2
    two = {(2, period): total for (_, period), total in one.items()} | {(2, "3"): (2, 0, Decimal("6.00"))}
    assert V.publish_version(spark, _raw(spark, SECOND), store, force=True) == 3
    three = {(3, "1"): (1, 0, Decimal("5.00")), (3, "3"): (2, 0, Decimal("6.00"))}
    assert _totals(spark, store) == one | two | three
    assert sorted(r.dbtamt for r in V.read_version(spark, store, "debt").collect()) == [Decimal(3), Decimal(3), Decimal(5)]
    assert V.read_version(spark, store, V.REJECTS).count() == 0
    assert [r.bad_value for r in V.read_version(spark, store, V.REJECTS, 1).collect()] == ["x"]


def test_forced_ingest_keeps_nothing_that_is_gone(spark, tmp_path):
    for name, rows in (("before", FIRST), ("after", SECOND)):
        for kind, frame in _raw(spark, rows).items():
            frame.write.parquet(str(tmp_path / name / f"{EXPORT_TABLES[kind]}.parquet"))
    out = str(tmp_path / "out")
    ingest_filing_exports(spark, str(tmp_path / "before"), out)
    found = ingest_filing_exports(spark, str(tmp_path / "after"), out, force=True)
    assert {(r.period, r.accepted, r.rejected) for r in found.collect()} == {("1", 1, 0), ("3", 2, 0)}
    assert spark.read.schema("line_no long").parquet(f"{out}/quarantine").count() == 0
    assert {r.period for r in stored_typed(spark, out, "debt").collect()} == {"1", "3"}


def test_amounts_too_large_for_their_column_are_listed(spark, tmp_path):
    huge = "12345678901234567.5"
    for kind, frame in _raw(spark, [("1", "a", huge), ("1", "b", "9999999999999999.99"), ("1", "c", "x")]).items():
        frame.write.parquet(str(tmp_path / f"{EXPORT_TABLES[kind]}.parquet"))
    out = str(tmp_path / "out")
    assert {r.filerid: r.dbtamt for r in scan_debt_rows(spark, str(tmp_path), out).collect()} == {"a": None, "b": Decimal("9999999999999999.99")}
    ingest_filing_exports(spark, str(tmp_path), f"{out}/ingest")
    for folder in (out, f"{out}/ingest"):
        found = spark.read.parquet(f"{folder}/oversized_amounts").collect()
        assert [(r.filing_type, r.source_file, r.line_no, r.column, r.text) for r in found] == [("debt", "d", 0, "dbtamt", huge)]
