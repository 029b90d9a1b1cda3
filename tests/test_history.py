"""Filer attribute history: merging later periods equals rebuilding."""

import pytest
from pyspark.sql import functions as F

from filingspark.operators import history as H
from filingspark.plans import analysis, annual
from filingspark.schemas import FILER_ATTRIBUTES


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_merge_equals_full_history(spark, odd_root):
    rows = analysis._filer_history_rows(spark, odd_root)
    year = F.col("year").cast("int")
    early = H.attribute_history(rows.filter(year <= 2012))
    merged = H.merge_history(early, rows.filter(year > 2012))
    assert _rows(merged) == _rows(H.attribute_history(rows))


def test_history_job_equals_full_history(spark, small_root):
    rows = analysis._filer_history_rows(spark, small_root)
    assert _rows(analysis.filer_attribute_history(spark, small_root)) == _rows(H.attribute_history(rows))


def test_upsert_is_idempotent(spark, odd_root):
    rows = analysis._filer_history_rows(spark, odd_root)
    entries = H.directory_candidates(rows)
    once = H.upsert_directory(None, entries)
    twice = H.upsert_directory(once, entries)
    assert _rows(once) == _rows(twice)
    want = _rows(annual.filer_directory(spark, odd_root))
    assert _rows(once.select("filerid", *FILER_ATTRIBUTES)) == want


@pytest.mark.parametrize("order", [["early", "late"], ["late", "early", "late"], ["all", "late"]])
def test_stored_tables_keep_what_earlier_exports_held(spark, odd_root, tmp_path, order):
    rows = spark.read.parquet(f"{odd_root}/filer_rows.parquet")
    late = F.coalesce(F.col("year").try_cast("int") > 2012, F.lit(False))
    for name, part in (("early", ~late), ("late", late), ("all", F.lit(True))):
        rows.filter(part).write.parquet(str(tmp_path / name / "filer_rows.parquet"))
    for job in (analysis.filer_directory_upsert, analysis.filer_attribute_history):
        for name in order:
            found = job(spark, str(tmp_path / name), str(tmp_path / "out"))
        assert sorted(map(str, found.collect())) == sorted(map(str, job(spark, odd_root).collect()))
