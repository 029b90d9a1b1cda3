"""Jobs that store tables: re-runs, skips and round trips."""

import json
import tempfile

from pyspark.sql import functions as F

from filingspark.operators.documents import SUMMARY_DOC_SCHEMA, record_documents, roundtrip_flags, summary_cells_of, summary_documents
from filingspark.plans import cover, documents, exports
from filingspark.plans.inputs import accepted
from filingspark.schemas import EXPORT_TABLES
from filingspark.sources.sinks import read_stored
from tests.conftest import data_root


def _fresh_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_ingest_rebuilds_a_period_lost_half_way(spark, small_root):
    out = _fresh_dir()
    full = _rows(exports.ingest_filing_exports(spark, small_root, out))
    # Forget one period of the ledger, as if the run had stopped before recording it.
    ledger = read_stored(spark, f"{out}/_ingested", exports.COUNTS_SCHEMA)
    some = ledger.select("year", "period").first()
    kept = ledger.filter(~((F.col("year") == some.year) & (F.col("period") == some.period)))
    kept.write.mode("overwrite").parquet(f"{out}/_ingested_kept")
    (read_stored(spark, f"{out}/_ingested_kept", exports.COUNTS_SCHEMA)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("filing_type", "year", "period").parquet(f"{out}/_ingested"))
    before = exports.stored_typed(spark, out, "expense").count()
    assert _rows(exports.ingest_filing_exports(spark, small_root, out)) == full
    assert exports.stored_typed(spark, out, "expense").count() == before


def test_pending_periods_after_building(spark, small_root):
    pending = exports.pending_periods(spark, small_root)
    assert pending.count() > 0
    assert exports.pending_periods(spark, small_root, built=pending).count() == 0
    assert exports.pending_periods(spark, small_root, built=pending, force=True).count() == pending.count()


def test_compaction_skips_built_periods(spark, small_root):
    out = _fresh_dir()
    first = _rows(exports.period_compaction(spark, small_root, out))
    assert _rows(exports.period_compaction(spark, small_root, out)) == first
    assert _rows(exports.period_compaction(spark, small_root, out, force=True)) == first


def test_documents_read_back_unchanged(spark, odd_root):
    for job in (documents.filer_json_documents, documents.summary_json_documents):
        flags = {r.roundtrip_equal for r in job(spark, odd_root).collect()}
        assert flags == {True}


def test_each_group_is_one_json_array(spark, tmp_path):
    # Made-up rows: a group of 150,000 records, small ones and groups without a year or period.
    key = F.when(F.col("id") < 150_000, F.lit(0)).otherwise(F.col("id") % 7)
    year = F.when(key == 5, F.lit(None)).when(key == 6, F.lit("")).otherwise(F.lit("2014"))
    rows = spark.range(0, 150_300, 1, 6).select(
        year.alias("year"), F.when(key != 4, F.lit("1")).alias("period"), F.concat(F.lit("f"), F.least(key, F.lit(5))).alias("filerid"),
        F.concat(F.lit('],[{"\n'), "id").alias("expname"), F.lit("1.50").alias("expamt"))
    whole = spark.read.parquet(f"{data_root('sf0.001')}/expense_rows.parquet").limit(0)
    rows = whole.unionByName(rows, allowMissingColumns=True)
    for kind, table in EXPORT_TABLES.items():
        part = rows if kind == "expense" else spark.read.parquet(f"{data_root('sf0.001')}/{table}.parquet").limit(5)
        part.write.parquet(str(tmp_path / f"{table}.parquet"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        found = documents.filer_json_documents(spark, str(tmp_path), str(tmp_path / "out")).collect()
    finally:
        spark.conf.unset(merging)
    assert all(r.roundtrip_equal for r in found)
    groups, files = [], 0
    for folder in sorted((tmp_path / "out" / "expense").glob("year=*/period=*")):
        parts = sorted(folder.glob("part-*"))
        files = max(files, len(parts))
        text, at = "".join(p.read_text() for p in parts), 0
        while at < len(text):
            records, at = json.JSONDecoder().raw_decode(text, at)
            at += 1
            assert len({(r["year"], r["period"], r["filerid"]) for r in records}) == 1
            groups.append((records[0]["filerid"], len(records)))
    assert files > 1
    assert sorted(groups) == sorted((r.filerid, r.n_records) for r in found if r.filing_type == "expense")


def test_records_are_shuffled_once(spark, small_root):
    none = spark.createDataFrame([], "year string, period string, filerid string, _first long, _last long")
    plan = record_documents(accepted(spark, small_root, "expense"), none)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan


def test_repeated_cells_are_stored_and_read_back(spark):
    # Made-up cells: a label that appears twice and a metric that appears twice.
    rows = [("f1", "2014", "1", "total", 5), ("f1", "2014", "1", "total", 7), ("f1", "2014", "1", "total", None),
            ("f1", "2014", "2", "total", 9), ("f2", "2014", "1", "total", 1)]
    cells = spark.createDataFrame(rows, "filer_id string, year string, label string, metric string, value int")
    cells = cells.withColumn("value", F.col("value").cast("decimal(18,2)"))
    path = f"{_fresh_dir()}/documents"
    summary_documents(cells).write.option("ignoreNullFields", "false").json(path)
    stored = spark.read.schema(SUMMARY_DOC_SCHEMA).json(path)
    assert {r.filer_id: (len(r.doc), len(r.repeats)) for r in stored.collect()} == {"f1": (2, 2), "f2": (1, 0)}
    same = roundtrip_flags(cells, summary_cells_of(stored), ["filer_id", "year"], cells.columns)
    assert _rows(same) == [("f1", "2014", 4, True), ("f2", "2014", 1, True)]


def test_stored_filer_tables_hold_whole_filer_rows(spark, odd_root):
    out = _fresh_dir()
    listed = {r.table_name: r.n_rows for r in cover.report_set_tables(spark, odd_root, out).collect()}
    assert len(listed) == 13
    filer = accepted(spark, odd_root, "filer").join(cover.complete_periods(spark, odd_root), ["year", "period"], "left_semi")
    keys = ["year", "period", "filerid"]
    want = filer.select(*accepted(spark, odd_root, "filer").columns)
    for name, job in (("total_monetary_contrib_and_receipt", cover.monetary_receipts_total),
                      ("total_funds_available", cover.funds_available), ("ending_cash_balance", cover.ending_cash_balance)):
        stored = read_stored(spark, f"{out}/report/{name}", spark.read.parquet(f"{out}/report/{name}").schema)
        stored = stored.withColumns({c: F.col(c).cast("string") for c in keys})
        assert stored.count() == listed[name] == want.count() > 0
        assert stored.select(*want.columns).exceptAll(want).isEmpty()
        amounts = job(spark, odd_root)
        assert stored.select(*amounts.columns).exceptAll(amounts).isEmpty()
