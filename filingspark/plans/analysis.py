"""Analyses over the typed exports: givers, payees, states, parties,
activity, amendments, attribute history and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.functions.money import money_sum
from filingspark.functions.text import name_key, numeric_order
from filingspark.operators import contributions as CT
from filingspark.operators import cover as C
from filingspark.operators import exports as X
from filingspark.operators import history as H
from filingspark.operators.codes import code_names
from filingspark.plans import annual, cover
from filingspark.plans.inputs import accepted, complete
from filingspark.session import work_dir
from filingspark.sources.sinks import merge_path, merges, write_merge
from filingspark.sources.tables import read_table
from filingspark.schemas import FILER_ATTRIBUTES

CONTRIB_COLS = ["filerid", "year", "period", "section", "contributor", "state", "ename",
                "source_file", "line_no", "contamt1", "contamt2", "contamt3"]


def _contrib(spark: SparkSession, root: str) -> DataFrame:
    return accepted(spark, root, "contrib", CONTRIB_COLS)


def top_contributors_per_filer(spark: SparkSession, root: str) -> DataFrame:
    """Ten largest givers per filer and year."""
    return CT.top_contributors(_contrib(spark, root))


def employer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Contributions per year and employer."""
    return CT.employer_totals(_contrib(spark, root))


def out_of_state_share(spark: SparkSession, root: str, home_state: str = "PA") -> DataFrame:
    """Out-of-state share of contribution money per filer and year."""
    return CT.out_of_state_share(_contrib(spark, root), home_state)


def contributions_by_party_county(spark: SparkSession, root: str) -> DataFrame:
    """Contribution totals per year by recipient party and county."""
    codes = read_table(spark, root, "code_lists")
    return CT.party_county_totals(_contrib(spark, root), annual.filer_directory(spark, root),
                                  code_names(codes, "parties"), code_names(codes, "counties"))


def expense_payee_totals(spark: SparkSession, root: str) -> DataFrame:
    """Spending per filer, year and payee."""
    return CT.payee_totals(accepted(spark, root, "expense", ["filerid", "year", "expname", "expamt"]))


def filer_activity_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Periods, contributions and expenses per filer and year."""
    return CT.filer_activity(
        accepted(spark, root, "filer", ["filerid", "year", "period"]),
        accepted(spark, root, "contrib", ["filerid", "year", "period", "contamt1", "contamt2", "contamt3"]),
        accepted(spark, root, "expense", ["filerid", "year", "period", "expamt"]))


def section_band_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Contributions filed under a section whose dollar band they miss."""
    return CT.section_band_mismatch(_contrib(spark, root))


def approx_distinct_contributors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct contributors per filer and year."""
    return CT.approx_distinct_contributors(_contrib(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of single contribution amounts per section."""
    return CT.amount_quantiles(X.contribution_slots(accepted(spark, root, "contrib")))


def amended_filings_latest(spark: SparkSession, root: str) -> DataFrame:
    """The filer row standing after amendments, per filer and period."""
    keep = ["year", "period", "filerid", "ammend", "beginning", "monetary", "inkind",
            "source_file", "line_no"]
    return H.amended_latest(accepted(spark, root, "filer", keep))


def _filer_history_rows(spark: SparkSession, root: str) -> DataFrame:
    return accepted(spark, root, "filer",
                    ["filerid", "year", "period", "source_file", "line_no", *FILER_ATTRIBUTES])


def filer_attribute_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Versions of each filer's attributes, kept current as periods arrive.

    ``out/history`` holds the filer rows merged so far and the versions made
    from them, in one folder per merge.  A merge takes the rows that are not
    stored yet, numbers the versions of their filers and appends those that
    are new or have changed, such as an open version that has ended.  Closed
    versions stay as written unless a row of an earlier period arrives late.
    """
    out = out or work_dir(spark, "filer_attribute_history")
    rows_at, versions_at = f"{out}/history/rows", f"{out}/history/versions"
    # A merge counts once its versions are written, which are the last to be.
    done = [n for n, whole in merges(spark, versions_at).items() if whole]
    number = max(merges(spark, rows_at), default=-1) + 1
    rows = _filer_history_rows(spark, root)
    if done:
        seen = spark.read.schema(rows.schema).parquet(*[merge_path(rows_at, n) for n in done])
        write_merge(rows.subtract(seen), rows_at, number)
    else:
        write_merge(rows, rows_at, number)
    new = spark.read.schema(rows.schema).parquet(merge_path(rows_at, number))
    if done:
        touched = new.select("filerid").distinct()
        versions = H.attribute_history(seen.join(touched, "filerid", "left_semi").select(*new.columns)
                                       .unionByName(new))
        stored = spark.read.parquet(*[merge_path(versions_at, n) for n in done])
        versions = versions.subtract(H.latest_versions(stored).select(*versions.columns))
    else:
        versions = H.attribute_history(new)
    write_merge(versions.withColumn("merge", F.lit(number)), versions_at, number)
    stored = spark.read.parquet(*[merge_path(versions_at, n) for n in [*done, number]])
    return H.latest_versions(stored).select(*versions.columns)


def filer_directory_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The filer directory stored in ``out`` after merging the export's filer
    rows into it; every merge writes a new version of the table."""
    out = out or work_dir(spark, "filer_directory_upsert")
    folder = f"{out}/directory"
    found = merges(spark, folder)
    latest = max((n for n, whole in found.items() if whole), default=None)
    stored = None if latest is None else spark.read.parquet(merge_path(folder, latest))
    number = max(found, default=-1) + 1
    merged = H.upsert_directory(stored, H.directory_candidates(_filer_history_rows(spark, root)))
    write_merge(merged, folder, number)
    return (spark.read.schema(merged.schema).parquet(merge_path(folder, number))
            .select("filerid", *FILER_ATTRIBUTES, "last_year", "last_period"))


def balance_continuity(spark: SparkSession, root: str) -> DataFrame:
    """Amount brought forward against the previous report's ending balance."""
    t = cover._inputs(spark, root)
    totals = C.key_totals(C.stacked_measures(t["filer"], t["contrib"], t["receipt"], t["expense"]))
    per_key = C.with_boxes(C.gate(totals, complete(spark, root))).filter(F.col("n_filer") > 0)
    from pyspark.sql import Window
    w = Window.partitionBy("filerid").orderBy(numeric_order("year"), numeric_order("period"),
                                              "year", "period")
    prev = (per_key.select("filerid", "year", "period", "amt_brought_fwd", "ending_cash_bal",
                           F.lag("year").over(w).alias("prev_year"),
                           F.lag("period").over(w).alias("prev_period"),
                           F.lag("ending_cash_bal").over(w).alias("prev_ending"))
            .filter(F.col("prev_year").isNotNull()))
    diff = (F.col("amt_brought_fwd") - F.col("prev_ending")).cast("decimal(18,2)")
    return prev.select("filerid", "year", "period", "prev_year", "prev_period", "prev_ending",
                       F.col("amt_brought_fwd").alias("brought_fwd"), diff.alias("diff"),
                       (diff == 0).alias("matches"))


def cover_vs_summary_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Expenditures rebuilt from itemised rows against the summary page totals."""
    cover_exp = (cover.expenditures(spark, root).groupBy("filerid", "year")
                 .agg(money_sum("total_exp").alias("cover_exp")))
    summary = (annual.annual_summary_pivot(spark, root)
               .select(F.col("filer_id").alias("filerid"), "year",
                       F.col("total_expenditures").alias("summary_exp")))
    joined = cover_exp.join(summary, ["filerid", "year"], "full_outer")
    return joined.select("filerid", "year", "cover_exp", "summary_exp",
                         (F.col("cover_exp") - F.col("summary_exp")).cast("decimal(18,2)").alias("diff"))


def contributor_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Contributor records grouped into likely persons."""
    keep = ["filerid", "contributor", "zipcode", "ename"]
    return CT.identity_clusters(accepted(spark, root, "contrib", keep), work_dir(spark, "contributor_identity_clusters"))


def committee_transfer_components(spark: SparkSession, root: str) -> DataFrame:
    """Filers connected by committee-to-committee contributions."""
    return CT.transfer_components(accepted(spark, root, "contrib", ["filerid", "section", "contributor"]),
                                  annual.filer_directory(spark, root))


def _section_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    keep = ["year", "period", "filerid", "section", "contributor", "ename", "occupation",
            "source_file", "line_no", "contamt1", "contamt2", "contamt3"]
    contrib = accepted(spark, root, "contrib", keep)
    names = (annual.filer_directory(spark, root).filter(F.col("filername").isNotNull())
             .select(name_key("filername").alias("key")).distinct())
    codes = read_table(spark, root, "code_lists")
    sections = (codes.filter(F.col("list_name") == "report_sections").select("code")
                .unionByName(spark.createDataFrame([("ID",)], "code string")).distinct())
    return contrib, names, sections


def section_code_inference(spark: SparkSession, root: str) -> DataFrame:
    """Proposed sections for contribution rows with a missing or malformed
    code, learnt from the correctly coded rows.

    Valid codes are the listed report sections plus ID, which filings use
    although the list omits it.
    """
    contrib, names, sections = _section_inputs(spark, root)
    return CT.infer_sections(contrib, names, sections)
