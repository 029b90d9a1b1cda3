"""Jobs over several periods: gaps, retention, cash flow, origins of money, spellings, layout checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.functions.dates import parse_date
from filingspark.operators import exports as X
from filingspark.operators import layouts as L
from filingspark.operators import spellings as S
from filingspark.operators import trends as TR
from filingspark.plans import annual
from filingspark.plans.inputs import accepted
from filingspark.schemas import COVER_SECTIONS
from filingspark.session import work_dir
from filingspark.sources.tables import read_export, read_table

GIFT_COLUMNS = ["filerid", "year", "section", "contributor", "state", "contamt1", "contamt2", "contamt3"]


def reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of periods in which a filer that had reported before filed nothing."""
    return TR.reporting_gaps(read_export(spark, root, "filer").select("filerid", "year", "period", "terminate"))


def donor_retention(spark: SparkSession, root: str) -> DataFrame:
    """New, returning and lapsed contributors per filer and year."""
    return TR.donor_retention(accepted(spark, root, "contrib", GIFT_COLUMNS))


def daily_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """Each filer's money in and out by day, with its running total."""
    slots = X.contribution_slots(accepted(spark, root, "contrib")).where(F.col("section").isin(*COVER_SECTIONS))
    others = [accepted(spark, root, kind, ["filerid", date, amount]).where(F.col(amount).isNotNull())
              .select("filerid", parse_date(date).alias("date"), F.col(amount).alias("amount"))
              for kind, date, amount in (("receipt", "recdate", "recamt"), ("expense", "expdate", "expamt"))]
    return TR.daily_cash_flow([slots, others[0]], others[1])


def money_origin_by_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The states that each filer's contributions first came from, traced through committees."""
    return TR.money_origins(accepted(spark, root, "contrib", GIFT_COLUMNS), annual.filer_directory(spark, root),
                            out or work_dir(spark, "money_origin_by_state"))


def contributor_identity_clusters_by_address(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Spellings of one contributor's name at the same address."""
    return S.spelling_clusters(read_table(spark, root, "contributor_cards"), out or work_dir(spark, "spelling_clusters"))


def layout_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Differences between every period's layout document and the columns that the ingest expects."""
    return L.schema_differences(read_table(spark, root, "layout_docs"))
