"""Jobs that follow filers and contributors over time, and money over committees."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingspark.functions.money import money_sum, null_sum
from filingspark.functions.text import has_filer_id, name_key, numeric_order
from filingspark.operators.joins import small_side
from filingspark.schemas import AMOUNT_COLUMNS, COVER_SECTIONS, MONEY
from filingspark.sources.sinks import store

# Shares that move by less than this in a pass have settled.
SETTLED = 1e-9
PASSES_PER_WRITE = 4


def section_gifts(contrib: DataFrame) -> DataFrame:
    """Accepted contribution rows of the cover page's sections with a positive row ``total``."""
    return (contrib.where(F.col("section").isin(*COVER_SECTIONS)).withColumn("total", null_sum(*AMOUNT_COLUMNS["contrib"])).where("total > 0"))


def reporting_gaps(filer: DataFrame) -> DataFrame:
    """Runs of calendar periods without a report of a filer that had reported before and not terminated.

    The calendar is every period in which any filer reported, so all filers are measured alike.
    """
    periods = filer.select("year", "period").distinct()
    order = Window.orderBy(numeric_order("year"), numeric_order("period"), "year", "period")
    calendar = periods.withColumn("at", F.row_number().over(order))
    last = calendar.agg(F.max("at")).first()[0] or 0
    calendar = small_side(calendar)
    reports = (filer.where(has_filer_id()).groupBy("filerid", "year", "period")
               .agg(F.max(F.coalesce(F.col("terminate") == "Y", F.lit(False))).alias("ended"))
               .join(calendar, ["year", "period"]).select("filerid", "at", "ended"))
    following = F.lead("at").over(Window.partitionBy("filerid").orderBy("at"))
    gaps = (reports.withColumn("next", following).where(~F.col("ended") & (F.coalesce("next", F.lit(last + 1)) > F.col("at") + 1))
            .select("filerid", (F.col("at") + 1).alias("low"), (F.coalesce("next", F.lit(last + 1)) - 1).alias("high"), F.col("next").isNull().alias("is_open")))
    return (gaps.join(calendar.toDF("from_year", "from_period", "low"), "low").join(calendar.toDF("to_year", "to_period", "high"), "high")
            .select("filerid", "from_year", "from_period", "to_year", "to_period",
                    (F.col("high") - F.col("low") + 1).cast("long").alias("n_missed"), "is_open"))


def donor_retention(contrib: DataFrame) -> DataFrame:
    """New, returning and lapsed contributors of every filer and year in which it received gifts."""
    given = (section_gifts(contrib).where("contributor IS NOT NULL")
             .groupBy("filerid", "year", name_key("contributor").alias("giver")).agg(F.sum("total").alias("total")))
    active = given.select("filerid", "year").distinct().withColumn(
        "turn", F.row_number().over(Window.partitionBy("filerid").orderBy(numeric_order("year"), "year")))
    own = Window.partitionBy("filerid", "giver").orderBy("turn")
    turns = given.join(active, ["filerid", "year"]).select(
        "filerid", "year", "turn", "total", F.lag("turn").over(own).isNull().alias("is_new"),
        F.coalesce(F.lead("turn").over(own) > F.col("turn") + 1, F.lit(True)).alias("leaves"))
    years = turns.groupBy("filerid", "year", "turn").agg(
        F.count("*").alias("n_contributors"), F.count_if("is_new").alias("n_new"), F.count_if("leaves").alias("_leave"),
        money_sum("total").alias("total"), F.coalesce(money_sum(F.when(F.col("is_new"), F.col("total"))), F.lit(0).cast(MONEY)).alias("new_total"))
    lapsed = F.coalesce(F.lag("_leave").over(Window.partitionBy("filerid").orderBy("turn")), F.lit(0)).cast("long")
    return years.select("filerid", "year", "n_contributors", "n_new", (F.col("n_contributors") - F.col("n_new")).alias("n_returning"),
                        lapsed.alias("n_lapsed"), "total", "new_total")


def daily_cash_flow(money_in: list[DataFrame], money_out: DataFrame) -> DataFrame:
    """Money in and out per filer and day, and what has come together since its first day.

    Inputs have (filerid, date, amount).  They are added up per day before the running total, so a
    busy filer has no more rows than days.  Amounts without a date form one row without a total.
    """
    zero = F.lit(0).cast(MONEY)
    entries = reduce(DataFrame.unionByName, [f.select("filerid", "date", F.col("amount").alias("income"), zero.alias("spent")) for f in money_in])
    entries = entries.unionByName(money_out.select("filerid", "date", zero.alias("income"), F.col("amount").alias("spent")))
    days = entries.groupBy("filerid", "date").agg(money_sum("income").alias("money_in"), money_sum("spent").alias("money_out"), F.count("*").alias("n_entries"))
    # The undated row comes first, on its own.
    order = Window.partitionBy("filerid", F.col("date").isNull()).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("net_to_date", F.when(F.col("date").isNotNull(), F.sum(F.col("money_in") - F.col("money_out")).over(order)).cast(MONEY))


def money_origins(contrib: DataFrame, directory: DataFrame, folder: str, least_share: float = 0.001) -> DataFrame:
    """(filerid, state, share): where the money of each filer's contributions first came from.

    Gifts of committees (sections IA and IC) that received gifts themselves are traced on to their
    own givers.  All filers' mixes are worked out together: each pass lets the shares known so far
    flow one step further, until none moves.  Money that only circles has no origin, so shares may
    add up to less than 1.  Passes are stored below ``folder``.
    """
    spark = contrib.sparkSession
    gifts = section_gifts(contrib).select("filerid", "total", F.col("section").isin("IA", "IC").alias("passed"), name_key("contributor").alias("giver"),
                                          F.coalesce(F.nullif(F.upper(F.trim("state")), F.lit("")), F.lit("UNKNOWN")).alias("state"))
    gifts = gifts.groupBy("filerid", "passed", "giver", "state").agg(F.sum("total").cast("double").alias("total"))
    received = gifts.select("filerid").distinct()
    committees = directory.where("filername IS NOT NULL").join(received, "filerid", "left_semi").select(name_key("filername").alias("giver"), "filerid")
    # The least filer of a name, and the next one for gifts to that filer itself.
    # The least filer of a name, and the next one for gifts to that filer itself.
    place = F.row_number().over(Window.partitionBy("giver").orderBy("filerid"))
    committees = committees.withColumn("place", place).where("place <= 2").groupBy("giver").agg(
        F.min("filerid").alias("least"), F.max(F.when(F.col("place") == 2, F.col("filerid"))).alias("next"))
    source = F.when(F.col("passed"), F.when(F.col("least") != F.col("filerid"), F.col("least")).otherwise(F.col("next")))
    gifts = gifts.join(committees, "giver", "left").select("filerid", "state", "total", source.alias("source"))
    whole = gifts.groupBy("filerid").agg(F.sum("total").alias("_whole"))
    gifts = store(gifts.join(whole, "filerid").select("filerid", "state", "source", (F.col("total") / F.col("_whole")).alias("part")), f"{folder}/gifts")
    own = store(gifts.where("source IS NULL").groupBy("filerid", "state").agg(F.sum("part").alias("share")), f"{folder}/own")
    flows = store(gifts.where("source IS NOT NULL").groupBy("filerid", "source").agg(F.sum("part").alias("part")), f"{folder}/flows")
    # Only the shares of committees whose money is passed on are needed to go on.
    sources = small_side(flows.select(F.col("source").alias("filerid")).distinct())

    def step(mix: DataFrame) -> DataFrame:
        through = flows.join(mix.toDF("source", "state", "share"), "source").select("filerid", "state", (F.col("part") * F.col("share")).alias("share"))
        return own.unionByName(through).groupBy("filerid", "state").agg(F.sum("share").alias("share"))

    mix, number, moved = own.join(sources, "filerid", "left_semi"), 0, flows.limit(1).count() > 0
    while moved:
        new = mix
        for _ in range(PASSES_PER_WRITE):
            new = step(new).join(sources, "filerid", "left_semi")
        new = store(new, f"{folder}/mix_{number}")
        change = new.join(mix.toDF("filerid", "state", "before"), ["filerid", "state"], "left").agg(
            F.max(F.col("share") - F.coalesce("before", F.lit(0.0)))).first()[0]
        mix, number, moved = new, number + 1, (change or 0) > SETTLED
    return step(mix).where(F.col("share") >= least_share)
