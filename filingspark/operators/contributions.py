"""Who gives, how much, from where: analyses of itemised contributions
and expenditures."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark.functions.money import money_sum, null_sum
from filingspark.functions.text import name_key, strip_ws
from filingspark.operators.joins import small_side
from filingspark.schemas import COVER_SECTIONS, MONEY
from filingspark.sources.sinks import store


def row_total() -> Column:
    """Null-skipping sum of a contribution row's three amount slots."""
    return null_sum("contamt1", "contamt2", "contamt3").cast(MONEY)


def cover_section_rows(contrib: DataFrame) -> DataFrame:
    """Rows filed under sections IA-ID (exact text), with their row total."""
    return (contrib.filter(F.col("section").isin(COVER_SECTIONS))
            .withColumn("row_total", row_total()))


def top_contributors(contrib: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest givers per filer and year, by name key.

    The rank filter lets Spark keep only the top rows of each group before
    the shuffle, so a filer with a huge donor list costs little more.
    """
    rows = (cover_section_rows(contrib)
            .filter(F.col("contributor").isNotNull() & F.col("row_total").isNotNull())
            .withColumn("contributor_key", name_key("contributor")))
    per_giver = (rows.groupBy("filerid", "year", "contributor_key")
                 .agg(money_sum("row_total").alias("total"), F.count(F.lit(1)).alias("n_rows")))
    w = Window.partitionBy("filerid", "year").orderBy(F.col("total").desc(), F.col("contributor_key"))
    return (per_giver.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("filerid", "year", F.col("rank").cast("int"), "contributor_key", "total", "n_rows"))


def employer_totals(contrib: DataFrame) -> DataFrame:
    """Contribution totals per year and employer, with distinct givers and
    recipients."""
    rows = (contrib.withColumn("row_total", row_total())
            .filter(F.col("ename").isNotNull() & F.col("row_total").isNotNull()))
    return (rows.groupBy("year", name_key("ename").alias("employer_key"))
            .agg(money_sum("row_total").alias("total"),
                 F.count_distinct(name_key("contributor")).alias("n_contributors"),
                 F.count_distinct("filerid").alias("n_filers")))


def out_of_state_share(contrib: DataFrame, home_state: str = "PA") -> DataFrame:
    """Per filer and year: contribution money from home, out of state and
    unknown states, and the out-of-state share."""
    rows = cover_section_rows(contrib).filter(F.col("row_total").isNotNull())
    state = F.upper(strip_ws("state"))
    known = F.col("state").isNotNull() & (state != "")
    home = known & (state == home_state)
    out = known & (state != home_state)

    def part(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("row_total"))), F.lit(0)).cast(MONEY)

    agg = rows.groupBy("filerid", "year").agg(
        part(F.lit(True)).alias("total"), part(home).alias("home_total"),
        part(out).alias("out_total"), part(~known).alias("unknown_total"))
    share = F.when(F.col("total") != 0,
                   F.col("out_total").cast("double") / F.col("total").cast("double"))
    return agg.withColumn("out_share", share)


def party_county_totals(contrib: DataFrame, directory: DataFrame, parties: DataFrame,
                        counties: DataFrame) -> DataFrame:
    """Contribution totals per year by the recipient's party and county.

    Contributions are summed per filer and year before the join, so the
    join carries one row per filer-year however busy the filer is.
    """
    per_filer = (cover_section_rows(contrib).groupBy("year", "filerid")
                 .agg(money_sum("row_total").alias("total")))
    attrs = directory.select("filerid", "party", "county")
    party_names = parties.select(F.col("code").alias("party"), F.col("name").alias("party_name"))
    county_names = counties.select(F.col("code").alias("county"), F.col("name").alias("county_name"))
    grouped = (per_filer.join(attrs, "filerid", "left")
               .groupBy("year", "party", "county")
               .agg(money_sum("total").alias("total"), F.count(F.lit(1)).alias("n_filers")))
    return (grouped.join(small_side(party_names), "party", "left")
            .join(small_side(county_names), "county", "left")
            .select("year", "party", "party_name", "county", "county_name", "total", "n_filers"))


def payee_totals(expense: DataFrame) -> DataFrame:
    """Expenditure totals per filer, year and payee, with each payee's share
    of the filer-year's spending."""
    rows = expense.filter(F.col("expname").isNotNull() & F.col("expamt").isNotNull())
    per_payee = (rows.groupBy("filerid", "year", name_key("expname").alias("payee_key"))
                 .agg(money_sum("expamt").alias("total"), F.count(F.lit(1)).alias("n_rows")))
    per_year = (per_payee.groupBy("filerid", "year")
                .agg(F.sum("total").alias("_year_total")))
    share = F.when(F.col("_year_total") != 0,
                   F.col("total").cast("double") / F.col("_year_total").cast("double"))
    return (per_payee.join(per_year, ["filerid", "year"])
            .select("filerid", "year", "payee_key", "total", "n_rows", share.alias("share")))


def filer_activity(filer: DataFrame, contrib: DataFrame, expense: DataFrame) -> DataFrame:
    """Per filer and year: periods reported, contributions and expenses listed."""
    def narrow(df: DataFrame, src: str, amount: Column) -> DataFrame:
        return df.select("filerid", "year", "period", F.lit(src).alias("src"),
                         amount.cast(MONEY).alias("amount"))

    rows = (narrow(filer, "filer", F.lit(None))
            .unionByName(narrow(contrib, "contrib", row_total()))
            .unionByName(narrow(expense, "expense", F.col("expamt"))))
    src = F.col("src")
    return rows.groupBy("filerid", "year").agg(
        F.count_distinct(F.when(src == "filer", F.col("period"))).alias("n_periods"),
        F.count(F.when(src == "contrib", F.lit(1))).alias("n_contrib"),
        money_sum(F.when(src == "contrib", F.col("amount"))).alias("contrib_total"),
        F.count(F.when(src == "expense", F.lit(1))).alias("n_expense"),
        money_sum(F.when(src == "expense", F.col("amount"))).alias("expense_total"))


# Dollar band each cover section is filed under: (expected band, low, high);
# low is exclusive, high inclusive, None unbounded.
SECTION_BANDS = {"IA": ("50_to_250", 50, 250), "IB": ("50_to_250", 50, 250),
                 "IC": ("over_250", 250, None), "ID": ("over_250", 250, None)}


def section_band_mismatch(contrib: DataFrame) -> DataFrame:
    """Contribution rows whose total lies outside their section's band."""
    rows = cover_section_rows(contrib).filter(F.col("row_total").isNotNull())
    expected = F.when(F.col("section").isin("IA", "IB"), F.lit("50_to_250")).otherwise(F.lit("over_250"))
    amount = F.col("row_total")
    inside = F.when(F.col("section").isin("IA", "IB"), (amount > 50) & (amount <= 250)) \
        .otherwise(amount > 250)
    return (rows.filter(~inside)
            .select("year", "period", "filerid", "section", "source_file", "line_no",
                    "row_total", expected.alias("expected")))


def approx_distinct_contributors(contrib: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct contributors per filer and year (HyperLogLog sketches
    with relative standard deviation ``rsd``); the row count is exact.

    A sketch grows with what it has seen, so the many filers with few
    contributors take little memory.
    """
    key = F.when(F.col("contributor").isNotNull(), name_key("contributor"))
    registers = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)  # as a power of two
    return (contrib.groupBy("filerid", "year")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, registers)).cast("double").alias("estimate"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count(key).alias("_named"))
            .filter(F.col("_named") > 0).drop("_named"))


QUANTILES = [0.5, 0.9, 0.99]


def amount_quantiles(slots: DataFrame, quantiles: list[float] | None = None,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of single slot amounts per section (rank error
    at most 1/accuracy of the group size); the count is exact."""
    qs = quantiles or QUANTILES
    agg = (slots.groupBy("section")
           .agg(F.percentile_approx("amount", qs, accuracy).alias("_values"),
                F.count(F.lit(1)).alias("n")))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("value"))
    return (agg.select("section", "n", F.inline(pairs))
            .select("section", F.col("q").cast("double"), F.col("value").cast(MONEY), "n"))


def identity_clusters(contrib: DataFrame, folder: str) -> DataFrame:
    """Clusters of contributor records that likely denote one person.

    A node is a (name key, five-digit ZIP) pair.  Nodes of the same name are
    linked when rows of each name the same employer; each is linked to the
    least ZIP of its (name, employer), so a common employer never expands
    into all pairs of its employees' ZIP codes.  Nodes without links, by far
    the most, are clusters of their own and stay out of the graph.  The links
    are stored below ``folder``.
    """
    from filingspark.operators.graph import connected_components

    rows = (contrib.filter(F.col("contributor").isNotNull())
            .select(name_key("contributor").alias("name_key"),
                    F.coalesce(F.substring(strip_ws("zipcode"), 1, 5), F.lit("")).alias("zip5"),
                    F.when(F.col("ename").isNotNull(), name_key("ename")).alias("employer_key")))
    nodes = rows.groupBy("name_key", "zip5").agg(F.count(F.lit(1)).alias("n_rows"))
    shared = (rows.filter(F.col("employer_key").isNotNull())
              .groupBy("name_key", "employer_key").agg(F.collect_set("zip5").alias("zips"))
              .filter(F.size("zips") > 1)
              .select("name_key", F.array_min("zips").alias("least"), F.explode("zips").alias("zip5")))

    def node(part: str) -> Column:
        return F.struct(F.col("name_key").alias("name"), F.col(part).alias("part"))

    links = store(shared.select(node("zip5").alias("src"), node("least").alias("dst")).distinct(), f"{folder}/links")
    # The least ZIP is linked to itself, so every linked node is a source.
    labels = links.select(F.col("src").alias("vertex"), F.concat_ws("|", "src.name", "src.part").alias("label")).distinct()
    comp = connected_components(links, labels).select(
        F.col("vertex.name").alias("name_key"), F.col("vertex.part").alias("zip5"), F.col("label").alias("cluster"))
    return (nodes.join(comp, ["name_key", "zip5"], "left")
            .select("name_key", "zip5", F.coalesce("cluster", F.concat_ws("|", "name_key", "zip5")).alias("cluster"), "n_rows"))


def transfer_components(contrib: DataFrame, directory: DataFrame) -> DataFrame:
    """Groups of filers linked by committee-to-committee contributions.

    Recipient R and filer F are linked when R has a section IA or IC row
    whose contributor name key equals F's filer-name key, F other than R.
    Each name key becomes a relay vertex joined to its recipients and its
    same-named filers, which connects exactly the linked filers as long as
    the key involves at least two distinct filers; a key whose only filer
    is also its only recipient links nobody and is left out.
    """
    from filingspark.operators.graph import connected_components

    gifts = (contrib.filter(F.col("section").isin("IA", "IC") & F.col("contributor").isNotNull())
             .select("filerid", name_key("contributor").alias("key"), F.lit("r").alias("role")))
    names = (directory.filter(F.col("filername").isNotNull())
             .select("filerid", name_key("filername").alias("key"), F.lit("f").alias("role")))
    links = gifts.unionByName(names).distinct()
    keys = (links.groupBy("key")
            .agg(F.count_distinct("filerid").alias("n_filers"),
                 F.count(F.when(F.col("role") == "r", 1)).alias("n_r"),
                 F.count(F.when(F.col("role") == "f", 1)).alias("n_f"))
            .filter((F.col("n_r") > 0) & (F.col("n_f") > 0) & (F.col("n_filers") > 1))
            .select("key"))
    used = links.join(keys, "key", "left_semi").select("filerid", "key").distinct()
    filer_v = F.struct(F.lit("f").alias("kind"), F.col("filerid").alias("id"))
    key_v = F.struct(F.lit("k").alias("kind"), F.col("key").alias("id"))
    edges = used.select(filer_v.alias("src"), key_v.alias("dst"))
    labels = (used.select(filer_v.alias("vertex"), F.col("filerid").alias("label"))
              .unionByName(used.select(key_v.alias("vertex"), F.lit(None).cast("string").alias("label")))
              .distinct())
    comp = (connected_components(edges, labels).filter(F.col("vertex.kind") == "f")
            .select(F.col("vertex.id").alias("filerid"), F.col("label").alias("component")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("filerid", "component", "size")


def _band(total: Column) -> Column:
    return (F.when(total.isNull(), F.lit("none")).when(total <= 50, F.lit("le_50"))
            .when(total <= 250, F.lit("50_to_250")).otherwise(F.lit("over_250")))


def section_features(contrib: DataFrame, committee_names: DataFrame) -> DataFrame:
    """Contribution rows with the features the section model uses: the row
    total's dollar band, whether employer and occupation are given, and
    whether the contributor's name is a filer's name (a committee)."""
    names = committee_names.select(F.col("key").alias("_ckey"), F.lit(True).alias("is_committee"))
    return (contrib.withColumn("band", _band(row_total()))
            .withColumn("has_employer", F.col("ename").isNotNull())
            .withColumn("has_occupation", F.col("occupation").isNotNull())
            .withColumn("_ckey", name_key("contributor"))
            .join(names, "_ckey", "left")
            .withColumn("is_committee", F.coalesce("is_committee", F.lit(False)))
            .drop("_ckey"))


FEATURES = ["band", "has_employer", "has_occupation", "is_committee"]


def section_model(training: DataFrame) -> DataFrame:
    """Most frequent section per feature combination, with its share."""
    counts = training.groupBy(*FEATURES, "section").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(*FEATURES).agg(
        F.max_by("section", F.struct("n", F.col("section"))).alias("proposed_section"),
        F.max("n").alias("_top"), F.sum("n").alias("_all"))
    return best.select(*FEATURES, "proposed_section",
                       (F.col("_top") / F.col("_all")).alias("confidence"))


def infer_sections(contrib: DataFrame, committee_names: DataFrame, valid_codes: DataFrame) -> DataFrame:
    """Proposed sections for rows whose code is missing or malformed.

    A code that becomes valid once trimmed and upper-cased is proposed as
    such; otherwise the most frequent section among correctly coded rows
    with the same features is proposed, with its share as confidence.
    """
    codes = valid_codes.select(F.col("code").alias("_norm")).distinct()
    feats = section_features(contrib, committee_names)
    valid = feats.join(small_side(codes.withColumnRenamed("_norm", "section")), "section", "left_semi")
    # One row per feature combination; AQE broadcasts it once measured.
    model = section_model(valid)
    bad = feats.join(codes.withColumnRenamed("_norm", "section"), "section", "left_anti")
    bad = (bad.withColumn("_norm", F.upper(strip_ws("section")))
           .join(small_side(codes.withColumn("_ok", F.lit(True))), "_norm", "left"))
    fixed = bad.filter(F.col("_ok")).select(
        "year", "period", "filerid", "source_file", "line_no", "section",
        F.col("_norm").alias("proposed_section"), F.lit("normalized").alias("method"),
        F.lit(1.0).alias("confidence"))
    learned = (bad.filter(F.col("_ok").isNull()).join(model, FEATURES, "left")
               .select("year", "period", "filerid", "source_file", "line_no", "section",
                       "proposed_section", F.lit("model").alias("method"), "confidence"))
    return fixed.unionByName(learned)
