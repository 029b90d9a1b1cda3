"""Code lists: parties, counties, report cycles, filer types, sections, offices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Report-cycle groups whose cycles are regular (not special elections).
REGULAR_GROUPS = ["PRIMARY", "ELECTION", "ANNUAL"]


def code_list_entries(codes: DataFrame) -> DataFrame:
    """Every code-list row as given, with how often its code occurs in its list."""
    w = Window.partitionBy("list_name", "code")
    return codes.select("list_name", "code", "name", "grp",
                        F.count(F.lit(1)).over(w).alias("n_in_list"))


def regular_cycles(codes: DataFrame) -> DataFrame:
    """Distinct report-cycle codes of the primary, election and annual groups."""
    return (codes.filter((F.col("list_name") == "report_cycles") & F.col("grp").isin(REGULAR_GROUPS))
            .select("code", "grp").distinct())


def code_names(codes: DataFrame, list_name: str) -> DataFrame:
    """One ``(code, name)`` per code of a list; a repeated code keeps its least name."""
    return (codes.filter(F.col("list_name") == list_name)
            .groupBy("code").agg(F.min("name").alias("name")))
