"""Spark jobs for periodic campaign-finance disclosure filings.

The library turns bulk filing exports (filers, contributions, receipts,
expenses, debts), saved annual-summary web pages, export-portal pages and
layout documents into typed tables, rebuilt report cover pages, annual
summaries, catalogs and data-quality reports.  Every job is a function from
DataFrames (or a table folder) to DataFrames and runs as one distributed
Spark plan over all reporting periods.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
