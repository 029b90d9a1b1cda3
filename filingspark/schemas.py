"""Column layout of the five filing export types and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SQL = "decimal(18,2)"

# Filing types in the order the exports list them, with the table holding
# their rows.
EXPORT_TABLES = {
    "filer": "filer_rows",
    "contrib": "contribution_rows",
    "receipt": "receipt_rows",
    "expense": "expense_rows",
    "debt": "debt_rows",
}

# Source columns of each export file, in file order.
SOURCE_COLUMNS = {
    "filer": [
        "filerid", "eyear", "cycle", "ammend", "terminate", "filertype",
        "filername", "office", "district", "party", "address1", "address2",
        "city", "state", "zipcode", "county", "phone", "beginning",
        "monetary", "inkind"],
    "contrib": [
        "filerid", "eyear", "cycle", "section", "contributor", "address1",
        "address2", "city", "state", "zipcode", "occupation", "ename",
        "eaddress1", "eaddress2", "ecity", "estate", "ezipcode", "contdate1",
        "contamt1", "contdate2", "contamt2", "contdate3", "contamt3",
        "contdesc"],
    "receipt": [
        "filerid", "eyear", "cycle", "recname", "address1", "address2",
        "city", "state", "zipcode", "recdesc", "recdate", "recamt"],
    "expense": [
        "filerid", "eyear", "cycle", "expname", "address1", "address2",
        "city", "state", "zipcode", "expdate", "expamt", "expdesc"],
    "debt": [
        "filerid", "eyear", "cycle", "dbtname", "address1", "address2",
        "city", "state", "zipcode", "dbtdate", "dbtamt", "dbtdesc"],
}

# Money columns of each type, in schema order.
AMOUNT_COLUMNS = {
    "filer": ["beginning", "monetary", "inkind"],
    "contrib": ["contamt1", "contamt2", "contamt3"],
    "receipt": ["recamt"],
    "expense": ["expamt"],
    "debt": ["dbtamt"],
}

# Columns every export row carries besides its source columns.
LINEAGE_COLUMNS = ["year", "period", "source_file", "line_no", "exported_at"]

# The four types a period needs before its cover page is built.
REQUIRED_TYPES = ["filer", "contrib", "receipt", "expense"]

# Descriptive filer attributes kept by the directory and the annual summary.
FILER_ATTRIBUTES = [
    "filername", "filertype", "address1", "address2", "city", "county",
    "state", "zipcode", "office", "party", "district", "phone"]

# Sections whose contributions make up Boxes 2 and 3 of the cover page.
COVER_SECTIONS = ["IA", "IB", "IC", "ID"]


def typed_columns(kind: str) -> list[str]:
    """Column order of a typed export table: text, lineage text, money, rest."""
    amounts = AMOUNT_COLUMNS[kind]
    text = [c for c in SOURCE_COLUMNS[kind] if c not in amounts]
    return text + ["year", "period", "source_file"] + amounts + ["line_no", "exported_at"]


def typed_schema(kind: str) -> T.StructType:
    """Spark schema of a typed export table."""
    fields = []
    for name in typed_columns(kind):
        if name in AMOUNT_COLUMNS[kind]:
            dtype = MONEY
        elif name == "line_no":
            dtype = T.LongType()
        elif name == "exported_at":
            dtype = T.TimestampNTZType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def raw_schema(kind: str) -> T.StructType:
    """Spark schema of an export table as read from the files: all text."""
    fields = [T.StructField(c, T.StringType(), True) for c in SOURCE_COLUMNS[kind]]
    fields += [
        T.StructField("year", T.StringType(), True),
        T.StructField("period", T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("exported_at", T.TimestampNTZType(), True),
    ]
    return T.StructType(fields)
