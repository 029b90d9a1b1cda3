"""The layout catalog against a line-by-line reading of each document."""

import re

from filingspark.plans import portal
from filingspark.sources.tables import read_table

FIELD = re.compile(r"^([A-Z0-9]+)\s+(VARCHAR|INT|MONEY)")
STORAGE = {"VARCHAR": "string", "INT": "integer", "MONEY": "decimal(18,2)"}


def read_layout(path, text):
    year, period = path.split("/")[:2]
    lines = re.split(r"\r?\n", text)[2:]
    out, prev, i = [], None, 0
    while i < len(lines):
        line = lines[i].strip()
        if re.fullmatch(r"-+", line):
            title, ordinal, i = prev, 0, i + 1
            while i < len(lines) and lines[i].strip():
                field = lines[i].strip()
                ordinal += 1
                m = FIELD.match(field)
                out.append((year, period, title, ordinal, m.group(1) if m else field,
                            m.group(2) if m else None, STORAGE[m.group(2)] if m else None))
                i += 1
            prev = lines[i].strip() if i < len(lines) else None
            continue
        prev = line
        i += 1
    return out


def test_catalog_matches_sequential_reading(spark, odd_root):
    docs = read_table(spark, odd_root, "layout_docs").collect()
    want = sorted(row for d in docs for row in read_layout(d.path, d.text))
    got = sorted(tuple(r) for r in portal.layout_catalog(spark, odd_root).collect())
    assert got == want


def test_hand_made_layout(spark):
    # Made-up layout text for the test.
    text = ("first header line, skipped\r\nsecond header line, skipped\r\n\r\nFILER\r\n-----\r\n"
            "FILERID    VARCHAR(9)\r\nEYEAR      INTEGER\r\nnot a field\r\nBEGINNING  MONEY\r\n\r\n"
            "DEBT\r\n----\r\nDBTAMT     MONEY")
    df = spark.createDataFrame([("2014/1/readme.txt", text)], "path string, text string")
    from filingspark.operators.layouts import layout_catalog
    got = sorted(tuple(r) for r in layout_catalog(df).collect())
    assert got == [("2014", "1", "DEBT", 1, "DBTAMT", "MONEY", "decimal(18,2)"),
                   ("2014", "1", "FILER", 1, "FILERID", "VARCHAR", "string"),
                   ("2014", "1", "FILER", 2, "EYEAR", "INT", "integer"),
                   ("2014", "1", "FILER", 3, "not a field", None, None),
                   ("2014", "1", "FILER", 4, "BEGINNING", "MONEY", "decimal(18,2)")]
