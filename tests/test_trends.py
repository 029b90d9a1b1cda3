"""Jobs over several periods on hand-worked rows."""

import itertools
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from filingspark.operators import layouts, spellings, trends
from filingspark.operators.records import json_fields
from filingspark.schemas import SOURCE_COLUMNS

GIFT = ("filerid string, year string, section string, contributor string, state string, "
        "contamt1 decimal(18,2), contamt2 decimal(18,2), contamt3 decimal(18,2)")


def _gifts(spark, rows):
    """(filer, year, section, contributor, state, amount) made up for the test."""
    return spark.createDataFrame([(*r[:5], float(r[5]), None, None) for r in rows], GIFT.replace("decimal(18,2)", "double")).select(
        *(F.col(c).cast("decimal(18,2)").alias(c) if c.startswith("contamt") else F.col(c) for c in GIFT.replace(" string", "").replace(" decimal(18,2)", "").split(", ")))


def test_open_gaps_and_terminated_filers(spark):
    rows = [("a", "2013", "10", None), ("a", "2014", "2", None), ("b", "2013", "9", "N"), ("b", "2013", "9", "Y"), ("c", "2013", "9", "y"),
            ("c", "2014", "1", None), ("", "2013", "9", None), (None, "2014", "1", None)]
    found = trends.reporting_gaps(spark.createDataFrame(rows, "filerid string, year string, period string, terminate string"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "2014", "1", "2014", "1", 1, False), ("c", "2013", "10", "2013", "10", 1, False), ("c", "2014", "2", "2014", "2", 1, True)]


def test_giver_who_leaves_and_comes_back(spark):
    rows = [("f", "2010", "IB", "Ann  Lee", "PA", 5), ("f", "2010", "IB", "Bob", "PA", 7), ("f", "2012", "ID", "Bob", "PA", 1),
            ("f", "2013", "IB", "ANN LEE", "PA", 3), ("f", "2013", "IB", "Cyd", "PA", 2), ("f", "2013", "IB", "Cyd", "PA", 2)]
    found = {r.year: tuple(map(float, r[2:])) for r in trends.donor_retention(_gifts(spark, rows)).collect()}
    assert found == {"2010": (2, 2, 0, 0, 12, 12), "2012": (1, 0, 1, 1, 1, 0), "2013": (2, 1, 1, 1, 7, 4)}


def test_origins_in_a_circle_and_a_chain(spark, tmp_path):
    rows = [("a", "2014", "IB", "x", " pa ", 60), ("a", "2014", "IA", "Group C", "NJ", 40),      # a and c give to each other
            ("c", "2014", "IC", "group  a", "NJ", 50), ("c", "2014", "ID", "y", None, 50),
            ("d", "2014", "IA", "GROUP C", "NJ", 10), ("e", "2014", "IA", "Group D", "NJ", 10),  # c gives to d, d to e
            ("m", "2014", "IA", "Group N", "NJ", 1), ("n", "2014", "IA", "Group M", "NJ", 1),    # money that only circles
            ("g", "2014", "IA", "Group Z", "NJ", 1), ("g", "2014", "IA", "Group G", "NY", 3)]    # Z received nothing, G is g itself
    names = spark.createDataFrame([(i, f"Group {i.upper()}") for i in "acdegmnz"], "filerid string, filername string")
    found = {(r.filerid, r.state): r.share for r in trends.money_origins(_gifts(spark, rows), names, str(tmp_path)).collect()}
    pa, pa_c = 0.6 / 0.8, 0.3 / 0.8  # a = 0.6 PA + 0.4 c, c = 0.5 a + 0.5 unknown
    expected = {("a", "PA"): pa, ("a", "UNKNOWN"): 1 - pa, ("g", "NJ"): 0.25, ("g", "NY"): 0.75}
    expected |= {(f, s): x for f in "cde" for s, x in (("PA", pa_c), ("UNKNOWN", 1 - pa_c))}
    assert found == pytest.approx(expected, abs=1e-7)


def _one_slip(a, b):
    if a == b:
        return True
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spellings_equal_brute_force(spark, tmp_path):
    draw = random.Random(5)
    names = ["".join(draw.choices("AB", k=draw.randint(1, 9))) for _ in range(60)] + [
        "Lee, Ann", "ann  LEE", "Ann Lée", "ANN LÉE", "Anne Lee", "Nan Lee", "...", "-", "", None]
    cards = [(name, street, None, zipcode) for name in names for street, zipcode in (("1 Main St", "12345-1"), ("1 MAIN  st", " 12345"))]
    cards += [("Ann Lee", "2 Side St", "", None), ("Ann Lee", None, "", None)]
    found = spellings.spelling_clusters(spark.createDataFrame(cards, "contributor string, address1 string, address2 string, zipcode string"), str(tmp_path)).collect()

    def plain(key):
        first = key.partition(",")[2] + key.partition(",")[0] if "," in key else key
        return "".join(c for c in unicodedata.normalize("NFD", first) if c.isalnum())

    keys = sorted({" ".join((n or "").split()).upper() for n in names} - {""})
    cluster = {k: k for k in keys}
    for _ in keys:
        for a, b in itertools.combinations(keys, 2):
            if _one_slip(plain(a), plain(b)):
                cluster[a] = cluster[b] = min(cluster[a], cluster[b])
    main = {r.name_key: (r.cluster, r.n_names) for r in found if r.address1_key == "1 MAIN ST"}
    assert main == {k: (c, list(cluster.values()).count(c)) for k, c in cluster.items()}
    assert [(r.name_key, r.zip5, r.n_cards, r.n_names) for r in found if r.address1_key == "2 SIDE ST"] == [("ANN LEE", "", 1, 1)]


def test_layout_problems(spark):
    def document(changes):
        """A layout document made up for the test, its tables changed as given."""
        text = "about\nall files\n\n"
        for kind, names in SOURCE_COLUMNS.items():
            lines = [f"{c.upper()} {'INT' if c in ('eyear', 'cycle') else 'MONEY' if 'amt' in c or c in ('beginning', 'monetary', 'inkind') else 'VARCHAR(9)'}" for c in names]
            lines = changes.get(kind, lambda x: x)(lines)
            text += "" if lines is None else f"{kind.upper()}\n----\n" + "\n".join(lines) + "\n\n"
        return text

    cases = {"1": {}, "2": {"debt": lambda x: None}, "3": {"debt": lambda x: x[1:] + x[:1]}, "4": {"debt": lambda x: x[:-1] + ["DBTDESC MONEY"]},
             "5": {"debt": lambda x: x[:-1] + ["note: none"]}, "6": {"debt": lambda x: x + ["EXTRA INT", "EXTRA INT"]}}
    docs = [(f"2014/{i}/readme.txt", document(c)) for i, c in cases.items()] + [("2014/7/readme.txt", document({}) + "LOANS\n---\nA INT\n")]
    found = {tuple(r)[1:] for r in layouts.schema_differences(spark.createDataFrame(docs, "path string, text string")).collect()}
    assert found == {("2", "DEBT", None, "missing_table"), ("3", "DEBT", None, "wrong_order"), ("4", "DEBT", "dbtdesc", "wrong_type"),
                     ("5", "DEBT", "dbtdesc", "missing_column"), ("5", "DEBT", "note: none", "malformed"), ("6", "DEBT", "extra", "unknown_column"),
                     ("7", "LOANS", None, "unknown_table")}


def test_json_fields_of_any_type(spark):
    texts = ['{"a":{"n":5,"t":"x"}}', '{"a":{"n":"-7","t":5}}', '{"a":{"n":"7 ","t":null}}', '{"a":{"n":1.5}}', '{"a":{"n":true}}', '{"a":"none"}',
             '{"a":[1]}', "{}", "not json", None, '{"a":{"n":99999999999}}', '{"a":{"n":{"n":1},"t":{}}}']
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = rows.select("id", *json_fields("text", {"n": ("a.n", "int"), "t": ("a.t", "string")}).values()).orderBy("id").collect()
    assert [(r.n, r.t) for r in found] == [(5, "x"), (-7, None)] + [(None, None)] * 10
