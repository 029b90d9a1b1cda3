"""Properties of the cover page on generated rows, and plan checks."""

from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from filingspark.operators import cover as C

KEY = "year string, period string, filerid string"
amounts = st.one_of(st.none(), st.integers(-500, 2000).map(lambda c: Decimal(c) / 4))
filers = st.sampled_from(["A", "B", "C"])
periods = st.sampled_from([("2014", "1"), ("2014", "2")])
sections = st.sampled_from(["IA", "IB", "IC", "ID", "IIF", "ia", None])


def _sum(values):
    values = [v for v in values if v is not None]
    return sum(values, Decimal(0)) if values else None


def model(filer, contrib, receipt, expense):
    """The cover page computed row by row in Python."""
    keys = defaultdict(lambda: defaultdict(list))
    for y, p, f, b, m in filer:
        keys[(y, p, f)]["n"].append(1)
        keys[(y, p, f)]["a"].append(b)
        keys[(y, p, f)]["box1"].append(m)
    for y, p, f, s, a1, a2, a3 in contrib:
        keys[(y, p, f)][f"s_{s}"].append(_sum([a1, a2, a3]))
    for y, p, f, r in receipt:
        keys[(y, p, f)]["rec"].append(r)
    for y, p, f, e in expense:
        keys[(y, p, f)]["exp"].append(e)
    out = []
    for k, v in keys.items():
        if not v["n"]:
            continue
        def band(x, y):
            if not v[f"s_{x}"] and not v[f"s_{y}"]:
                return None
            return (_sum(v[f"s_{x}"]) or 0) + (_sum(v[f"s_{y}"]) or 0)
        a, box1, box4, d = _sum(v["a"]), _sum(v["box1"]), _sum(v["rec"]), _sum(v["exp"])
        box2, box3 = band("IA", "IB"), band("IC", "ID")
        b = _sum([box1, box2, box3, box4])
        c = _sum([a, b])
        e = None if c is None or d is None else c - d
        for _ in v["n"]:
            out.append((*k, a, box1, box2, box3, box4, b, c, d, e))
    return sorted(out, key=repr)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(periods, filers, amounts, amounts), max_size=6),
       st.lists(st.tuples(periods, filers, sections, amounts, amounts, amounts), max_size=10),
       st.lists(st.tuples(periods, filers, amounts), max_size=4),
       st.lists(st.tuples(periods, filers, amounts), max_size=4))
def test_cover_page_matches_row_model(spark, f, c, r, e):
    flat = lambda rows: [(*p, *rest) for p, *rest in rows]
    f, c, r, e = flat(f), flat(c), flat(r), flat(e)
    money = "decimal(18,2)"
    frames = (spark.createDataFrame(f, f"{KEY}, beginning {money}, monetary {money}"),
              spark.createDataFrame(c, f"{KEY}, section string, contamt1 {money}, contamt2 {money}, contamt3 {money}"),
              spark.createDataFrame(r, f"{KEY}, recamt {money}"),
              spark.createDataFrame(e, f"{KEY}, expamt {money}"))
    assert _rows(C.cover_page(*frames)) == model(f, c, r, e)
    totals = _sum([t.total for t in C.section_totals(frames[1]).collect()])
    slots = _sum([a for (_, _, _, s, *xs) in c if s in ("IA", "IB", "IC", "ID") for a in xs])
    assert totals == slots


def test_cover_plan_has_no_python_and_prunes_columns(spark, small_root):
    from filingspark.plans import cover
    plan = cover.cover_page(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<filerid:string,section:string,contamt1:string" in plan
    assert "contdesc" not in plan
