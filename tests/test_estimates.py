"""Approximate jobs against exact answers."""

import collections

from filingspark.plans import analysis
from filingspark.plans.inputs import accepted


def test_distinct_contributor_estimates(spark, small_root):
    est = {(r.filerid, r.year): r.estimate for r in analysis.approx_distinct_contributors(spark, small_root).collect()}
    exact = collections.defaultdict(set)
    for r in accepted(spark, small_root, "contrib", ["filerid", "year", "contributor"]).collect():
        if r.contributor is not None:
            exact[(r.filerid, r.year)].add(" ".join(r.contributor.split()).upper())
    assert set(est) == set(exact)
    errors = [abs(est[k] - len(v)) / len(v) for k, v in exact.items()]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


def test_section_inference_holds_out_well(spark, small_root):
    from pyspark.sql import functions as F
    from filingspark.operators import contributions as CT
    contrib, names, sections = analysis._section_inputs(spark, small_root)
    feats = CT.section_features(contrib, names).join(sections.withColumnRenamed("code", "section"),
                                                     "section", "left_semi")
    fold = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(5)) == 0
    model = CT.section_model(feats.filter(~fold))
    test = feats.filter(fold).join(model, CT.FEATURES, "left")
    rows = test.collect()
    hits = sum(r.proposed_section == r.section for r in rows)
    majority = collections.Counter(r.section for r in rows).most_common(1)[0][1]
    assert hits >= majority


def test_few_contributors_take_a_small_sketch(spark, small_root):
    plan = analysis.approx_distinct_contributors(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan and "MS[0]" not in plan  # no full set of registers in every group
