"""Graph jobs against a union-find over the same rows."""

import collections

from pyspark.sql import functions as F

from filingspark.operators.contributions import identity_clusters
from filingspark.operators.graph import connected_components
from filingspark.plans import analysis, annual
from filingspark.plans.inputs import accepted


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        self.parent[self.find(a)] = self.find(b)


def key(s):
    return " ".join(s.split()).upper()


def test_components_of_a_chain_and_a_pair(spark):
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "a"), ("x", "y")], "src string, dst string")
    labels = spark.createDataFrame([(v, v) for v in "abcdxy"], "vertex string, label string")
    got = {r.vertex: r.label for r in connected_components(edges, labels).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


def test_committee_components_match_union_find(spark, odd_root):
    got = {(r.filerid, r.component, r.size) for r in
           analysis.committee_transfer_components(spark, odd_root).collect()}
    gifts = accepted(spark, odd_root, "contrib", ["filerid", "section", "contributor"]) \
        .filter(F.col("section").isin("IA", "IC") & F.col("contributor").isNotNull()).collect()
    names = collections.defaultdict(set)
    for r in annual.filer_directory(spark, odd_root).collect():
        if r.filername is not None:
            names[key(r.filername)].add(r.filerid)
    uf, on_edge = UnionFind(), set()
    for g in gifts:
        for f in names.get(key(g.contributor), ()):
            if f != g.filerid:
                uf.union(g.filerid, f)
                on_edge |= {g.filerid, f}
    groups = collections.defaultdict(list)
    for v in on_edge:
        groups[uf.find(v)].append(v)
    want = {(v, min(vs), len(vs)) for vs in groups.values() for v in vs}
    assert got == want


def test_identity_clusters_match_union_find(spark, odd_root):
    got = collections.Counter(tuple(r) for r in analysis.contributor_identity_clusters(spark, odd_root).collect())
    rows = accepted(spark, odd_root, "contrib", ["filerid", "contributor", "zipcode", "ename"]).collect()
    uf, counts, by_employer = UnionFind(), collections.Counter(), collections.defaultdict(list)
    for r in rows:
        if r.contributor is None:
            continue
        node = (key(r.contributor), r.zipcode.strip()[:5] if r.zipcode is not None else "")
        counts[node] += 1
        uf.find(node)
        if r.ename is not None:
            by_employer[(node[0], key(r.ename))].append(node)
    for nodes in by_employer.values():
        for n in nodes[1:]:
            uf.union(nodes[0], n)
    groups = collections.defaultdict(list)
    for n in counts:
        groups[uf.find(n)].append(n)
    want = collections.Counter()
    for nodes in groups.values():
        label = min(f"{a}|{b}" for a, b in nodes)
        for a, b in nodes:
            want[(a, b, label, counts[(a, b)])] += 1
    assert got == want


def test_only_linked_nodes_enter_the_graph(spark, tmp_path, monkeypatch):
    rows = [("Ann", "17101", "Corp"), ("ANN ", "17102-1234", "corp"), ("Ann", "17103", None), ("Bob", "17101", "Corp"), ("Bob", "17101", "Inc")]
    seen = []

    def counted(edges, labels):
        seen.append(labels.count())
        return connected_components(edges, labels)

    monkeypatch.setattr("filingspark.operators.graph.connected_components", counted)
    contrib = spark.createDataFrame(rows, "contributor string, zipcode string, ename string")
    got = {tuple(r) for r in identity_clusters(contrib, str(tmp_path)).collect()}
    assert got == {("ANN", "17101", "ANN|17101", 1), ("ANN", "17102", "ANN|17101", 1), ("ANN", "17103", "ANN|17103", 1), ("BOB", "17101", "BOB|17101", 2)}
    assert seen == [2]
