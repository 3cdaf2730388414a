"""Risk jobs checked against brute-force versions on small inputs."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ledgerlens.operators import graph
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_device = defaultdict(set)
    for d, c in pairs:
        by_device[d].add(c)
    for cs in by_device.values():
        cs = sorted(cs)
        for c in cs[1:]:
            a, b = find(cs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for c in {c for _, c in pairs}:
        groups[find(c)].add(c)
    shared = {d for d, cs in by_device.items() if len(cs) > 1}
    out = {}
    for members in groups.values():
        if len(members) < 2:
            continue
        for c in members:
            n = sum(1 for d in shared if c in by_device[d])
            out[c] = (min(members), len(members), n)
    return out


def test_components_on_a_chain(spark):
    # A path 1-2-3-...-40 needs many propagation rounds; pointer jumping keeps it short.
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)], "src long, dst long")
    edges = edges.unionByName(edges.selectExpr("dst AS src", "src AS dst"))
    nodes = edges.selectExpr("src AS id").distinct()
    labels = {r[0]: r[1] for r in graph.connected_components(nodes, edges).collect()}
    assert set(labels.values()) == {1} and len(labels) == 40


def test_auc_counts_ties_half(spark):
    from ledgerlens.operators.models import auc

    # Scores tie across one positive and one negative: AUC is one half.
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0)], "s double, y double")
    assert abs(auc(df, "s", "y") - 0.5) < 1e-12
