"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import lexical
from ledgerlens.llm.lexical import rank_documents
from tests.llm.conftest import prose


def _terms(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def _plain(docs, items, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = set()
    for item, text in items:
        scored = []
        for doc, c in counts:
            score = 0
            for t in set(_terms(text)) & c.keys():
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                m = 100 - 50 + (50 * c.total() * n_docs) // length
                score += w * ((1_000_000_000 * c[t]) // (1000 * c[t] + 20 * m))
            if score > 0:
                scored.append((-score, doc is None, doc))
        rows |= {(item, rank, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scored)[:k], 1)}
    return rows


def _corpus():
    rng = random.Random(3)
    docs = [(i, prose(i, rng.choice([5, 40, 300]))) for i in range(700)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(60)]
    docs += [(2000, None), (2001, ""), (2002, "...!"), (2003, "Ünï-cödé 中文 Čas"), (None, docs[3][1]), (2004, "time " * 9000)]
    items = [(i, prose(9000 + i, 12) + (f" {docs[i][1][:60]}" if i % 2 else "")) for i in range(12)]
    return docs, items + [(50, "中文 ČAS"), (51, None), (52, "?"), (53, "nowhere-to-be-found"), (54, "time")]


@pytest.mark.parametrize("rows_a_batch", [64, 10_000])
def test_same_ranks_as_scoring_everything(spark, rows_a_batch):
    docs, items = _corpus()
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, score string, rank int")
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_a_batch)
    try:
        for k in (5, 50):
            got = rank_documents(table.repartition(3), asked, k).collect()
            assert len(got) == len(set(got)) and {tuple(r) for r in got} == _plain(docs, items, k)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_several_passes_and_empty_tables(spark, monkeypatch):
    docs, items = _corpus()
    table = spark.createDataFrame(docs, "doc_id long, text string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", 7)
    assert {tuple(r) for r in rank_documents(table, asked, 3).collect()} == _plain(docs, items, 3)
    assert rank_documents(table.limit(0), asked).collect() == []
    assert rank_documents(table, asked.limit(0)).collect() == []
    assert rank_documents(table, asked.filter("text IS NULL")).collect() == []
