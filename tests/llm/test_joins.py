"""Similarity joins, shards and the whole pipeline against plain versions."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import jaccard, queries, shards, vectorjoin
from ledgerlens.workspace import new_run_dir
from tests.conftest import data_dir
from tests.llm.conftest import prose


def _least_reachable(ids, links) -> dict:
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def _plain_join(texts: dict, width: int, percent: int):
    sets = {}
    for i, text in texts.items():
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        n = max(1, len(words) - width + 1)
        sets[i] = {tuple(words[k : k + width]) for k in range(n)} if words else set()
    ids = sorted(sets)
    links = []
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= percent * (len(x) + len(y) - both):
                    links.append((a, b))
    return {i: len(s) for i, s in sets.items()}, _least_reachable(ids, links)


def _altered(text: str, seed: int, share: float) -> str:
    rng = random.Random(seed)
    return " ".join(f"new{rng.random():.6f}" if rng.random() < share else w for w in text.split(" "))


def _families() -> dict[int, str | None]:
    """Originals of many lengths with copies that differ in a little to a lot, a shared passage, and odd texts."""
    rng = random.Random(8)
    passage = prose(99, 60)
    texts = []
    for k in range(60):
        base = f"start{k} " + prose(1000 + k, rng.choice([3, 5, 8, 12, 20, 40, 90, 200, 500, 900]))
        texts += [base, _altered(base, k, 0.01), _altered(base, k + 1, 0.03), _altered(base, k + 2, 0.05), base.upper()]
        texts.append(passage + " " + prose(5000 + k, rng.choice([5, 15, 60])))
    texts += [None, "", " \n", "one", "One", "two words", prose(7, 9), prose(7, 9)]
    return dict(enumerate(texts))


@pytest.mark.parametrize("width, percent, leaf", [(4, 85, 1 << 20), (5, 80, 1 << 20), (4, 85, 700), (3, 60, 5000)])
def test_similar_texts_equal_all_pairs(spark, width, percent, leaf):
    texts = _families()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    rows = jaccard.join_similar(docs, width, percent, leaf=leaf).collect()
    sizes, component = _plain_join(texts, width, percent)
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == sizes
    assert {r["doc_id"]: r["component_id"] for r in rows} == component
    assert len(rows) == len(texts)


def test_many_near_copies_leave_few_links(spark):
    rng = random.Random(4)
    # Made-up sets: each of 300 near copies shares 20 of 40 contents with the others, and a second group is apart.
    shown = {c: sorted(i for i in range(1, 301) if rng.random() < 0.5) for c in range(40)}
    spokes = {(i, members[0]) for members in shown.values() for i in members[1:]} | {(1002, 1001), (1003, 1002)}
    left = jaccard._contracted(spark.createDataFrame(sorted(spokes), "src long, dst long")).collect()
    ids = {i for link in spokes for i in link}
    assert _least_reachable(ids, left) == _least_reachable(ids, spokes)
    assert len(left) < 1.2 * len(ids) < len(spokes) / 2


def test_similar_documents_of_a_table(spark, small_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = queries.similar_documents(spark, small_dir).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (n, c) for (i, n), c in zip(*(lambda s, c: (s.items(), c.values()))(*_plain_join(texts, 4, 85)))
    }


def test_linked_sets_share_group_contents():
    rng = np.random.default_rng(0)
    for percent in (60, 80, 85, 95):
        for n in [*range(1, 60), 100, 141, 142, 400, 1000]:
            for _ in range(6):
                a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
                gone = rng.integers(0, (100 - percent) * n // 100 + 1)
                b = a[np.sort(rng.permutation(n)[gone:])]
                # As many new members as the threshold allows.
                extra = 100 * len(b) // percent - n
                b = np.unique(np.append(b, rng.integers(0, 1 << 63, max(extra, 0)).astype(np.uint64)))
                both = len(np.intersect1d(a, b))
                assert 100 * both >= percent * (len(a) + len(b) - both)
                assert len(np.intersect1d(jaccard.group_contents(a, percent), jaccard.group_contents(b, percent)))


def test_similar_texts_of_odd_rows(odd_docs, odd_texts, no_docs):
    rows = {r["doc_id"]: r for r in jaccard.join_similar(odd_docs.unionByName(odd_docs)).collect()}
    assert rows[5]["component_id"] == 4 and rows[1]["n_shingles"] == 0
    assert rows[9]["component_id"] == 9
    assert jaccard.join_similar(no_docs).count() == 0


def _vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    rows = []
    for k in range(40):
        centre = rng.normal(size=16)
        for spread in rng.choice([0, 0.02, 0.1, 0.2, 0.3], rng.integers(1, 12)):
            rows.append((centre + spread * rng.normal(size=16)).tolist())
    rows = [(i, v, int(rng.integers(0, 3))) for i, v in enumerate(rows)]
    n = len(rows)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows += [(n + i, v, 0) for i, v in enumerate(odd)] + [(n + 10, rows[0][1], None), (n + 11, rows[0][1], rows[0][2])]
    return rows


@pytest.mark.parametrize("cell_size, block", [(8192, 2048), (20, 2048), (10, 16), (8192, 7)])
def test_vector_links_equal_all_pairs(spark, cell_size, block):
    rows = _vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    read = {r["vec_id"]: r for r in table.collect()}
    links = []
    good = {}
    for i, r in read.items():
        v = r["embedding"]
        if v and r["label"] is not None and None not in v and np.isfinite(v).all() and np.any(v):
            good[i] = np.array(v, dtype=np.float64) / np.linalg.norm(np.array(v, dtype=np.float64))
    for a in good:
        for b in good:
            if a < b and read[a]["label"] == read[b]["label"] and len(good[a]) == len(good[b]) and good[a] @ good[b] >= 0.93:
                links.append((a, b))
    count = Counter(i for pair in links for i in pair)
    component = _least_reachable(read, links)
    got = vectorjoin.link_vectors(table, cell_size=cell_size, block=block).collect()
    assert len(got) == len(rows) and len(links) > 50
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {i: (count[i], component[i]) for i in read}
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_mixed_lengths_and_repeated_vectors(spark):
    rows = [(i, [1.0, i / 1000] if i % 2 else [1.0, 0.0, i / 1000], 7) for i in range(200)] + [(500, [0.0, 1.0], 7)] * 3
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = [tuple(r) for r in vectorjoin.link_vectors(table, cell_size=4).collect()]
    assert sorted(got) == [(i, 99, i % 2, i < 2) for i in range(200)] + [(500, 0, 500, True)] * 3


def test_no_vectors(spark):
    assert vectorjoin.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_shards_are_even_and_numbered(spark, mid_dir):
    rows = queries.sharded_documents(spark, mid_dir).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()
    }
    load = Counter()
    for r in rows:
        load[r["shard"]] += r["size"]
    assert len(load) == 16 and max(load.values()) - min(load.values()) < 0.02 * max(load.values())
    for shard in load:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))


def test_rebalancing_edits_few_slots(spark):
    sizes = np.random.default_rng(1).integers(50, 150, 4096).tolist()
    first = shards.plan(sizes, 16)
    grown = shards.rebalance(first, sizes, 17)
    moved = [s for s in range(4096) if first[s] != grown[s]]
    assert {grown[s] for s in moved} == {16} and len(moved) < 4096 / 16
    shrunk = shards.rebalance(grown, sizes, 15)
    load = np.bincount(shrunk, sizes)
    assert len(load) == 15 and load.max() - load.min() < 0.01 * load.max()
    path = new_run_dir(spark, "test-map")
    shards.save_map(spark, path, first, 1)
    shards.save_map(spark, path, grown, 2)
    for version, want in ((1, first), (2, grown)):
        stored = shards.load_map(spark, path, version).collect()
        assert [r["shard"] for r in sorted(stored)] == want


def test_shards_of_odd_rows(odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        slotted = shards.with_slot(docs)
        plan = shards.plan(shards.slot_bytes(slotted), 4)
        slot_map = docs.sparkSession.createDataFrame(list(enumerate(plan)), "slot int, shard int")
        placed = shards.number_in_shard(shards.assign(slotted, slot_map))
        assert placed.count() == docs.count()


def test_pipeline_keeps_columns_and_takes_effect(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    columns = docs.columns
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = new_run_dir(spark, "test-stage")
        stage(spark, docs, mid_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[3] == counts[4] > 0.6 * counts[0]
    assert docs.filter(F.col("n_chars") != F.length("text")).count() == 0
    pieces = corpus_pipeline.pack_sequences(spark, docs, mid_dir)
    assert pieces.select("doc_id").distinct().count() == counts[4]


@pytest.mark.parametrize("kind", ["odd_docs", "no_docs"])
def test_pipeline_stages_take_odd_rows(spark, request, small_dir, kind):
    docs = request.getfixturevalue(kind)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small_dir)
        assert name == "best-fit packing" or result.columns == docs.columns
        result.write.format("noop").mode("overwrite").save()


def test_similar_documents_are_removed_by_id_and_text(spark, mid_dir):
    copied, own = prose(21, 200), prose(22, 200)
    rows = [(1, copied), (2, copied), (2, own), (3, own), (4, prose(23, 200)), (4, prose(23, 200)), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, mid_dir).collect()
    assert sorted(kept, key=lambda r: r["doc_id"]) == [(1, copied), (2, own), (4, prose(23, 200)), (5, None), (6, "")]


def test_pipeline_keeps_one_of_many_near_copies(spark):
    def lines(seed):
        return [" ".join(prose(seed + k, 12).split()) for k in range(12)]

    bodies = {i: lines(100 * i) for i in range(90)}
    for i in range(10):
        bodies[1000 + i] = lines(70_000)
        bodies[1000 + i][i + 1] += " changed"
    rows = [(i, "\n".join([*body, "Site footer"]), "en", "host", 1, "x") for i, body in bodies.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, dropped_lines string")
    cleaned = corpus_pipeline.drop_site_boilerplate(spark, table, "")
    assert cleaned.columns == table.columns
    assert {r["doc_id"]: r["text"].split("\n") for r in cleaned.collect()} == bodies
    left = {r["doc_id"] for r in corpus_pipeline.keep_one_of_similar(spark, cleaned, "").collect()}
    assert left == set(range(90)) | {1000}
