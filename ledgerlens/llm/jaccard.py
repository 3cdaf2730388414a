"""Texts whose word n-gram sets are alike, joined through count vectors.

Two sets are linked when their Jaccard similarity reaches a threshold. The
join hashes the members of a set into groups:

1. Routing. Sets of alike size use the same number of groups, chosen larger
   than the number of members in which linked sets can differ. So linked sets
   agree in the whole content of some group, and sets that share no group
   content never meet. Families of sets chained by shared contents are the
   roots of the index.
2. Index. Inside a family the group counts of each set are a point. Points are
   packed by size into the leaves of an R-tree, whose boxes hold the largest
   count of each group. The summed minima of two count vectors bound the
   overlap from above, so boxes and points that cannot reach the threshold
   are passed over.
3. Surviving pairs are verified on the sets themselves, unless a chain of
   verified links already joins them.

A family too large for one task is cut into leaves that are compared pair by
pair. Tasks return a spanning forest of the links, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import light, staged
from ledgerlens.llm.textbytes import chain, hash_spans, mix, text_slices, words
from ledgerlens.operators.graph import connected_components

GROUPS = 256
_BOX = 16
_STEP = sqrt(2)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SETS = "doc_id long, n_shingles long, set_id long, contents array<long>"
_LINKS = "src long, dst long"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes) of the ``width``-word shingles of each text, ASCII case ignored.

    A text with fewer words has one shingle of all its words, one without
    words has none.
    """
    for lo, hi, data, starts in text_slices(texts):
        data = _LOWER[data]
        begin, end = words(data)
        keys = hash_spans(data, begin, end)
        windows = chain(keys, width) if len(keys) >= width else keys[:0]
        bounds = np.searchsorted(begin, starts)
        for i in range(hi - lo):
            a, b = bounds[i], bounds[i + 1]
            if b - a >= width:
                yield lo + i, np.unique(windows[a : b - width + 1])
            else:
                yield lo + i, chain(keys[a:b], b - a) if b > a else keys[:0]


def _set_id(members: np.ndarray) -> int:
    """One 64-bit integer for the whole set."""
    total = np.array([mix(members).sum(dtype=np.uint64)]) ^ np.uint64(len(members))
    return int(mix(total).view(np.int64)[0])


def _size_class(n: int) -> int:
    return int(np.log(n) / np.log(_STEP) + 1e-9)


def group_contents(members: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two linked sets share at least one.

    Linked sets differ in at most ``(100 - percent) / percent`` of the smaller
    one's members. Each member in which they differ spoils one group, so of
    its filled groups a set needs to show only one more than that; it shows
    the fullest, which say the most. A set shows keys for the size classes of
    all larger sets it could be linked with.
    """
    n = len(members)
    differ = (100 - percent) * n // percent
    out = []
    spread = mix(members ^ np.uint64(0x5851F42D4C957F2D))
    for size_class in range(_size_class(n), _size_class(100 * n // percent) + 1):
        groups = int(1.15 * (100 - percent) / percent * _STEP ** (size_class + 1)) + 2
        group = (members % np.uint64(groups)).astype(np.int64)
        count = np.bincount(group, minlength=groups)
        content = np.zeros(groups, dtype=np.uint64)
        np.add.at(content, group, spread)
        filled = np.flatnonzero(count)
        key = mix(content[filled] ^ mix(filled.astype(np.uint64) + np.uint64(size_class << 40)))
        if len(filled) <= differ:
            # Members crowd into few groups; all such sets of a class meet.
            out.append(mix(np.array([size_class], dtype=np.uint64)))
        out.append(key[np.lexsort((key, -count[filled]))][: differ + 1])
    return np.unique(np.concatenate(out)).view(np.int64)


def _describe(width: int, percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            sizes, ids, contents = [], [], []

            def rows(end: int) -> pa.RecordBatch:
                doc = batch.column(0).slice(end - len(sizes), len(sizes))
                return pa.RecordBatch.from_arrays(
                    [doc, pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(contents, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_id", "contents"],
                )

            for row, members in shingle_sets(batch.column(1), width):
                sizes.append(len(members))
                ids.append(_set_id(members) if len(members) else None)
                # Copies of a set in the same task need to show their keys once.
                fresh = len(members) and ids[-1] not in met
                contents.append(group_contents(members, percent) if fresh else None)
                met.add(ids[-1])
                if len(sizes) == 1024:
                    yield rows(row + 1)
                    sizes, ids, contents = [], [], []
            if sizes:
                yield rows(batch.num_rows)

    return describe


class _Forest:
    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i


def join_sets(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """(set, first of its component) by the links among ``sets``; with two sides, by those between the sides."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    size = np.array([len(sets[i]) for i in order])
    side = side[order]
    across = len(set(side.tolist())) > 1
    points = np.stack([np.bincount((sets[i] >> np.uint64(20)) % np.uint64(GROUPS), minlength=GROUPS) for i in order])
    points = points.astype(np.uint16 if size[-1] < 1 << 16 else np.uint32)
    starts = np.arange(0, len(order), _BOX)
    boxes, least = np.maximum.reduceat(points, starts, axis=0), size[starts]
    forest = _Forest(len(order))
    for i in range(len(order)):
        last = int(np.searchsorted(size, size[i] * 100 // percent, side="right"))
        first_box, last_box = (i + 1) // _BOX, -(-last // _BOX)
        if i + 1 >= last:
            continue
        # overlap / (a + b - overlap) >= p  is  overlap * (100 + percent) >= percent * (a + b)
        reach = np.minimum(boxes[first_box:last_box], points[i]).sum(axis=1, dtype=np.int64)
        open_ = reach * (100 + percent) >= percent * (size[i] + np.maximum(least[first_box:last_box], size[i]))
        near = (starts[first_box:last_box][open_][:, None] + np.arange(_BOX)).ravel()
        near = near[(near > i) & (near < last)]
        if across:
            near = near[side[near] != side[i]]
        bound = np.minimum(points[near], points[i]).sum(axis=1, dtype=np.int64)
        near = near[bound * (100 + percent) >= percent * (size[i] + size[near])]
        for j in near.tolist():
            a, b = forest.root(i), forest.root(j)
            if a == b:
                continue
            both = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
            if 100 * both >= percent * (size[i] + size[j] - both):
                forest.parent[b] = a
    return [(order[i], order[forest.root(i)]) for i in range(len(order)) if forest.root(i) != i]


def _resolve(width: int, percent: int):
    def resolve(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("a", "ascending"), ("b", "ascending")])
        expected = table.column("set_id").to_pylist()
        key = np.stack([table.column(c).to_numpy() for c in ("family", "a", "b")])
        side = table.column("side").to_numpy()
        src: list[int] = []
        dst: list[int] = []
        sets: dict[int, tuple[np.ndarray, int]] = {}

        def close() -> None:
            ids = list(sets)
            if len(ids) > 1:
                for i, j in join_sets([sets[k][0] for k in ids], np.array([sets[k][1] for k in ids]), percent):
                    src.append(ids[i])
                    dst.append(ids[j])
            sets.clear()

        for row, members in shingle_sets(table.column("text").combine_chunks(), width):
            if row and (key[:, row] != key[:, row - 1]).any():
                close()
            # Another text under the same document id is not the one asked for.
            if len(members) and _set_id(members) == expected[row]:
                sets[expected[row]] = (members, side[row])
        close()
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return resolve


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _contracted(spokes: DataFrame) -> DataFrame:
    """Fewer links with the same components, from links that each lead to a smaller ``dst``.

    A set keeps one link, to the least of its neighbours, and the others are
    linked with that one. Near copies share their neighbours, so of the many
    links that a large group of them has, about one a set is left.
    """
    least = F.min("dst").over(Window.partitionBy("src"))
    ends = spokes.select("src", "dst", least.alias("least"))
    own = ends.filter(F.col("dst") == F.col("least")).select("src", "dst")
    others = ends.filter(F.col("dst") > F.col("least")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return own.unionByName(others).distinct()


def _components(links: DataFrame) -> DataFrame:
    edges = _both_ways(links)
    return connected_components(edges.select(F.col("src").alias("id")).distinct(), edges)


def _tasks(families: DataFrame, percent: int, leaf: int) -> DataFrame:
    """Which sets meet in which task: (task, family, a, b, side, set_id), leaves ``a`` and ``b`` of a family."""
    by_size = families.groupBy("family", "n").agg(F.count(F.lit(1)).alias("sets"))
    smaller = Window.partitionBy("family").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    mass = F.col("sets") * F.col("n")
    cut = by_size.select(
        "family",
        "n",
        F.floor(F.coalesce(F.sum(mass).over(smaller), F.lit(0)) / leaf).alias("at"),
        F.ceil(mass / leaf).alias("parts"),
    )
    placed = staged(
        families.join(cut, on=["family", "n"]).select(
            "family",
            "set_id",
            "n",
            (F.col("at") * 1000003 + F.pmod(F.xxhash64("set_id"), "parts")).alias("leaf"),
        ),
        "set-leaves",
    )
    leaves = placed.groupBy("family", "leaf").agg(
        F.min("n").alias("low"), F.max("n").alias("high"), F.sum("n").alias("mass")
    )
    a = leaves.select("family", *[F.col(c).alias(f"a_{c}") for c in ("leaf", "low", "high", "mass")])
    b = leaves.select("family", *[F.col(c).alias(f"b_{c}") for c in ("leaf", "low", "high")])
    alike = (100 * F.col("a_high") >= percent * F.col("b_low")) & (100 * F.col("b_high") >= percent * F.col("a_low"))
    pairs = a.join(b, on="family").filter((F.col("a_leaf") <= F.col("b_leaf")) & alike)
    total = leaves.agg(F.coalesce(F.sum("mass"), F.lit(0))).first()[0]
    # Small families share tasks; a pair of leaves of a large one has its own.
    shared = F.pmod(F.xxhash64("family"), F.lit(max(1, ceil(total / leaf))))
    own = F.xxhash64("family", "a_leaf", "b_leaf")
    pairs = pairs.withColumn("task", F.when(F.col("a_mass") * 4 < leaf, shared).otherwise(own))
    here = pairs.select("task", "family", F.col("a_leaf").alias("a"), F.col("b_leaf").alias("b"))
    sides = here.withColumn("side", F.lit(0)).withColumn("leaf", F.col("a")).unionByName(
        here.filter("a <> b").withColumn("side", F.lit(1)).withColumn("leaf", F.col("b"))
    )
    return placed.join(sides, on=["family", "leaf"]).select("task", "family", "a", "b", "side", "set_id")


def join_similar(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    leaf: int = 1 << 20,
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the
    smallest id reachable by links. Null, empty and blank texts have no
    shingles and link with nothing. Repeated rows and equal texts fall into
    one component. ``leaf`` is the number of shingles a task compares at a time.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    described = staged(source.mapInArrow(_describe(width, percent), _SETS), "shingle-sets")

    shown = described.filter("contents IS NOT NULL").select("set_id", F.explode("contents").alias("content"))
    # A running first value passes over a content's sets in order and never holds them together.
    so_far = Window.partitionBy("content").orderBy("set_id").rowsBetween(Window.unboundedPreceding, 0)
    spokes = shown.select(F.col("set_id").alias("src"), F.first("set_id").over(so_far).alias("dst"))
    shared = staged(spokes.filter("src <> dst").distinct(), "shared-contents")
    families = _components(staged(_contracted(shared), "shared-contents-contracted"))

    one = described.filter("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")
    )
    members = staged(
        families.select(F.col("id").alias("set_id"), F.col("label").alias("family")).join(one, on="set_id"), "set-families"
    )
    tasks = _tasks(members.select("family", "set_id", "n"), percent, leaf)
    texts = source.join(light(members.select("doc_id", "set_id")), on="doc_id")
    links = staged(
        texts.join(tasks, on="set_id").groupBy("task").applyInArrow(_resolve(width, percent), _LINKS), "similar-sets"
    )
    labels = _components(links).select(F.col("id").alias("set_id"), F.col("label").alias("component"))
    classes = staged(
        one.join(labels, on="set_id", how="left").select(
            "set_id", F.coalesce("component", "set_id").alias("component"), "doc_id"
        ),
        "set-components",
    )
    least = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = classes.join(least, on="component").select("set_id", "component_id")
    return described.join(of_set, on="set_id", how="left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
