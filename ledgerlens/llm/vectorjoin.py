"""Near-duplicate vectors by an exact metric range join.

Vectors count as linked when their labels are equal and their cosine reaches a
threshold, which on unit vectors is a largest distance. A sample of vectors
serves as pivots. Every vector lives in the cell of its nearest pivot, and by
the triangle inequality it can be near a vector of another cell only if that
cell's pivot is at most twice the range farther away than its own. Of two such
cells one hosts copies of the other's vectors, so each pair meets exactly once;
a cell compares its own vectors with each other and with its guests.

Equal vectors are compared once, with their number as weight. Large cells are
compared block by block, and a block reports counts and a spanning forest of
its links, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged
from ledgerlens.operators.graph import connected_components

MAX_PIVOTS = 4096
_STRIP = 512
_ROUTED = "label long, cell int, home boolean, rep long, copies long, unit array<double>"


def _pivots(reps: DataFrame, cell_size: int) -> dict[tuple[int, int], np.ndarray]:
    """Unit pivots by label and length: about one vector in ``cell_size``, ``MAX_PIVOTS`` in all at most."""
    n = reps.count()
    share = min(1 / cell_size, MAX_PIVOTS / 2 / max(n, 1))
    picked = (
        reps.filter(F.pmod(F.xxhash64("rep"), F.lit(1 << 30)) < int(share * (1 << 30)))
        .select("label", "vector")
        .limit(MAX_PIVOTS)
        .collect()
    )
    by_label: dict[tuple[int, int], list] = {}
    for row in picked:
        vector = np.array(row["vector"], dtype=np.float64)
        by_label.setdefault((row["label"], len(vector)), []).append(vector / np.linalg.norm(vector))
    return {kind: np.stack(vectors) for kind, vectors in by_label.items()}


def _hosts(cells: np.ndarray, home: int) -> np.ndarray:
    """Which cells take in the vectors of ``home``: of two cells always exactly one hosts the other's, and ``home`` its own."""
    return (cells == home) | ((cells < home) == ((cells + home) % 2 == 0))


def _route(reps: DataFrame, pivots: dict[tuple[int, int], np.ndarray], reach: float) -> DataFrame:
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for label, rep, copies, vector in zip(*(c.to_pylist() for c in batch.columns)):
                unit = np.array(vector, dtype=np.float64)
                unit /= np.linalg.norm(unit)
                own = pivots.get((label, len(unit)))
                if own is None:
                    out.append((label, -1, True, rep, copies, unit))
                    continue
                far = np.sqrt(np.maximum(2 - 2 * (own @ unit), 0))
                home = int(far.argmin())
                for cell in np.flatnonzero((far <= far[home] + 2 * reach + 1e-9) & _hosts(np.arange(len(far)), home)).tolist():
                    out.append((label, cell, cell == home, rep, copies, unit))
            for at in range(0, len(out), 8192):
                label, cell, home, rep, copies, unit = zip(*out[at : at + 8192])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(label, pa.int64()),
                        pa.array(cell, pa.int32()),
                        pa.array(home, pa.bool_()),
                        pa.array(rep, pa.int64()),
                        pa.array(copies, pa.int64()),
                        pa.array(unit, pa.list_(pa.float64())),
                    ],
                    names=["label", "cell", "home", "rep", "copies", "unit"],
                )

    return reps.select("label", "rep", "copies", "vector").mapInArrow(route, _ROUTED)


def _compare(cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy()
        within = table.column("h")[0] == table.column("g")[0]
        rep, copies = table.column("rep").to_numpy(), table.column("copies").to_numpy()
        sizes = pc.list_value_length(table.column("unit")).to_numpy()
        flat = table.column("unit").combine_chunks().flatten().to_numpy()
        links = np.zeros(len(rep), dtype=np.int64)
        root = rep.copy()
        for size in np.unique(sizes):
            some = sizes == size
            unit = flat[np.repeat(some, sizes)].reshape(-1, size)
            where = np.cumsum(some) - 1
            a = np.flatnonzero(some & (side == 0))
            b = a if within else np.flatnonzero(some & (side == 1))
            near = np.zeros((len(a), len(b)), dtype=bool)
            for at in range(0, len(a), _STRIP):
                near[at : at + _STRIP] = unit[where[a[at : at + _STRIP]]] @ unit[where[b]].T >= cosine
            if within:
                np.fill_diagonal(near, False)
            linked_a, linked_b = near.any(axis=1), near.any(axis=0)
            near, a, b = near[linked_a][:, linked_b], a[linked_a], b[linked_b]
            for at in range(0, len(a), _STRIP):
                strip, some_a = near[at : at + _STRIP], a[at : at + _STRIP]
                links[some_a] += strip @ copies[b]
                if not within:
                    links[b] += copies[some_a] @ strip
            _spread_least(near, a, b, root)
        found = links > 0
        return pa.table({"rep": rep[found], "links": links[found], "root": root[found]})

    return compare


def _spread_least(near: np.ndarray, a: np.ndarray, b: np.ndarray, root: np.ndarray) -> None:
    """Pass the smallest id along the links between ``a`` and ``b`` until it is the same all over a component."""
    top = np.iinfo(np.int64).max
    changed = len(a) > 0
    while changed:
        before = root.copy()
        for at in range(0, len(a), _STRIP):
            strip, some = near[at : at + _STRIP], a[at : at + _STRIP]
            low = np.minimum(root[some], np.where(strip, root[b], top).min(axis=1))
            root[some] = low
            root[b] = np.minimum(root[b], np.where(strip, low[:, None], top).min(axis=0))
        changed = (root != before).any()


def link_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    cell_size: int = 8192,
    block: int = 4096,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id reachable by links, and a vector is kept if that is its
    own. Vectors without a label, and those that are null, empty or zero or
    hold null or non-finite components, link with nothing. Vectors of
    different lengths never link. Rows that repeat an id with its vector count as
    one vector and are each returned. Other columns are ignored.
    """
    rows = vectors.select(
        F.col(id_column).alias("vec_id"),
        F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(
        F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False)
    )
    valid = rows.filter(usable)
    reps = staged(
        valid.groupBy("label", "vector", "vec_id").agg(F.lit(1)).groupBy("label", "vector").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")),
        "vector-classes",
    )
    # On unit vectors a cosine c is a distance of sqrt(2 - 2c).
    reach = float(np.sqrt(2 - 2 * cosine))
    routed = staged(_route(reps, _pivots(reps, cell_size), reach), "vector-cells")
    counts = routed.groupBy("label", "cell").agg(
        F.ceil(F.sum(F.col("home").cast("int")) / block).cast("int").alias("homes"),
        F.ceil(F.sum((~F.col("home")).cast("int")) / block).cast("int").alias("guests"),
    )
    # A cell's blocks are numbered, those of its own vectors first; each of these meets itself and all later blocks.
    sized = routed.join(counts.filter("homes > 0"), on=["label", "cell"])
    spread = F.xxhash64("rep")
    guest = F.col("homes") + F.pmod(spread, F.greatest("guests", F.lit(1)))
    blocks = sized.select(
        "label",
        "cell",
        "rep",
        "copies",
        "unit",
        F.when(F.col("home"), F.pmod(spread, "homes")).otherwise(guest).cast("int").alias("own"),
        F.explode(
            F.sequence(F.lit(0), F.col("homes") - 1 + F.when(F.col("home"), F.col("guests")).otherwise(0))
        ).alias("other"),
    )
    met = blocks.select(
        "label",
        "cell",
        F.least("own", "other").alias("h"),
        F.greatest("own", "other").alias("g"),
        (F.col("other") < F.col("own")).cast("int").alias("side"),
        "rep",
        "copies",
        "unit",
    )
    found = staged(
        met.groupBy("label", "cell", "h", "g").applyInArrow(_compare(cosine), "rep long, links long, root long"),
        "vector-links",
    )
    one_way = found.filter("root <> rep").select(F.col("rep").alias("src"), F.col("root").alias("dst"))
    edges = one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    labels = connected_components(edges.select(F.col("src").alias("id")).distinct(), edges)
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = staged(_classes(reps, links, labels), "vector-components")
    linked = valid.join(classes, on=["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _classes(reps: DataFrame, links: DataFrame, labels: DataFrame) -> DataFrame:
    component = labels.select(F.col("id").alias("rep"), F.col("label").alias("component"))
    return (
        reps.join(links, on="rep", how="left")
        .join(component, on="rep", how="left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        )
    )
