"""k-means over embedding vectors in exact integer arithmetic.

Components become integers, so a round's result does not depend on how Spark
adds up the vectors. A round is one aggregation: ``zip_with`` and ``aggregate``
give each vector's squared distance to every centroid, which are literal
arrays of the plan, ``array_min`` of (distance, number) picks the nearest, and
one sum per component moves the centroids. Only the centroids reach the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged

RESULT = (
    "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
)


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``v``, the components as floor(scale * x), of the vectors that can be compared.

    Vectors of another length and those with null, NaN or infinite components
    are left out. Squared distances must fit 64 bits.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    return vectors.filter((F.size("embedding") == dimensions) & usable).select("vec_id", scaled.alias("v"))


def _literal(centroid: list[int]) -> Column:
    return F.lit(centroid).cast("array<bigint>")


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the centroid with the smallest squared distance; of equal ones the first."""
    choices = []
    for number, centroid in enumerate(centroids):
        squares = F.zip_with(vector, _literal(centroid), lambda a, b: (a - b) * (a - b))
        total = F.aggregate(squares, F.lit(0).cast("bigint"), lambda sum_, square: sum_ + square)
        choices.append(F.struct(total.alias("distance"), F.lit(number).alias("cluster")))
    return F.array_min(F.array(*choices))


def first_centroids(vectors: DataFrame, k: int, seed: str) -> list[list[int]]:
    """The ``k`` vectors whose ids have the smallest keyed hashes."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = vectors.orderBy(key, "vec_id", "v").limit(k)
    return [list(r["v"]) for r in chosen.collect()]


def move_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The floored mean of each centroid's vectors; a centroid without vectors stays."""
    assigned = vectors.withColumn("near", nearest(F.col("v"), centroids)["cluster"])
    sums = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    moved = list(centroids)
    for near, n, *total in assigned.groupBy("near").agg(F.count(F.lit(1)), *sums).collect():
        moved[near] = [s // n for s in total]
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: str = "3"
) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) around ``k`` centroids.

    Returns per comparable vector its cluster and squared distance, the
    distances summed over its cluster and over all, and a hash of its final
    centroid. Vectors that cannot be compared have no row; repeated rows count
    and return as often as they occur, with a null id too. With fewer than
    ``k`` vectors each has a centroid; an empty table gives an empty result.
    """
    kept = staged(integer_vectors(vectors, dimensions, scale), "integer-vectors")
    centroids = first_centroids(kept, k, seed)
    if not centroids:
        return vectors.sparkSession.createDataFrame([], RESULT)
    for _ in range(rounds):
        centroids = move_centroids(kept, centroids)
    assigned = staged(kept.select("vec_id", nearest(F.col("v"), centroids).alias("near")), "assigned-vectors")
    inertia = dict(assigned.groupBy("near.cluster").agg(F.sum("near.distance")).collect())
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    per_cluster = _literal([inertia.get(number, 0) for number in range(len(centroids))])
    place = F.col("near.cluster")
    return assigned.select(
        "vec_id",
        place.alias("cluster"),
        F.col("near.distance").alias("distance"),
        per_cluster[place].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        F.lit(hashes)[place].alias("centroid_sha256"),
    )
