"""Connected components of customers linked by shared devices.

Each device links its customers to the device's smallest customer id (a
star, so edges grow with device-customer pairs, never with pairs of
customers). Components come from min-label propagation with pointer
jumping: every round each node takes the smallest label among itself and
its neighbours, then the label of its label. Rounds are DataFrame joins and
aggregates; the edges and each round's labels are checkpointed to the shared checkpoint
folder, which keeps the plan short and lets a lost executor's work be
re-read instead of recomputed from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.workspace import shared_root


def star_edges(pairs: DataFrame, node: str, via: str) -> DataFrame:
    """Undirected edges (src, dst) joining each node to its group's smallest node."""
    centre = pairs.groupBy(via).agg(F.min(node).alias("__centre"))
    spokes = pairs.join(centre, on=via).filter(F.col(node) != F.col("__centre"))
    one_way = spokes.select(F.col(node).alias("src"), F.col("__centre").alias("dst"))
    return one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label) with label the smallest id of the node's component.

    ``edges`` holds each link in both directions. Labels only ever fall, so
    the search ends when their sum stays the same.
    """
    shared_root(nodes.sparkSession)
    edges = edges.select("src", "dst").checkpoint()
    labels = nodes.select(F.col("id"), F.col("id").alias("label")).checkpoint()
    total = _label_sum(labels)
    while True:
        neighbour = (
            edges.join(labels.withColumnRenamed("id", "dst"), on="dst")
            .groupBy("src")
            .agg(F.min("label").alias("__nl"))
        )
        step = labels.join(neighbour.withColumnRenamed("src", "id"), on="id", how="left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("__nl"), F.col("label"))).alias("label")
        )
        step = step.checkpoint()
        parent = step.select(F.col("id").alias("label"), F.col("label").alias("__pl"))
        labels = step.join(parent, on="label", how="left").select(
            "id", F.coalesce(F.col("__pl"), F.col("label")).alias("label")
        ).checkpoint()
        before, total = total, _label_sum(labels)
        if total == before:
            return labels


def _label_sum(labels: DataFrame):
    return labels.agg(F.sum(F.col("label").cast("decimal(20,0)"))).first()[0]


def device_groups(txns: DataFrame) -> DataFrame:
    """Customers in components of two or more, with group id, size and shared devices."""
    pairs = (
        txns.filter(F.col("customer_id").isNotNull() & F.col("device_id").isNotNull())
        .select("device_id", "customer_id")
        .distinct()
    )
    edges = star_edges(pairs, "customer_id", "device_id")
    nodes = edges.select(F.col("src").alias("id")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    shared = pairs.groupBy("device_id").agg(F.count(F.lit(1)).alias("__users")).filter(F.col("__users") > 1)
    per_customer = (
        pairs.join(shared, on="device_id", how="left_semi")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("shared_devices"))
    )
    grouped = labels.join(sizes, on="label").filter(F.col("group_size") >= 2)
    return grouped.join(per_customer, grouped["id"] == per_customer["customer_id"], "left").select(
        grouped["id"].alias("customer_id"),
        F.col("label").alias("group_id"),
        F.col("group_size").cast("long").alias("group_size"),
        F.coalesce(F.col("shared_devices"), F.lit(0)).cast("long").alias("shared_devices"),
    )
