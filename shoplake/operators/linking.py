"""Entity resolution of farmers across shops by connected components.

Records that share a link key (a normalised mobile number, or the same
normalised name in the same village) belong to the same person, and links
are transitive.  Instead of pairing every two records of a key (quadratic in
the key's size), every record points at its keys: a bipartite graph whose
connected components are the persons.  Components are found by iterative
minimum-label propagation with pointer jumping, in plain DataFrame joins and
grouped minimums; lineage is cut every round with a reliable checkpoint in
the shared checkpoint folder.  Both sides of these joins grow with the number of
records, so they are merge joins: broadcasts would send all labels through the
driver in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.keys import global_key
from shoplake.functions.text import person_name_key
from shoplake.functions.values import mobile_key, strip_ws
from shoplake.operators.snapshots import TENANT, latest_distinct
from shoplake.session import ensure_checkpoint_dir


def connected_components(members: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Components of the bipartite graph given as ``(node, key)`` rows.

    Returns ``(node, component)`` where ``component`` is the smallest node of
    the component.  Nodes must all appear in ``members``; a node without keys
    can be given with a null key and forms its own component.
    """
    ensure_checkpoint_dir(members.sparkSession)
    members = members.select("node", "key").distinct()
    edges = members.where(F.col("key").isNotNull()).checkpoint()
    labels = members.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(max_rounds):
        key_min = edges.join(labels.hint("merge"), "node").groupBy("key").agg(F.min("label").alias("kl"))
        node_min = edges.join(key_min.hint("merge"), "key").groupBy("node").agg(F.min("kl").alias("nl"))
        step = labels.join(node_min.hint("merge"), "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label"))
        # Pointer jumping: take the label of one's label, which halves path lengths.
        hop = step.select(F.col("node").alias("label"), F.col("label").alias("ll"))
        jumped = step.join(hop.hint("merge"), "label", "left").select(
            "node", F.least("label", F.coalesce("ll", "label")).alias("label")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old").hint("merge"), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def link_keys(customers: DataFrame) -> DataFrame:
    """``(node, key)`` rows: global customer id and each link key of its rows (null when none)."""
    c = latest_distinct(customers).where(F.col("customer_id").isNotNull())
    node = global_key(TENANT, "customer_id")
    name = person_name_key(F.col("name"))
    village = strip_ws("village")
    by_mobile = F.concat(F.lit("m\u001f"), mobile_key("mobile"))
    by_name = F.when((name != "") & village.isNotNull(), F.concat(F.lit("n\u001f"), name, F.lit("\u001f"), village))
    rows = c.select(node.alias("node"), F.array(by_mobile, by_name).alias("ks"))
    return rows.select("node", F.explode("ks").alias("key"))


def cross_tenant_customer_linking(customers: DataFrame) -> DataFrame:
    """Person id (smallest member id) and component size for every customer of the newest backups."""
    comp = connected_components(link_keys(customers))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes.hint("merge"), "component").select(
        F.col("node").alias("global_customer_id"), F.col("component").alias("person_id"), "component_size")
