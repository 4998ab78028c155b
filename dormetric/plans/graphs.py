"""Grouping people linked through shared phones or shared rooms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormetric.operators.components import connected_components
from dormetric.operators.intervals import interval_blocks
from dormetric.sources.tables import Tables

# Prefix of room-block nodes: U+FFFF sorts after any phone number.
BLOCK_PREFIX = "\uffff"


def household_clusters(t: Tables) -> DataFrame:
    """Phones linked through students' main and second phones, as households."""
    students = t["students"]
    nodes = students.select(F.col("phone").alias("node")).unionByName(
        students.where(F.col("alt_phone").isNotNull()).select(F.col("alt_phone").alias("node"))
    )
    edges = students.where(F.col("alt_phone").isNotNull()).select(F.col("phone").alias("u"), F.col("alt_phone").alias("v"))
    return connected_components(nodes, edges).select(
        F.col("node").alias("phone"), F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size")
    )


def roommate_contact_groups(t: Tables) -> DataFrame:
    """Residents connected through chains of shared rooms in overlapping periods.

    Stays of one room are merged into blocks of intervals chained by overlaps;
    every phone is linked to the blocks of its stays, so linking costs one
    edge per stay instead of one per pair of roommates.
    """
    stays = t.rows("stays", "stay_id", "phone", "dorm_id", "room_no", "date_from", "date_to")
    blocks = interval_blocks(stays, ["dorm_id", "room_no"], "stay_id")
    # Block nodes sort after every phone, so a group's smallest node is a phone.
    block_node = F.concat(
        F.lit(BLOCK_PREFIX), F.col("dorm_id").cast("string"), F.lit("|"), F.col("room_no"), F.lit("|"), F.col("block").cast("string")
    )
    edges = blocks.select(F.col("phone").alias("u"), block_node.alias("v"))
    nodes = stays.select(F.col("phone").alias("node"))
    groups = connected_components(nodes, edges, counted=nodes)
    return groups.select(
        F.col("node").alias("phone"), F.col("component").alias("group_id"), F.col("component_size").alias("group_size")
    )


HOUSEHOLD_CLUSTERS_SQL = """
WITH RECURSIVE st AS (SELECT DISTINCT * FROM students),
e AS (SELECT phone AS a, alt_phone AS b FROM st WHERE alt_phone IS NOT NULL
      UNION SELECT alt_phone, phone FROM st WHERE alt_phone IS NOT NULL),
n AS (SELECT phone AS node FROM st UNION SELECT alt_phone FROM st WHERE alt_phone IS NOT NULL),
reach(node, other) AS (SELECT node, node FROM n UNION SELECT reach.node, e.b FROM reach JOIN e ON e.a = reach.other),
lab AS (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node)
SELECT node AS phone, cluster_id, CAST(COUNT(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size FROM lab
"""

ROOMMATE_CONTACT_GROUPS_SQL = """
WITH RECURSIVE sy AS (SELECT DISTINCT * FROM stays),
v AS (SELECT * FROM sy WHERE date_to IS NULL OR date_to > date_from),
e AS (SELECT DISTINCT a.phone AS a, b.phone AS b FROM v a JOIN v b
      ON a.dorm_id = b.dorm_id AND a.room_no = b.room_no AND a.phone <> b.phone
      AND (a.date_to IS NULL OR a.date_to > b.date_from) AND (b.date_to IS NULL OR b.date_to > a.date_from)),
n AS (SELECT DISTINCT phone AS node FROM sy),
reach(node, other) AS (SELECT node, node FROM n UNION SELECT reach.node, e.b FROM reach JOIN e ON e.a = reach.other),
lab AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node)
SELECT node AS phone, group_id, CAST(COUNT(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size FROM lab
"""
