"""Cascading deletes and key changes over the foreign-key graph.

Deletes walk the graph parents first: each table's removed rows are found
with a semi-join against the removed keys of its parent, and the kept rows
with the matching anti-join. No-action edges are checked after the cascade.
Changed tables are written as new versions; the result counts rows as stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormetric.functions.text import PHONE_PATTERN
from dormetric.sources.store import TableStore
from dormetric.sources.tables import Tables
from dormetric.session import materialize

COUNT_SCHEMA = "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint"


def _counts(name: str, before: DataFrame, removed_keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """One row ``name, rows_before, rows_removed, rows_after`` in a single pass."""
    hit = removed_keys.select(*on).distinct().withColumn("_hit", F.lit(1))
    return (
        before.join(hit, list(on), "left")
        .agg(F.count(F.lit(1)).alias("rows_before"), F.count("_hit").alias("rows_removed"))
        .select(
            F.lit(name).alias("table_name"),
            "rows_before",
            "rows_removed",
            (F.col("rows_before") - F.col("rows_removed")).alias("rows_after"),
        )
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def malformed_resident_phones(t: Tables) -> DataFrame:
    return t.raw("residents").where(~F.col("phone").rlike(PHONE_PATTERN)).select("phone").distinct()


def cascade_delete_residents(t: Tables, store: TableStore, phones: DataFrame | None = None) -> DataFrame:
    """Delete residents and their invoices, student records, stays, activity rows and enrollments.

    ``phones`` (a one-column DataFrame) defaults to the residents phones that
    are not exactly nine digits.
    """
    t = store.over(t)
    keys = (malformed_resident_phones(t) if phones is None else phones.select("phone").distinct()).transform(materialize)
    removed_students = t.raw("students").join(keys, "phone", "left_semi").select("student_id").distinct()
    plan = [
        ("residents", keys, ["phone"]),
        ("invoices", keys, ["phone"]),
        ("students", keys, ["phone"]),
        ("stays", keys, ["phone"]),
        ("student_activities", removed_students, ["student_id"]),
        ("enrollments", removed_students, ["student_id"]),
    ]
    summary = []
    for name, removed, on in plan:
        raw = t.raw(name)
        summary.append(_counts(name, raw, removed, on))
        store.write(name, raw.join(removed.select(*on).distinct(), on, "left_anti"))
    return _union(summary)


def restrict_delete_dormitories(t: Tables, dorm_ids: Sequence[int] = (1, 3, 5)) -> DataFrame:
    """Rooms that block deleting ``dorm_ids``: the price cascade would leave them
    pointing to a deleted building."""
    prices = t.raw("prices").select("dorm_id", "room_type_id")
    return (
        t.raw("rooms")
        .where(F.col("dorm_id").isin(list(dorm_ids)))
        .join(prices, ["dorm_id", "room_type_id"], "left_anti")
        .select("dorm_id", "room_no", "room_type_id")
        .distinct()
    )


def cascade_delete_dormitories(t: Tables, store: TableStore, dorm_ids: Sequence[int] = (1, 3, 5)) -> DataFrame:
    """Delete buildings with their prices, rooms and stays, unless a room of a
    deleted building is out of the cascade's reach; then nothing is removed."""
    t = store.over(t)
    spark = t.spark
    ids = spark.createDataFrame([(int(i),) for i in dorm_ids], "dorm_id long")
    removed_prices = t.raw("prices").join(ids, "dorm_id", "left_semi").select("dorm_id", "room_type_id").distinct()
    removed_rooms = t.raw("rooms").join(removed_prices, ["dorm_id", "room_type_id"], "left_semi").select(
        "room_no", "dorm_id"
    ).distinct()
    blocked = not restrict_delete_dormitories(t, dorm_ids).isEmpty()
    if blocked:
        store.write("blocked_deletes", restrict_delete_dormitories(t, dorm_ids))
        # A blocked deletion removes nothing.
        ids, removed_prices, removed_rooms = (d.where(F.lit(False)) for d in (ids, removed_prices, removed_rooms))
    plan = [
        ("dormitories", ids, ["dorm_id"]),
        ("prices", removed_prices, ["dorm_id", "room_type_id"]),
        ("rooms", removed_rooms, ["room_no", "dorm_id"]),
        ("stays", removed_rooms, ["room_no", "dorm_id"]),
    ]
    summary = []
    for name, removed, on in plan:
        raw = t.raw(name)
        summary.append(_counts(name, raw, removed, on))
        if not blocked:
            store.write(name, raw.join(removed.select(*on).distinct(), on, "left_anti"))
    return _union(summary)


def default_phone_repairs(t: Tables) -> DataFrame:
    """Repairs for residents phones that are not nine digits: the digits kept,
    left-padded with zeros to nine."""
    bad = malformed_resident_phones(t).where(F.col("phone").rlike(r"\A[0-9]{1,8}\z"))
    return bad.select(F.col("phone").alias("old_phone"), F.lpad("phone", 9, "0").alias("new_phone"))


def cascade_update_phone(t: Tables, store: TableStore, mapping: DataFrame | None = None) -> DataFrame:
    """Change residents' phone numbers and rewrite every reference to them.

    ``mapping`` has ``old_phone, new_phone``. A pair is refused when its new
    phone already belongs to a resident or when either phone appears in
    another pair. Refused pairs are written with their reason; the stored
    residents are checked to keep unique phones.
    """
    t = store.over(t)
    pairs = (default_phone_repairs(t) if mapping is None else mapping).select("old_phone", "new_phone").distinct()
    pairs = pairs.transform(materialize)
    uses = (
        pairs.select(F.col("old_phone").alias("p"))
        .unionAll(pairs.select(F.col("new_phone").alias("p")))
        .groupBy("p")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    existing = t.raw("residents").select(F.col("phone").alias("new_phone")).distinct().withColumn("_taken", F.lit(True))
    u_old = uses.select(F.col("p").alias("old_phone"), F.col("uses").alias("u_old"))
    u_new = uses.select(F.col("p").alias("new_phone"), F.col("uses").alias("u_new"))
    checked = pairs.join(existing, "new_phone", "left").join(u_old, "old_phone", "left").join(u_new, "new_phone", "left")
    reason = F.when(F.col("_taken").isNotNull(), "new_phone_exists").when(
        (F.col("u_old") > 1) | (F.col("u_new") > 1), "phone_in_several_pairs"
    )
    checked = checked.withColumn("reason", reason)
    store.write("refused_phone_changes", checked.where(F.col("reason").isNotNull()).select("old_phone", "new_phone", "reason"))
    accepted = checked.where(F.col("reason").isNull()).select(F.col("old_phone").alias("phone"), "new_phone")
    summary = []
    for name in ("residents", "invoices", "students", "stays"):
        raw = t.raw(name)
        joined = raw.join(accepted, "phone", "left")
        summary.append(
            joined.agg(F.count("new_phone").alias("rows_rewritten")).select(
                F.lit(name).alias("table_name"), "rows_rewritten"
            )
        )
        cols = [F.coalesce("new_phone", "phone").alias("phone") if c == "phone" else F.col(c) for c in raw.columns]
        store.write(name, joined.select(*cols))
    dupes = store.read("residents").groupBy("phone").count().where(F.col("count") > 1)
    store.write("phone_key_check", dupes)
    return _union(summary)


RESTRICT_DELETE_DORMITORIES_SQL = """
SELECT DISTINCT r.dorm_id, r.room_no, r.room_type_id FROM rooms r
WHERE r.dorm_id IN (1, 3, 5)
  AND NOT EXISTS (SELECT 1 FROM prices p WHERE p.dorm_id = r.dorm_id AND p.room_type_id = r.room_type_id)
"""

CASCADE_DELETE_RESIDENTS_SQL = """
WITH k AS (SELECT DISTINCT phone FROM residents WHERE NOT regexp_full_match(phone, '[0-9]{9}')),
s AS (SELECT DISTINCT student_id FROM students WHERE phone IN (SELECT phone FROM k))
SELECT 'residents' AS table_name, COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE phone IN (SELECT phone FROM k)) AS rows_removed,
       COUNT(*) FILTER (WHERE phone NOT IN (SELECT phone FROM k)) AS rows_after FROM residents
UNION ALL SELECT 'invoices', COUNT(*), COUNT(*) FILTER (WHERE phone IN (SELECT phone FROM k)),
       COUNT(*) - COUNT(*) FILTER (WHERE phone IN (SELECT phone FROM k)) FROM invoices
UNION ALL SELECT 'students', COUNT(*), COUNT(*) FILTER (WHERE phone IN (SELECT phone FROM k)),
       COUNT(*) - COUNT(*) FILTER (WHERE phone IN (SELECT phone FROM k)) FROM students
UNION ALL SELECT 'stays', COUNT(*), COUNT(*) FILTER (WHERE phone IN (SELECT phone FROM k)),
       COUNT(*) - COUNT(*) FILTER (WHERE phone IN (SELECT phone FROM k)) FROM stays
UNION ALL SELECT 'student_activities', COUNT(*), COUNT(*) FILTER (WHERE student_id IN (SELECT student_id FROM s)),
       COUNT(*) - COUNT(*) FILTER (WHERE student_id IN (SELECT student_id FROM s)) FROM student_activities
UNION ALL SELECT 'enrollments', COUNT(*), COUNT(*) FILTER (WHERE student_id IN (SELECT student_id FROM s)),
       COUNT(*) - COUNT(*) FILTER (WHERE student_id IN (SELECT student_id FROM s)) FROM enrollments
"""

CASCADE_DELETE_DORMITORIES_SQL = """
WITH ids AS (SELECT * FROM (VALUES (1), (3), (5)) v(dorm_id)),
blocked AS (SELECT COUNT(*) > 0 AS b FROM rooms r WHERE r.dorm_id IN (SELECT dorm_id FROM ids)
            AND NOT EXISTS (SELECT 1 FROM prices p WHERE p.dorm_id = r.dorm_id AND p.room_type_id = r.room_type_id)),
gone AS (SELECT dorm_id FROM ids WHERE NOT (SELECT b FROM blocked)),
rp AS (SELECT DISTINCT dorm_id, room_type_id FROM prices WHERE dorm_id IN (SELECT dorm_id FROM gone)),
rr AS (SELECT DISTINCT r.room_no, r.dorm_id FROM rooms r JOIN rp ON rp.dorm_id = r.dorm_id AND rp.room_type_id = r.room_type_id),
c AS (
  SELECT 'dormitories' AS table_name, COUNT(*) AS rows_before,
         COUNT(*) FILTER (WHERE dorm_id IN (SELECT dorm_id FROM gone)) AS rows_removed FROM dormitories
  UNION ALL SELECT 'prices', COUNT(*), COUNT(*) FILTER (WHERE dorm_id IN (SELECT dorm_id FROM gone)) FROM prices
  UNION ALL SELECT 'rooms', COUNT(*), COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM rr WHERE rr.room_no = rooms.room_no
                                                                   AND rr.dorm_id = rooms.dorm_id)) FROM rooms
  UNION ALL SELECT 'stays', COUNT(*), COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM rr WHERE rr.room_no = stays.room_no
                                                                   AND rr.dorm_id = stays.dorm_id)) FROM stays)
SELECT table_name, rows_before, rows_removed, rows_before - rows_removed AS rows_after FROM c
"""

CASCADE_UPDATE_PHONE_SQL = """
WITH bad AS (SELECT DISTINCT phone AS old_phone, lpad(phone, 9, '0') AS new_phone FROM residents
             WHERE NOT regexp_full_match(phone, '[0-9]{9}') AND regexp_full_match(phone, '[0-9]{1,8}')),
uses AS (SELECT p, COUNT(*) AS n FROM (SELECT old_phone AS p FROM bad UNION ALL SELECT new_phone FROM bad) GROUP BY p),
ok AS (SELECT * FROM bad WHERE new_phone NOT IN (SELECT phone FROM residents)
       AND (SELECT n FROM uses WHERE p = old_phone) = 1 AND (SELECT n FROM uses WHERE p = new_phone) = 1)
SELECT 'residents' AS table_name, COUNT(*) FILTER (WHERE phone IN (SELECT old_phone FROM ok)) AS rows_rewritten FROM residents
UNION ALL SELECT 'invoices', COUNT(*) FILTER (WHERE phone IN (SELECT old_phone FROM ok)) FROM invoices
UNION ALL SELECT 'students', COUNT(*) FILTER (WHERE phone IN (SELECT old_phone FROM ok)) FROM students
UNION ALL SELECT 'stays', COUNT(*) FILTER (WHERE phone IN (SELECT old_phone FROM ok)) FROM stays
"""
