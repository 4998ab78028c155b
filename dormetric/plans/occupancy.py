"""Occupancy analytics: beds and stays per month, overbooked rooms, residents
holding overlapping stays, and who lives where by nationality and faculty."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dormetric.functions.clock import DEFAULT_AS_OF, AsOf, clock, is_current
from dormetric.operators.intervals import covers_something, max_concurrency
from dormetric.plans.reports import priced_rooms
from dormetric.sources.tables import Tables


def room_capacity(t: Tables) -> DataFrame:
    """``dorm_id, room_no, capacity`` of every room; 2 for a double, else 1."""
    return (
        t["rooms"]
        .join(t["room_types"], "room_type_id", "left")
        .select(
            "dorm_id",
            "room_no",
            F.when(F.col("label").contains("2-os"), 2).otherwise(1).cast("int").alias("capacity"),
        )
    )


def occupancy_by_month(
    t: Tables, first: dt.date = dt.date(2020, 10, 1), last: dt.date = dt.date(2025, 6, 1)
) -> DataFrame:
    """Beds and stays covering the first day of each month, per building.

    A stay covers the month starts from the first one on or after its start
    up to the last one before its end: a +1 and a -1 event on the month
    calendar, summed per building.
    """
    lo, hi = F.lit(first), F.lit(last)
    beds = room_capacity(t).groupBy("dorm_id").agg(F.sum("capacity").cast("long").alias("beds"))
    grid = beds.select("dorm_id", "beds", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month"))

    def next_month_start(c):
        return F.when(F.trunc(c, "month") == c, c).otherwise(F.add_months(F.trunc(c, "month"), 1))

    stays = t["stays"].where(covers_something())
    enter = F.greatest(next_month_start(F.col("date_from")), lo)
    leave = next_month_start(F.col("date_to"))
    ev = stays.select("dorm_id", enter.alias("month"), F.lit(1).alias("d")).unionByName(
        stays.where(F.col("date_to").isNotNull()).select(
            "dorm_id", F.greatest(leave, lo).alias("month"), F.lit(-1).alias("d")
        )
    )
    ev = ev.where(F.col("month") <= hi).groupBy("dorm_id", "month").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("dorm_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(ev, ["dorm_id", "month"], "left")
        .select(
            "dorm_id",
            "month",
            "beds",
            F.coalesce(F.sum("d").over(w), F.lit(0)).cast("long").alias("occupied"),
        )
        .orderBy("dorm_id", "month")
    )


def overbooked_rooms(t: Tables) -> DataFrame:
    """Rooms that at some time held more concurrent stays than beds, with the first such day."""
    peak = max_concurrency(t["stays"], ["dorm_id", "room_no"])
    return (
        room_capacity(t)
        .join(peak, ["dorm_id", "room_no"])
        .where(F.col("max_concurrent") > F.col("capacity"))
        .select("dorm_id", "room_no", "capacity", F.col("max_concurrent").cast("long"), "first_day")
    )


def overlapping_stays_by_resident(t: Tables) -> DataFrame:
    """Residents holding overlapping stays: stays, overlapping pairs, most at once."""
    stays = t["stays"]
    counts = stays.groupBy("phone").agg(F.count(F.lit(1)).alias("stays"))
    peak = max_concurrency(stays, ["phone"]).where(F.col("overlapping_pairs") > 0)
    return counts.join(peak, "phone").select(
        "phone", "stays", "overlapping_pairs", F.col("max_concurrent").cast("long")
    )


def current_residence(t: Tables, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """``dorm_id, phone`` pairs with a current stay."""
    return t.rows("stays", "dorm_id", "phone", "date_to").where(is_current(as_of)).select("dorm_id", "phone").distinct()


def nationality_mix_by_dorm(t: Tables, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Current student residents per building and nationality, spelling variants merged."""
    students = t["students"].select("student_id", "phone", F.lower(F.trim("nationality")).alias("nationality"))
    return (
        current_residence(t, as_of)
        .join(students, "phone")
        .select("dorm_id", "nationality", "student_id")
        .distinct()
        .groupBy("dorm_id", "nationality")
        .agg(F.count(F.lit(1)).alias("students"))
    )


def _living_students(t: Tables, as_of: AsOf) -> DataFrame:
    """``dorm_id, faculty_code, student_id``: who studies at a faculty and lives
    in a building at the clock. Faculty codes are trimmed and in upper case."""
    living = current_residence(t, as_of).join(t.rows("students", "student_id", "phone"), "phone")
    studying = t["enrollments"].where(
        F.col("date_to").isNull() | (F.col("date_to") > clock(as_of))
    ).select("student_id", F.upper(F.trim("faculty_code")).alias("faculty_code"))
    return living.join(studying, "student_id").select("dorm_id", "faculty_code", "student_id").distinct()


def faculty_presence_by_dorm(t: Tables, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Students of each faculty currently living in each building."""
    return _living_students(t, as_of).groupBy("dorm_id", "faculty_code").agg(F.count(F.lit(1)).alias("students"))


def dorm_faculties_report(t: Tables, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Each faculty's assigned buildings, its students living there and those
    living in none of them. A faculty without a building has one row."""
    code = F.upper(F.trim("faculty_code"))
    assigned = (
        t["dorm_faculties"].join(t["dormitories"].select("dorm_id"), "dorm_id", "left_semi")
        .select(code.alias("code"), "dorm_id").distinct()
    )
    living = _living_students(t, as_of).withColumnRenamed("faculty_code", "code")
    here = living.groupBy("code", "dorm_id").agg(F.count(F.lit(1)).alias("students_here"))
    elsewhere = (
        living.join(assigned.withColumn("own", F.lit(True)), ["code", "dorm_id"], "left")
        .groupBy("code", "student_id").agg(F.max("own").alias("own")).where(F.col("own").isNull())
        .groupBy("code").agg(F.count(F.lit(1)).alias("students_elsewhere"))
    )
    return (
        t["faculties"].withColumn("code", code)
        .join(assigned, "code", "left").join(here, ["code", "dorm_id"], "left").join(elsewhere, "code", "left")
        .select(
            "faculty_code", "name", "dorm_id",
            F.coalesce("students_here", F.lit(0)).alias("students_here"),
            F.coalesce("students_elsewhere", F.lit(0)).alias("students_elsewhere"),
        )
    )


def vacancy_losses(t: Tables, as_of: AsOf = DEFAULT_AS_OF, first: dt.date = dt.date(2020, 10, 1)) -> DataFrame:
    """Rent lost to empty beds per building and month, up to the last full month.

    Each room's occupancy changes only on the days a stay begins or ends, so a
    room is a row per change and per month start, weighted by the days until
    the next. An overbooked room has no empty beds.
    """
    lo, hi = F.lit(first), F.to_date(F.date_trunc("month", clock(as_of)))
    rooms = priced_rooms(t).select("dorm_id", "room_no", "capacity", "price")
    months = rooms.where(lo < hi).select(
        "dorm_id", "room_no", F.explode(F.sequence(lo, F.add_months(hi, -1), F.expr("INTERVAL 1 MONTH"))).alias("day"), F.lit(0).alias("change")
    )
    stays = t["stays"].where(covers_something()).where((F.col("date_from") < hi) & (F.col("date_to").isNull() | (F.col("date_to") > lo)))
    changes = stays.select("dorm_id", "room_no", F.greatest("date_from", lo).alias("day"), F.lit(1).alias("change")).unionByName(
        stays.where(F.col("date_to") < hi).select("dorm_id", "room_no", F.col("date_to").alias("day"), F.lit(-1).alias("change"))
    )
    days = months.unionByName(changes).groupBy("dorm_id", "room_no", "day").agg(F.sum("change").alias("change"))
    room = Window.partitionBy("dorm_id", "room_no").orderBy("day")
    spells = days.select(
        "dorm_id", "room_no", F.to_date(F.trunc("day", "month")).alias("month"),
        F.sum("change").over(room).alias("occupied"),
        F.date_diff(F.coalesce(F.lead("day").over(room), hi), F.col("day")).alias("days"),
    )
    empty = F.greatest(F.col("capacity") - F.col("occupied"), F.lit(0)) * F.col("days")
    return (
        spells.join(rooms, ["dorm_id", "room_no"]).withColumn("empty", empty)
        .groupBy("dorm_id", "month")
        .agg(
            F.sum(F.col("capacity") * F.col("days")).cast("long").alias("bed_days"),
            F.sum("empty").cast("long").alias("empty_bed_days"),
            F.sum(F.col("price") * F.col("empty").cast("decimal(10,0)")).cast("double").alias("rent"),
        )
        .select("dorm_id", "month", "bed_days", "empty_bed_days", (F.col("rent") / F.day(F.last_day("month"))).alias("lost_rent"))
    )


OCCUPANCY_BY_MONTH_SQL = """
WITH r AS (SELECT DISTINCT * FROM rooms), rt AS (SELECT DISTINCT * FROM room_types),
sy AS (SELECT DISTINCT * FROM stays),
b AS (SELECT r.dorm_id, SUM(CASE WHEN rt.label LIKE '%2-os%' THEN 2 ELSE 1 END) AS beds
      FROM r LEFT JOIN rt ON rt.room_type_id = r.room_type_id GROUP BY r.dorm_id),
m AS (SELECT CAST(unnest(generate_series(DATE '2020-10-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT b.dorm_id, m.month, CAST(b.beds AS BIGINT) AS beds,
       CAST((SELECT COUNT(*) FROM sy WHERE sy.dorm_id = b.dorm_id AND sy.date_from <= m.month
             AND (sy.date_to IS NULL OR sy.date_to > m.month)) AS BIGINT) AS occupied
FROM b, m
"""

OVERBOOKED_ROOMS_SQL = """
WITH r AS (SELECT DISTINCT * FROM rooms), rt AS (SELECT DISTINCT * FROM room_types),
sy AS (SELECT DISTINCT * FROM stays WHERE date_to IS NULL OR date_to > date_from),
cap AS (SELECT r.dorm_id, r.room_no, CAST(CASE WHEN rt.label LIKE '%2-os%' THEN 2 ELSE 1 END AS INTEGER) AS capacity
        FROM r LEFT JOIN rt ON rt.room_type_id = r.room_type_id),
c AS (SELECT a.dorm_id, a.room_no, a.date_from AS day, COUNT(*) AS n FROM sy a JOIN sy b
      ON a.dorm_id = b.dorm_id AND a.room_no = b.room_no AND b.date_from <= a.date_from
      AND (b.date_to IS NULL OR b.date_to > a.date_from)
      GROUP BY a.dorm_id, a.room_no, a.date_from, a.stay_id),
mx AS (SELECT dorm_id, room_no, max(n) AS max_concurrent FROM c GROUP BY 1, 2)
SELECT cap.dorm_id, cap.room_no, cap.capacity, CAST(mx.max_concurrent AS BIGINT) AS max_concurrent,
       (SELECT min(day) FROM c WHERE c.dorm_id = mx.dorm_id AND c.room_no = mx.room_no
        AND c.n = mx.max_concurrent) AS first_day
FROM cap JOIN mx ON mx.dorm_id = cap.dorm_id AND mx.room_no = cap.room_no
WHERE mx.max_concurrent > cap.capacity
"""

OVERLAPPING_STAYS_BY_RESIDENT_SQL = """
WITH sy AS (SELECT DISTINCT * FROM stays),
v AS (SELECT * FROM sy WHERE date_to IS NULL OR date_to > date_from),
p AS (SELECT a.phone, COUNT(*) AS pairs FROM v a JOIN v b ON a.phone = b.phone AND a.stay_id < b.stay_id
      AND (a.date_to IS NULL OR a.date_to > b.date_from) AND (b.date_to IS NULL OR b.date_to > a.date_from)
      GROUP BY a.phone),
c AS (SELECT a.phone, a.stay_id, COUNT(*) AS n FROM v a JOIN v b ON a.phone = b.phone
      AND b.date_from <= a.date_from AND (b.date_to IS NULL OR b.date_to > a.date_from)
      GROUP BY a.phone, a.stay_id)
SELECT p.phone, CAST((SELECT COUNT(*) FROM sy WHERE sy.phone = p.phone) AS BIGINT) AS stays,
       CAST(p.pairs AS BIGINT) AS overlapping_pairs,
       CAST((SELECT max(n) FROM c WHERE c.phone = p.phone) AS BIGINT) AS max_concurrent
FROM p
"""

NATIONALITY_MIX_BY_DORM_SQL = """
WITH st AS (SELECT DISTINCT * FROM students), sy AS (SELECT DISTINCT * FROM stays)
SELECT sy.dorm_id, lower(trim(st.nationality)) AS nationality, CAST(COUNT(DISTINCT st.student_id) AS BIGINT) AS students
FROM sy JOIN st ON st.phone = sy.phone WHERE sy.date_to > TIMESTAMP '2024-03-15 12:00:00'
GROUP BY 1, 2
"""

FACULTY_PRESENCE_BY_DORM_SQL = """
WITH st AS (SELECT DISTINCT * FROM students), sy AS (SELECT DISTINCT * FROM stays),
en AS (SELECT DISTINCT * FROM enrollments)
SELECT sy.dorm_id, upper(trim(en.faculty_code)) AS faculty_code, CAST(COUNT(DISTINCT st.student_id) AS BIGINT) AS students
FROM sy JOIN st ON st.phone = sy.phone JOIN en ON en.student_id = st.student_id
WHERE sy.date_to > TIMESTAMP '2024-03-15 12:00:00'
  AND (en.date_to IS NULL OR en.date_to > TIMESTAMP '2024-03-15 12:00:00')
GROUP BY 1, 2
"""

DORM_FACULTIES_REPORT_SQL = """
WITH f AS (SELECT DISTINCT * FROM faculties),
own AS (SELECT DISTINCT upper(trim(faculty_code)) AS code, dorm_id FROM dorm_faculties
        WHERE dorm_id IN (SELECT dorm_id FROM dormitories)),
lives AS (SELECT DISTINCT upper(trim(en.faculty_code)) AS code, st.student_id, sy.dorm_id
          FROM enrollments en JOIN students st ON st.student_id = en.student_id JOIN stays sy ON sy.phone = st.phone
          WHERE sy.date_to > TIMESTAMP '2024-03-15 12:00:00'
            AND (en.date_to IS NULL OR en.date_to > TIMESTAMP '2024-03-15 12:00:00'))
SELECT f.faculty_code, f.name, own.dorm_id,
       (SELECT COUNT(*) FROM lives l WHERE l.code = upper(trim(f.faculty_code)) AND l.dorm_id = own.dorm_id) AS students_here,
       (SELECT COUNT(DISTINCT l.student_id) FROM lives l WHERE l.code = upper(trim(f.faculty_code))
        AND NOT EXISTS (SELECT 1 FROM lives m JOIN own o ON o.code = m.code AND o.dorm_id = m.dorm_id
                        WHERE m.code = l.code AND m.student_id = l.student_id)) AS students_elsewhere
FROM f LEFT JOIN own ON own.code = upper(trim(f.faculty_code))
"""

VACANCY_LOSSES_SQL = """
WITH r AS (SELECT DISTINCT r.dorm_id, r.room_no, p.price, CASE WHEN y.label LIKE '%2-os%' THEN 2 ELSE 1 END AS beds
           FROM rooms r JOIN prices p ON p.dorm_id = r.dorm_id AND p.room_type_id = r.room_type_id
           JOIN room_types y ON y.room_type_id = r.room_type_id),
d AS (SELECT CAST(unnest(generate_series(DATE '2020-10-01', DATE '2024-02-29', INTERVAL 1 DAY)) AS DATE) AS day),
n AS (SELECT s.dorm_id, s.room_no, d.day, COUNT(*) AS taken FROM (SELECT DISTINCT * FROM stays) s
      JOIN d ON d.day >= s.date_from AND (s.date_to IS NULL OR d.day < s.date_to) GROUP BY ALL),
e AS (SELECT r.dorm_id, CAST(date_trunc('month', d.day) AS DATE) AS month, r.price, r.beds,
             greatest(r.beds - COALESCE(n.taken, 0), 0) AS free
      FROM r CROSS JOIN d LEFT JOIN n ON n.dorm_id = r.dorm_id AND n.room_no = r.room_no AND n.day = d.day)
SELECT dorm_id, month, CAST(SUM(beds) AS BIGINT) AS bed_days, CAST(SUM(free) AS BIGINT) AS empty_bed_days,
       CAST(SUM(price * free) AS DOUBLE) / day(last_day(month)) AS lost_rent
FROM e GROUP BY dorm_id, month
"""
