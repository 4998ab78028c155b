"""Matching students to buildings and beds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormetric.functions.clock import DEFAULT_AS_OF, AsOf
from dormetric.operators.matching import deferred_acceptance
from dormetric.operators.numbering import dense_positions, earliest
from dormetric.plans.reports import displacement_ranking, ranking_scores
from dormetric.plans.workflows import applications, free_beds
from dormetric.sources.tables import Tables


def building_places(t: Tables, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """``dorm_id, places``: free beds per building at the clock."""
    return free_beds(t, as_of).groupBy("dorm_id").agg(F.count(F.lit(1)).alias("places"))


def stable_room_matching(t: Tables, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Match applicants to buildings so that no student and building would both
    prefer each other to their match (student-proposing deferred acceptance).

    Students rank their requested buildings by earliest application; buildings
    prefer higher ranking scores (NULL last), then smaller student ids.
    """
    apps = applications(t).join(t["students"].select("student_id").distinct(), "student_id", "left_semi")
    firsts = earliest(apps.where(F.col("dorm_id").isNotNull()), ["student_id", "dorm_id"], "received_at", "request_id")
    choices = dense_positions(
        firsts.select("student_id", "dorm_id", F.col("received_at").alias("t"), F.col("request_id").alias("r")),
        [F.asc("t"), F.asc("r")],
        group=["student_id"],
        name="choice",
    ).select("student_id", "dorm_id", F.col("choice").cast("int").alias("choice"))
    scores = ranking_scores(t, as_of).select("student_id", "score")
    choices = choices.join(scores, "student_id", "left")
    matched = deferred_acceptance(
        choices, building_places(t, as_of), [F.desc_nulls_last("score"), F.asc("student_id")]
    )
    applicants = apps.select("student_id").distinct()
    return applicants.join(matched, "student_id", "left").select(
        "student_id", "dorm_id", F.col("choice").cast("int").alias("choice")
    )


def rehouse_displaced_students(
    t: Tables, as_of: AsOf = DEFAULT_AS_OF, dorm_ids: Sequence[int] = (1, 3, 5)
) -> DataFrame:
    """Offer the students living in closing buildings the free beds elsewhere:
    the best-ranked student gets the cheapest bed, and so on until students or
    beds run out. Students left without one have NULL building, room and price."""
    students = displacement_ranking(t, as_of, dorm_ids, current_only=True).select("student_id", "phone", "score")
    beds = free_beds(t, as_of).where(~F.col("dorm_id").isin(list(dorm_ids)))
    queue = dense_positions(students, [F.desc_nulls_last("score"), F.asc("student_id")])
    offers = dense_positions(beds, [F.asc("price"), F.asc("dorm_id"), F.asc("room_no"), F.asc("bed")])
    return queue.join(offers, "position", "left").select("student_id", "phone", "score", "dorm_id", "room_no", "price")


REHOUSE_DISPLACED_STUDENTS_SQL = """
WITH st AS (SELECT DISTINCT student_id, phone FROM students),
cur AS (SELECT DISTINCT * FROM stays WHERE date_to > TIMESTAMP '2024-03-15 12:00:00'),
a AS (SELECT x.student_id, SUM(y.points) AS p, COUNT(*) AS n
      FROM student_activities x LEFT JOIN activities y ON y.activity_id = x.activity_id GROUP BY 1),
m AS (SELECT phone, COUNT(*) AS k, SUM((2024 - year(date_from)) * 12 + 3 - month(date_from)) AS months
      FROM cur WHERE dorm_id IN (1, 3, 5) GROUP BY 1),
q AS (SELECT st.student_id, st.phone,
             CAST(m.k * COALESCE(a.p, 0) + 5 * ceil(COALESCE(a.n, 1) * m.months / 6) AS BIGINT) AS score
      FROM st JOIN m ON m.phone = st.phone LEFT JOIN a ON a.student_id = st.student_id),
r AS (SELECT DISTINCT r.dorm_id, r.room_no, p.price, CASE WHEN y.label LIKE '%2-os%' THEN 2 ELSE 1 END
             - (SELECT COUNT(*) FROM cur c WHERE c.dorm_id = r.dorm_id AND c.room_no = r.room_no) AS free
      FROM rooms r JOIN prices p ON p.dorm_id = r.dorm_id AND p.room_type_id = r.room_type_id
      JOIN room_types y ON y.room_type_id = r.room_type_id WHERE r.dorm_id NOT IN (1, 3, 5)),
b AS (SELECT dorm_id, room_no, price, row_number() OVER (ORDER BY price, dorm_id, room_no, i) AS n
      FROM r JOIN (VALUES (1), (2)) AS v(i) ON i <= free),
s AS (SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, student_id) AS n FROM q)
SELECT s.student_id, s.phone, s.score, b.dorm_id, b.room_no, b.price FROM s LEFT JOIN b ON b.n = s.n
"""
