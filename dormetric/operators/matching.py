"""Student-proposing deferred acceptance (Gale and Shapley, 1962) as DataFrame rounds.

Every round, each student's standing proposal goes to their current choice;
each building keeps its ``places`` most preferred proposers and rejects the
rest; rejected students move to their next choice. Buildings rank proposers
with the skew-safe :func:`dense_positions`, so a building that receives a
third of all proposals is still ranked by many tasks. The state is
checkpointed each round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormetric.operators.numbering import dense_positions
from dormetric.session import ensure_checkpoint_dir, materialize


def deferred_acceptance(
    choices: DataFrame,
    places: DataFrame,
    preference: list[Column],
) -> DataFrame:
    """Student-optimal stable matching.

    ``choices``: ``student_id, choice, dorm_id`` plus the columns ``preference``
    reads (the same for every row of a student), ``choice`` = 1, 2, ...
    ``places``: ``dorm_id, places``. ``preference`` orders proposers within a
    building, best first, and must be a total order.
    Returns ``student_id, dorm_id, choice`` for matched students.
    """
    ensure_checkpoint_dir(choices.sparkSession)
    choices = choices.transform(materialize)
    current = choices.where(F.col("choice") == 1).transform(materialize)
    caps = places.select("dorm_id", F.col("places").cast("long").alias("places"))
    while True:  # each round uses up at least one choice of a rejected student
        ranked = dense_positions(current, preference, group=["dorm_id"], name="_rank")
        judged = ranked.join(caps, "dorm_id", "left").withColumn(
            "_held", F.col("_rank") <= F.coalesce(F.col("places"), F.lit(0))
        )
        # Cheap to recompute from the materialized ranking, so not written.
        judged = judged.drop("_rank", "places")
        rejected = judged.where(~F.col("_held")).select("student_id", (F.col("choice") + 1).alias("choice"))
        if rejected.isEmpty():
            return judged.select("student_id", "dorm_id", "choice")
        moved = choices.join(rejected, ["student_id", "choice"])
        current = judged.where(F.col("_held")).drop("_held").unionByName(moved).transform(materialize)
