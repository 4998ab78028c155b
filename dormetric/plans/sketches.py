"""Approximate answers from mergeable sketches, for dashboards over the whole log.

HyperLogLog++ counts distinct payers and quantile sketches summarize debts
and scores; each is built per partition and merged, so no group's values are
ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormetric.functions.clock import DEFAULT_AS_OF, AsOf, is_current
from dormetric.plans.receivables import overdue_debt_by_phone
from dormetric.plans.reports import ranking_scores
from dormetric.sources.tables import Tables
from dormetric.session import materialize

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]
QUANTILE_ACCURACY = 10_000  # rank error about 1 / accuracy of the group size


def approx_distinct_payers_by_month(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct paying phones per month of payment (HyperLogLog++)."""
    return (
        t.raw("requests")
        .where(F.col("kind") == "payment")
        .groupBy(F.trunc("event_date", "month").alias("month"))
        .agg(F.approx_count_distinct("phone", rsd).cast("double").alias("payers_estimate"))
    )


def approx_debt_quantiles_by_dorm(t: Tables, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Approximate median, 90th and 99th percentile of overdue debt of each
    building's current residents (0 for residents with none)."""
    residents = t.rows("stays", "dorm_id", "phone", "date_to").where(is_current(as_of)).select("dorm_id", "phone").distinct()
    debt = overdue_debt_by_phone(t, as_of)
    q = F.percentile_approx(F.col("d"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        residents.join(debt, "phone", "left")
        .withColumn("d", F.coalesce(F.col("debt"), F.lit(0)).cast("double"))
        .groupBy("dorm_id")
        .agg(F.count(F.lit(1)).alias("residents"), q.alias("q"))
        .select("dorm_id", "residents", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_top_payers(t: Tables, share: float = 0.0045) -> DataFrame:
    """Phones sending at least ``share`` of all payments, with their counts.

    Counts are combined per partition before the shuffle, so a phone sending a
    third of all payments costs one row per partition; the estimate is exact.
    """
    pays = t.raw("requests").where((F.col("kind") == "payment") & F.col("phone").isNotNull())
    counts = pays.groupBy("phone").agg(F.count(F.lit(1)).alias("n")).transform(materialize)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(share * total)).select(
        "phone", F.col("n").cast("double").alias("payments_estimate")
    )


def approx_ranking_percentiles(t: Tables, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Approximate deciles of the counted-once ranking scores."""
    scores = ranking_scores(t, as_of, count_once=True).where(F.col("score").isNotNull())
    q = scores.agg(F.percentile_approx(F.col("score").cast("double"), DECILES, QUANTILE_ACCURACY).alias("q"))
    return q.select(
        F.posexplode("q").alias("i", "score")
    ).select(((F.col("i") + 1) / 10.0).alias("q"), F.col("score").cast("double").alias("score"))


APPROX_TOP_PAYERS_SQL = """
WITH p AS (SELECT phone, COUNT(*) AS n FROM requests WHERE kind = 'payment' AND phone IS NOT NULL GROUP BY phone),
tot AS (SELECT SUM(n) AS total FROM p)
SELECT phone, CAST(n AS DOUBLE) AS payments_estimate FROM p CROSS JOIN tot WHERE n >= 0.0045 * total
"""
