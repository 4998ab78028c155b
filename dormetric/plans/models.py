"""Predictive jobs: which unpaid invoices will stay unpaid, how many
applications each building should expect next year, and which stay-months
were billed below the list price.

Features are built with joins and grouped aggregates over whole tables;
learning uses Spark MLlib, which trains on the partitioned rows in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormetric.functions.clock import DEFAULT_AS_OF, AsOf, clock, is_current, to_datetime
from dormetric.functions.money import total_or_zero
from dormetric.plans.receivables import payments, requests_once
from dormetric.session import ensure_checkpoint_dir, materialize
from dormetric.sources.tables import Tables

FEATURES = [
    "amount",
    "age_days",
    "paid_share",
    "log_prior_invoices",
    "prior_unpaid_share",
    "is_student",
    "has_current_stay",
]
MATURITY_DAYS = 180


def _track_record(known: F.Column) -> F.Column:
    """Unpaid share of the resident's other known invoices, 0 without any."""
    own_known = F.when(known, 1).otherwise(0)
    own_unpaid = F.when(known & (F.col("is_paid") == F.lit(False)), 1).otherwise(0)
    others = F.coalesce(F.col("_known"), F.lit(0)) - own_known
    unpaid = F.coalesce(F.col("_unpaid"), F.lit(0)) - own_unpaid
    return F.when(others > 0, unpaid / others).otherwise(F.lit(0.0)).cast("double")


def invoice_features(t: Tables, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """One row per invoice with payment, history and residence features.

    A resident's history is summarized per phone (invoice count and unpaid
    share), so the institutional account with a tenth of all invoices is a
    single row before it meets its invoices.
    """
    today = F.to_date(clock(as_of))
    inv = t["invoices"].withColumn("invoice_key", F.upper(F.trim("invoice_no")))
    paid = (
        payments(t)
        .where(F.col("invoice_key").isNotNull() & (F.col("event_date") <= today))
        .groupBy("invoice_key")
        .agg(F.sum("amount").alias("paid_sum"))
    )
    # A resident's track record: invoices of known state issued before the
    # maturity cutoff. Each invoice's own state is taken out of its record,
    # so the label never leaks into its features.
    cutoff = F.date_sub(today, MATURITY_DAYS)
    known = F.col("is_paid").isNotNull() & (F.col("issue_date") < cutoff)
    history = t["invoices"].groupBy("phone").agg(
        F.count(F.lit(1)).alias("prior_invoices"),
        F.count(F.when(known, 1)).alias("_known"),
        F.count(F.when(known & (F.col("is_paid") == F.lit(False)), 1)).alias("_unpaid"),
    )
    students = t["students"].select("phone").distinct().withColumn("is_student", F.lit(1.0))
    living = t["stays"].where(is_current(as_of)).select("phone").distinct().withColumn("has_current_stay", F.lit(1.0))
    return (
        inv.join(paid, "invoice_key", "left")
        .join(history, "phone", "left")
        .join(students, "phone", "left")
        .join(living, "phone", "left")
        .select(
            "invoice_no",
            "issue_date",
            "is_paid",
            "phone",
            F.col("amount").cast("double").alias("amount"),
            F.datediff(today, F.col("issue_date")).cast("double").alias("age_days"),
            (F.coalesce(F.col("paid_sum"), F.lit(0)) / F.col("amount")).cast("double").alias("paid_share"),
            F.log1p(F.coalesce(F.col("prior_invoices"), F.lit(0))).alias("log_prior_invoices"),
            _track_record(known).alias("prior_unpaid_share"),
            F.coalesce(F.col("is_student"), F.lit(0.0)).alias("is_student"),
            F.coalesce(F.col("has_current_stay"), F.lit(0.0)).alias("has_current_stay"),
        )
        .where(F.col("amount") > 0)
    )


def default_training_split(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mature invoices with a known state (label 1 = still unpaid) and the
    current unpaid invoices to score."""
    mature = F.col("age_days") >= MATURITY_DAYS
    labelled = features.where(mature & F.col("is_paid").isNotNull()).withColumn(
        "label", F.when(F.col("is_paid"), 0.0).otherwise(1.0)
    )
    current = features.where((F.col("age_days") >= 0) & (F.col("is_paid") == F.lit(False)))
    return labelled, current


def default_model_pipeline() -> Pipeline:
    """Assembled features into a logistic regression (which standardizes internally)."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01, tol=1e-5),
        ]
    )


def payment_default_model(t: Tables, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Train on mature invoices and score the current unpaid ones.

    Returns ``invoice_no, phone, issue_date, amount, default_probability,
    predicted_default`` for every unpaid invoice issued by the clock.
    """
    ensure_checkpoint_dir(t.spark)
    # Features are joined once and materialized: training iterates over them
    # and scoring reads them again.
    features = invoice_features(t, as_of).transform(materialize)
    labelled, current = default_training_split(features)
    model = default_model_pipeline().fit(labelled)
    scored = model.transform(current)
    return scored.select(
        "invoice_no",
        "phone",
        "issue_date",
        F.col("amount").cast("decimal(10,2)").alias("amount"),
        vector_to_array("probability")[1].alias("default_probability"),
        (F.col("prediction") == 1.0).alias("predicted_default"),
    )


# ---------------------------------------------------------------- demand forecast


def application_demand_forecast(t: Tables, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Forecast next academic year's applications per building.

    Only applications up to the clock's day count, in years that end on that day.
    The forecast is the building's count of the latest such year: backtested
    on the two latest complete years it beat a least-squares trend through
    the yearly counts, which is reported beside it (built from per-year sums,
    so each building is a handful of numbers) with the building's beds and
    current occupants.
    """
    ts = to_datetime(as_of) or dt.datetime.now()
    this_year = ts.year if ts.month >= 10 else ts.year - 1
    later_in_year = F.month("event_date") * 100 + F.dayofmonth("event_date") > ts.month * 100 + ts.day
    years_ago = ts.year - F.year("event_date") - later_in_year.cast("int")
    apps = (
        requests_once(t, ("application",))
        .where(F.col("dorm_id").isNotNull() & (F.col("event_date") <= F.lit(ts.date())))
        .withColumn("year", this_year - years_ago)
        .groupBy("dorm_id", "year")
        .agg(F.count(F.lit(1)).cast("double").alias("y"))
    )
    fit = apps.groupBy("dorm_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("year").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("year") * F.col("y")).alias("sxy"),
        F.sum(F.col("year") * F.col("year")).alias("sxx"),
        F.max(F.when(F.col("year") == this_year, F.col("y"))).alias("this_year_applications"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    mean = F.col("sy") / F.col("n")
    trend = mean + slope * (F.lit(this_year + 1) - F.col("sx") / F.col("n"))
    rooms = t["rooms"].join(t["room_types"], "room_type_id", "left").withColumn(
        "capacity", F.when(F.col("label").contains("2-os"), 2).otherwise(1)
    )
    beds = rooms.groupBy("dorm_id").agg(F.sum("capacity").alias("beds"))
    occupied = t["stays"].where(is_current(as_of)).groupBy("dorm_id").agg(F.count(F.lit(1)).alias("occupied"))
    occ = beds.join(occupied, "dorm_id", "left").select(
        "dorm_id", "beds", F.coalesce("occupied", F.lit(0)).alias("occupied")
    )
    return (
        fit.join(occ, "dorm_id", "left")
        .select(
            "dorm_id",
            F.lit(this_year + 1).alias("academic_year"),
            F.coalesce(F.col("this_year_applications"), F.lit(0.0)).cast("long").alias("last_year_applications"),
            F.round(trend, 3).alias("trend_applications"),
            F.coalesce("beds", F.lit(0)).cast("long").alias("beds"),
            F.coalesce("occupied", F.lit(0)).cast("long").alias("occupied"),
            F.coalesce(F.col("this_year_applications"), F.lit(0.0)).cast("double").alias("forecast_applications"),
        )
    )


# ---------------------------------------------------------------- billing gaps


def rent_billing_gaps(t: Tables, as_of: AsOf = DEFAULT_AS_OF, since: dt.date | None = None) -> DataFrame:
    """Stay-months billed less than the room's list price.

    Every month a stay covers (up to the clock's month for open stays) is
    expected to bring the room's list price; a resident's invoices issued in
    that month are compared with the prices of all their stays covering it.
    Months before ``since``, if given, are left out.
    """
    today = F.to_date(clock(as_of))
    priced = t["rooms"].join(t["prices"], ["dorm_id", "room_type_id"]).select("room_no", "dorm_id", "price")
    last = F.trunc(F.least(F.coalesce(F.date_sub("date_to", 1), today), today), "month")
    first = F.greatest(F.trunc("date_from", "month"), F.lit(since).cast("date"))
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    stay_months = (
        t["stays"]
        .where(F.col("date_to").isNull() | (F.col("date_to") > F.col("date_from")))
        .join(priced, ["room_no", "dorm_id"])
        .where(first <= last)
        .select("stay_id", "phone", "dorm_id", "room_no", "price", F.explode(months).alias("month"))
    )
    billed = t["invoices"].groupBy("phone", F.trunc("issue_date", "month").alias("month")).agg(
        total_or_zero("amount").alias("billed")
    )
    expected = stay_months.groupBy("phone", "month").agg(F.sum("price").alias("expected"))
    return (
        stay_months.join(expected, ["phone", "month"])
        .join(billed, ["phone", "month"], "left")
        .withColumn("billed", F.coalesce("billed", F.lit(0)).cast("decimal(18,2)"))
        .where(F.col("billed") < F.col("expected"))
        .select(
            "stay_id",
            "phone",
            "dorm_id",
            "room_no",
            "month",
            F.col("price").alias("list_price"),
            F.col("expected").cast("decimal(18,2)").alias("expected_total"),
            "billed",
            (F.col("expected") - F.col("billed")).cast("decimal(18,2)").alias("shortfall"),
        )
    )


RENT_BILLING_GAPS_SQL = """
WITH sy AS (SELECT DISTINCT * FROM stays WHERE date_to IS NULL OR date_to > date_from),
r AS (SELECT DISTINCT * FROM rooms), p AS (SELECT DISTINCT * FROM prices), inv AS (SELECT DISTINCT * FROM invoices),
pr AS (SELECT r.room_no, r.dorm_id, p.price FROM r JOIN p ON p.dorm_id = r.dorm_id AND p.room_type_id = r.room_type_id),
b AS (SELECT sy.stay_id, sy.phone, sy.dorm_id, sy.room_no, pr.price,
             date_trunc('month', sy.date_from) AS m0,
             date_trunc('month', least(COALESCE(sy.date_to - 1, DATE '2024-03-15'), DATE '2024-03-15')) AS m1
      FROM sy JOIN pr ON pr.room_no = sy.room_no AND pr.dorm_id = sy.dorm_id),
sm AS (SELECT stay_id, phone, dorm_id, room_no, price, CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS month
       FROM b WHERE m0 <= m1),
e AS (SELECT phone, month, SUM(price) AS expected FROM sm GROUP BY 1, 2),
bl AS (SELECT phone, CAST(date_trunc('month', issue_date) AS DATE) AS month, SUM(amount) AS billed FROM inv GROUP BY 1, 2)
SELECT sm.stay_id, sm.phone, sm.dorm_id, sm.room_no, sm.month, sm.price AS list_price,
       CAST(e.expected AS DECIMAL(18,2)) AS expected_total, CAST(COALESCE(bl.billed, 0) AS DECIMAL(18,2)) AS billed,
       CAST(e.expected - COALESCE(bl.billed, 0) AS DECIMAL(18,2)) AS shortfall
FROM sm JOIN e ON e.phone = sm.phone AND e.month = sm.month
LEFT JOIN bl ON bl.phone = sm.phone AND bl.month = sm.month
WHERE COALESCE(bl.billed, 0) < e.expected
"""


APPLICATION_DEMAND_FORECAST_SQL = """
WITH req AS (SELECT DISTINCT * FROM requests
             WHERE kind = 'application' AND dorm_id IS NOT NULL AND event_date <= DATE '2024-03-15'),
y AS (SELECT dorm_id, year(event_date) - 1 + CASE WHEN month(event_date) * 100 + day(event_date) > 315 THEN 1 ELSE 0 END AS yr
      FROM req),
c AS (SELECT dorm_id, yr, CAST(COUNT(*) AS DOUBLE) AS n FROM y GROUP BY 1, 2),
f AS (SELECT dorm_id, COUNT(*) AS k, SUM(yr) AS sx, SUM(n) AS sy, SUM(yr * n) AS sxy, SUM(yr * yr) AS sxx,
             max(CASE WHEN yr = 2023 THEN n END) AS last_n FROM c GROUP BY dorm_id),
t AS (SELECT *, CASE WHEN k * sxx - sx * sx <> 0 THEN (k * sxy - sx * sy) / (k * sxx - sx * sx) ELSE 0 END AS slope FROM f),
tr AS (SELECT *, sy / k + slope * (2024 - sx / k) AS trend FROM t),
r AS (SELECT DISTINCT * FROM rooms), rt AS (SELECT DISTINCT * FROM room_types),
b AS (SELECT r.dorm_id, SUM(CASE WHEN rt.label LIKE '%2-os%' THEN 2 ELSE 1 END) AS beds
      FROM r LEFT JOIN rt ON rt.room_type_id = r.room_type_id GROUP BY 1),
o AS (SELECT dorm_id, COUNT(*) AS occupied FROM (SELECT DISTINCT * FROM stays)
      WHERE date_to > TIMESTAMP '2024-03-15 12:00:00' GROUP BY 1),
bo AS (SELECT b.dorm_id, b.beds, COALESCE(o.occupied, 0) AS occupied FROM b LEFT JOIN o ON o.dorm_id = b.dorm_id)
SELECT tr.dorm_id, 2024 AS academic_year, CAST(COALESCE(tr.last_n, 0) AS BIGINT) AS last_year_applications,
       round(tr.trend, 3) AS trend_applications, CAST(COALESCE(bo.beds, 0) AS BIGINT) AS beds,
       CAST(COALESCE(bo.occupied, 0) AS BIGINT) AS occupied,
       CAST(COALESCE(tr.last_n, 0) AS DOUBLE) AS forecast_applications
FROM tr LEFT JOIN bo ON bo.dorm_id = tr.dorm_id
"""
