"""Receivables analytics: aging, monthly summaries, the arrears trend rebuilt
from dated payments, payment reconciliation and top debtors per building."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dormetric.functions.clock import DEFAULT_AS_OF, AsOf, clock, is_current
from dormetric.functions.money import as_total, total, total_or_zero
from dormetric.functions.text import normalize_invoice_no
from dormetric.operators.numbering import running_totals
from dormetric.plans.reports import overdue_debt_by_phone
from dormetric.sources.tables import Tables


def requests_once(t: Tables, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """The intake log (optionally only ``kinds``) with each request_id once.

    Repeated deliveries are exact copies, so a hash de-duplication of whole
    rows keeps one; the kind filter is applied before it, at the scan.
    """
    raw = t.raw("requests")
    if kinds is not None:
        raw = raw.where(F.col("kind").isin(list(kinds)))
    return raw.distinct()


def payments(t: Tables) -> DataFrame:
    """Payment requests, each once, with ``invoice_key`` normalized."""
    cols = ["request_id", "phone", "invoice_no", "amount", "event_date", "received_at"]
    return (
        t.raw("requests")
        .where(F.col("kind") == "payment")
        .select(*cols)
        .distinct()
        .withColumn("invoice_key", normalize_invoice_no(F.col("invoice_no")))
    )


AGE_BUCKETS = ((0, 30, "0-30"), (31, 60, "31-60"), (61, 90, "61-90"), (91, 180, "91-180"))


def receivables_aging(t: Tables, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Unpaid invoices issued by the clock's date, in age buckets of days."""
    today = F.to_date(clock(as_of))
    age = F.datediff(today, F.col("issue_date"))
    bucket = F.lit("181+")
    for lo, hi, name in reversed(AGE_BUCKETS):
        bucket = F.when(age.between(lo, hi), F.lit(name)).otherwise(bucket)
    return (
        t["invoices"]
        .where((F.col("is_paid") == F.lit(False)) & (F.col("issue_date") <= today))
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("invoice_count"), total("amount").alias("total_amount"))
    )


def monthly_invoice_summary(t: Tables) -> DataFrame:
    """Per month of issue: invoice count and amounts by payment state."""
    paid, amt = F.col("is_paid"), F.col("amount")
    return (
        t["invoices"]
        .groupBy(F.trunc("issue_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            total_or_zero(amt).alias("total_amount"),
            total_or_zero(F.when(paid == F.lit(True), amt)).alias("paid_amount"),
            total_or_zero(F.when(paid == F.lit(False), amt)).alias("unpaid_amount"),
            total_or_zero(F.when(paid.isNull(), amt)).alias("unknown_amount"),
        )
        .orderBy("month")
    )


def arrears_trend_monthly(t: Tables) -> DataFrame:
    """Outstanding receivables at every month end, from issue dates and dated payments.

    An invoice is outstanding at a month end while the payments dated up to it
    total less than its amount, so a refund can reopen it. Only the months in
    which that changes become +1/-1 events; a running sum over the month-end
    calendar gives the trend. No invoice is ever paired with every month.
    """
    inv = t["invoices"].where(F.col("amount") > 0).select(
        normalize_invoice_no(F.col("invoice_no")).alias("invoice_key"),
        F.last_day("issue_date").alias("issued"),
        "amount",
    )
    pays = (
        payments(t)
        .where(F.col("invoice_key").isNotNull() & F.col("event_date").isNotNull())
        .groupBy(F.col("invoice_key").alias("paid_key"), F.last_day("event_date").alias("paid_month"))
        .agg(F.sum("amount").alias("paid"))
    )
    # What was paid for a number before and after each month with payments, and when that changes next.
    w = Window.partitionBy("paid_key").orderBy("paid_month")
    paid = lambda until: F.coalesce(F.sum("paid").over(w.rowsBetween(Window.unboundedPreceding, until)), F.lit(0))
    steps = pays.select(
        "paid_key",
        "paid_month",
        paid(-1).alias("paid_before"),
        paid(0).alias("paid_to_date"),
        F.lag("paid_month").over(w).isNull().alias("is_first"),
        F.lead("paid_month").over(w).alias("next_month"),
    )
    # An invoice meets the payments in force at the end of its issue month and
    # all later ones. Without an issue date it counts from its first payment.
    in_force = F.coalesce(F.col("next_month") > F.col("issued"), F.lit(True))
    later = F.coalesce(F.col("paid_month") > F.col("issued"), F.col("paid_month").isNotNull())
    is_open = lambda paid: (F.coalesce(paid, F.lit(0)) < F.col("amount")).cast("int")
    now_open, was_open = is_open(F.col("paid_to_date")), is_open(F.col("paid_before"))
    changes = (
        inv.join(steps, (F.col("invoice_key") == F.col("paid_key")) & in_force, "left")
        .select(
            "amount",
            F.stack(
                F.lit(2),
                F.coalesce("issued", "paid_month"),
                F.when(later, F.col("is_first").cast("int")).otherwise(now_open),
                F.col("paid_month"),
                F.when(later, now_open - was_open).otherwise(0),
            ).alias("month_end", "dn"),
        )
        .where(F.col("month_end").isNotNull() & (F.col("dn") != 0))
        .select("month_end", "dn", (F.col("dn") * F.col("amount")).alias("da"))
    )
    span = t["invoices"].agg(
        F.min(F.when(F.year("issue_date") >= 2000, F.col("issue_date"))).alias("lo"),
        F.max("issue_date").alias("hi"),
    )
    calendar = span.select(
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("m")
    ).select(F.last_day("m").alias("month_end"))
    # Calendar rows join the event stream as zero events; events before the
    # first month end then fold into its running sum.
    zero = calendar.select("month_end", F.lit(0).alias("dn"), F.lit(0).cast("decimal(10,2)").alias("da"))
    running = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    return (
        changes.unionByName(zero)
        .groupBy("month_end")
        .agg(F.sum("dn").alias("dn"), F.sum("da").alias("da"))
        .select(
            "month_end",
            F.sum("dn").over(running).cast("long").alias("outstanding_count"),
            F.sum("da").over(running).cast("decimal(18,2)").alias("outstanding_amount"),
        )
        .join(calendar, "month_end", "left_semi")
        .orderBy("month_end")
    )


def payment_reconciliation(t: Tables) -> DataFrame:
    """Payments per named invoice, against the invoice amount: unmatched,
    ambiguous, underpaid, exact or overpaid."""
    paid = (
        payments(t)
        .where(F.col("invoice_key").isNotNull())
        .groupBy(F.col("invoice_key").alias("invoice_no"))
        .agg(total("amount").alias("paid_total"), F.count(F.lit(1)).alias("payments"))
    )
    billed = t["invoices"].groupBy("invoice_no").agg(
        F.count_distinct("amount").alias("amounts"), F.max("amount").alias("amount")
    )
    status = (
        F.when(F.col("amounts").isNull(), "unmatched")
        .when(F.col("amounts") > 1, "ambiguous")
        .when(F.col("paid_total") < F.col("amount"), "underpaid")
        .when(F.col("paid_total") == F.col("amount"), "exact")
        .otherwise("overpaid")
    )
    return paid.join(billed, "invoice_no", "left").select(
        "invoice_no",
        "paid_total",
        "payments",
        F.when(F.col("amounts") == 1, F.col("amount")).cast("decimal(10,2)").alias("invoice_amount"),
        status.alias("status"),
    )


def top_debtors_per_dorm(t: Tables, as_of: AsOf = DEFAULT_AS_OF, n: int = 3) -> DataFrame:
    """In each building, the ``n`` current residents with the largest overdue debt.

    The rank filter becomes a per-partition group limit before the shuffle, so
    a crowded building never sends all its residents to one task.
    """
    residents = t.rows("stays", "dorm_id", "phone", "date_to").where(is_current(as_of)).select("dorm_id", "phone").distinct()
    debt = overdue_debt_by_phone(t, as_of).where(F.col("debt") > 0)
    w = Window.partitionBy("dorm_id").orderBy(F.desc("debt"), F.asc("phone"))
    return (
        residents.join(debt, "phone")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("dorm_id", F.col("rank").cast("int").alias("rank"), "phone", "debt")
    )


def invoice_reissues(t: Tables) -> DataFrame:
    """Invoice numbers issued again with another amount (corrected re-issues).

    One row per such number: the distinct rows holding it, how many different
    amounts, the smallest and largest, the paid total among those rows, and
    the issue-date span. Only counts and extremes are kept per number, so a
    number repeated on millions of rows is still a handful of values.
    """
    return (
        t["invoices"]
        .groupBy("invoice_no")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("amount").alias("amounts"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            total_or_zero(F.when(F.col("is_paid") == F.lit(True), F.col("amount"))).alias("paid_amount"),
            F.min("issue_date").alias("first_issued"),
            F.max("issue_date").alias("last_issued"),
        )
        .where(F.col("amounts") > 1)
    )


def resident_balance(t: Tables, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per phone with invoices: invoiced and paid amounts up to the clock's date,
    the balance, and how much the paid flag marks as paid.

    Payments count by their paid-on date and are matched to invoices by
    normalized number; a number held by several of one phone's invoice rows
    counts its payments once for that phone.
    """
    today = F.to_date(clock(as_of))
    inv = t["invoices"].where(F.col("issue_date") <= today)
    pays = (
        payments(t)
        .where(F.col("invoice_key").isNotNull() & (F.col("event_date") <= today))
        .groupBy("invoice_key")
        .agg(F.sum("amount").alias("paid"))
    )
    numbers = inv.select("phone", F.col("invoice_no").alias("invoice_key")).distinct()
    paid = numbers.join(pays, "invoice_key").groupBy("phone").agg(F.sum("paid").alias("paid_amount"))
    billed = inv.groupBy("phone").agg(
        F.count(F.lit(1)).alias("invoices"),
        total("amount").alias("invoiced_amount"),
        total_or_zero(F.when(F.col("is_paid") == F.lit(True), F.col("amount"))).alias("flagged_paid_amount"),
    )
    paid_amount = F.coalesce(F.col("paid_amount"), F.lit(0)).cast("decimal(18,2)")
    return billed.join(paid, "phone", "left").select(
        "phone",
        "invoices",
        "invoiced_amount",
        paid_amount.alias("paid_amount"),
        (F.col("invoiced_amount") - paid_amount).cast("decimal(18,2)").alias("balance"),
        "flagged_paid_amount",
    )



def account_statements(t: Tables, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every phone's account up to the clock's day: its invoices and payments in
    order of date, with the balance owed after each.

    Invoices come before payments of the same day. Paid flags play no part.
    """
    invoice = t["invoices"].select(
        "phone", F.col("issue_date").alias("entry_date"), F.lit("invoice").alias("kind"), "invoice_no", as_total("amount").alias("change")
    )
    payment = payments(t).where(F.col("phone").isNotNull()).select(
        "phone",
        F.col("event_date").alias("entry_date"),
        F.lit("payment").alias("kind"),
        "invoice_no",
        as_total(-F.coalesce("amount", F.lit(0))).alias("change"),
    )
    entries = invoice.unionByName(payment).where(F.col("entry_date") <= F.to_date(clock(as_of)))
    order = [F.asc("entry_date"), F.asc("kind"), F.asc_nulls_first("invoice_no"), F.asc("change")]
    return running_totals(entries, "change", order, ["phone"], "balance", "entry_no").select(
        "phone", "entry_no", "entry_date", "kind", "invoice_no", "change", as_total("balance").alias("balance")
    )


RECEIVABLES_AGING_SQL = """
WITH inv AS (SELECT DISTINCT * FROM invoices WHERE is_paid = false AND issue_date <= DATE '2024-03-15'),
a AS (SELECT *, DATE '2024-03-15' - issue_date AS age FROM inv)
SELECT CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age <= 180 THEN '91-180' ELSE '181+' END AS bucket,
       CAST(COUNT(*) AS BIGINT) AS invoice_count, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount
FROM a GROUP BY 1
"""

MONTHLY_INVOICE_SUMMARY_SQL = """
WITH inv AS (SELECT DISTINCT * FROM invoices)
SELECT CAST(date_trunc('month', issue_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS invoice_count,
  CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS total_amount,
  CAST(COALESCE(SUM(amount) FILTER (WHERE is_paid = true), 0) AS DECIMAL(18,2)) AS paid_amount,
  CAST(COALESCE(SUM(amount) FILTER (WHERE is_paid = false), 0) AS DECIMAL(18,2)) AS unpaid_amount,
  CAST(COALESCE(SUM(amount) FILTER (WHERE is_paid IS NULL), 0) AS DECIMAL(18,2)) AS unknown_amount
FROM inv GROUP BY 1
"""

ARREARS_TREND_MONTHLY_SQL = """
WITH inv AS (SELECT DISTINCT * FROM invoices),
req AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM requests) WHERE rn = 1),
pay AS (SELECT upper(trim(invoice_no)) AS k, event_date, amount FROM req WHERE kind = 'payment'),
ends AS (SELECT CAST(last_day(m) AS DATE) AS month_end FROM (
  SELECT unnest(generate_series(date_trunc('month', (SELECT min(issue_date) FROM inv WHERE year(issue_date) >= 2000)),
                                date_trunc('month', (SELECT max(issue_date) FROM inv)), INTERVAL 1 MONTH)) AS m)),
io AS (SELECT e.month_end, i.* FROM ends e JOIN inv i ON i.issue_date <= e.month_end AND i.amount > 0),
pd AS (SELECT io.month_end, io.invoice_no, io.issue_date, io.is_paid, io.amount, io.phone,
              COALESCE(SUM(pay.amount), 0) AS paid
       FROM io LEFT JOIN pay ON pay.k = upper(trim(io.invoice_no)) AND pay.event_date <= io.month_end
       GROUP BY ALL)
SELECT e.month_end, CAST(COUNT(pd.amount) AS BIGINT) AS outstanding_count,
       CAST(COALESCE(SUM(pd.amount), 0) AS DECIMAL(18,2)) AS outstanding_amount
FROM ends e LEFT JOIN pd ON pd.month_end = e.month_end AND pd.paid < pd.amount
GROUP BY e.month_end
"""

PAYMENT_RECONCILIATION_SQL = """
WITH inv AS (SELECT DISTINCT * FROM invoices),
req AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM requests) WHERE rn = 1),
p AS (SELECT upper(trim(invoice_no)) AS invoice_no, CAST(SUM(amount) AS DECIMAL(18,2)) AS paid_total,
             CAST(COUNT(*) AS BIGINT) AS payments
      FROM req WHERE kind = 'payment' AND invoice_no IS NOT NULL GROUP BY 1),
b AS (SELECT invoice_no, COUNT(DISTINCT amount) AS n, max(amount) AS amount FROM inv GROUP BY 1)
SELECT p.invoice_no, p.paid_total, p.payments,
       CAST(CASE WHEN b.n = 1 THEN b.amount END AS DECIMAL(10,2)) AS invoice_amount,
       CASE WHEN b.n IS NULL THEN 'unmatched' WHEN b.n > 1 THEN 'ambiguous'
            WHEN p.paid_total < b.amount THEN 'underpaid' WHEN p.paid_total = b.amount THEN 'exact'
            ELSE 'overpaid' END AS status
FROM p LEFT JOIN b ON b.invoice_no = p.invoice_no
"""

TOP_DEBTORS_PER_DORM_SQL = """
WITH sy AS (SELECT DISTINCT dorm_id, phone FROM stays WHERE date_to > TIMESTAMP '2024-03-15 12:00:00'),
inv AS (SELECT DISTINCT * FROM invoices),
d AS (SELECT phone, SUM(amount) AS debt FROM inv WHERE is_paid = false
      AND issue_date < TIMESTAMP '2024-03-15 12:00:00' - INTERVAL 1 MONTH GROUP BY phone HAVING SUM(amount) > 0),
r AS (SELECT sy.dorm_id, sy.phone, d.debt,
             row_number() OVER (PARTITION BY sy.dorm_id ORDER BY d.debt DESC, sy.phone) AS rank
      FROM sy JOIN d ON d.phone = sy.phone)
SELECT dorm_id, CAST(rank AS INTEGER) AS rank, phone, CAST(debt AS DECIMAL(18,2)) AS debt FROM r WHERE rank <= 3
"""

INVOICE_REISSUES_SQL = """
WITH inv AS (SELECT DISTINCT * FROM invoices)
SELECT invoice_no, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT amount) AS BIGINT) AS amounts,
       min(amount) AS min_amount, max(amount) AS max_amount,
       CAST(COALESCE(SUM(amount) FILTER (WHERE is_paid = true), 0) AS DECIMAL(18,2)) AS paid_amount,
       min(issue_date) AS first_issued, max(issue_date) AS last_issued
FROM inv GROUP BY invoice_no HAVING COUNT(DISTINCT amount) > 1
"""

RESIDENT_BALANCE_SQL = """
WITH inv AS (SELECT DISTINCT * FROM invoices WHERE issue_date <= DATE '2024-03-15'),
req AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM requests) WHERE rn = 1),
p AS (SELECT upper(trim(invoice_no)) AS k, SUM(amount) AS paid FROM req
      WHERE kind = 'payment' AND invoice_no IS NOT NULL AND event_date <= DATE '2024-03-15' GROUP BY 1),
n AS (SELECT DISTINCT phone, invoice_no FROM inv),
pp AS (SELECT n.phone, SUM(p.paid) AS paid FROM n JOIN p ON p.k = n.invoice_no GROUP BY 1),
b AS (SELECT phone, COUNT(*) AS invoices, SUM(amount) AS invoiced,
             COALESCE(SUM(amount) FILTER (WHERE is_paid = true), 0) AS flagged FROM inv GROUP BY 1)
SELECT b.phone, CAST(b.invoices AS BIGINT) AS invoices, CAST(b.invoiced AS DECIMAL(18,2)) AS invoiced_amount,
       CAST(COALESCE(pp.paid, 0) AS DECIMAL(18,2)) AS paid_amount,
       CAST(b.invoiced - COALESCE(pp.paid, 0) AS DECIMAL(18,2)) AS balance,
       CAST(b.flagged AS DECIMAL(18,2)) AS flagged_paid_amount
FROM b LEFT JOIN pp ON pp.phone = b.phone
"""

ACCOUNT_STATEMENTS_SQL = """
WITH e AS (
  SELECT phone, issue_date AS entry_date, 'invoice' AS kind, invoice_no, CAST(amount AS DECIMAL(18,2)) AS change
  FROM (SELECT DISTINCT * FROM invoices)
  UNION ALL
  SELECT phone, event_date, 'payment', invoice_no, CAST(-COALESCE(amount, 0) AS DECIMAL(18,2))
  FROM (SELECT DISTINCT * FROM requests WHERE kind = 'payment' AND phone IS NOT NULL))
SELECT phone, row_number() OVER w AS entry_no, entry_date, kind, invoice_no, change,
       CAST(SUM(change) OVER (w ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS balance
FROM e WHERE entry_date <= DATE '2024-03-15'
WINDOW w AS (PARTITION BY phone ORDER BY entry_date, kind, invoice_no NULLS FIRST, change)
"""
