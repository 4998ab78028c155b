"""Streaming jobs over the accommodation office's intake log.

The log is read as a file stream. Repeated deliveries of a request are
dropped by Spark's streaming de-duplication on ``request_id`` (its state is
checkpointed with each micro-batch). Each micro-batch's aggregates are then
merged into a result table kept in a :class:`TableStore`: batch ``b`` writes
version ``b + 1`` from version ``b``, and a version already committed is not
written again, so a query restarted from its checkpoint after a stop neither
loses nor double-counts a request.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormetric.functions.clock import utc_date
from dormetric.functions.text import normalize_invoice_no
from dormetric.sources.schemas import SCHEMAS
from dormetric.sources.store import TableStore

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def intake_stream(spark: SparkSession, folder: str, file_glob: str = "requests*.parquet") -> DataFrame:
    """The intake log of ``folder`` as a stream, with the declared schema. The
    log may be single files or folders of part files."""
    return (
        spark.readStream.schema(SCHEMAS["requests"])
        .option("maxFilesPerTrigger", 16)
        .parquet(f"{folder.rstrip('/')}/{file_glob}")
    )


class VersionedMerge:
    """``foreachBatch`` sink merging each micro-batch into a versioned table."""

    def __init__(self, store: TableStore, table: str, aggregate: Callable[[DataFrame], DataFrame], merge: Merge):
        self.store, self.table, self.aggregate, self.merge = store, table, aggregate, merge

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        previous = self.store.read_version(self.table, batch_id) if batch_id > 0 else None
        merged = self.merge(previous, self.aggregate(batch))
        self.store.write_version(self.table, merged, batch_id + 1)


def sum_merge(keys: Sequence[str], sums: Sequence[str], maxes: Sequence[str] = ()) -> Merge:
    """Merge partial aggregates: sums add up, maxima take the larger."""

    def merge(previous: DataFrame | None, update: DataFrame) -> DataFrame:
        both = update if previous is None else previous.unionByName(update)
        aggs = [F.sum(c).cast(update.schema[c].dataType).alias(c) for c in sums]
        aggs += [F.max(c).alias(c) for c in maxes]
        return both.groupBy(*keys).agg(*aggs)

    return merge


def run_to_end(stream: DataFrame, sink: VersionedMerge, checkpoint: str, name: str, empty_schema: str) -> DataFrame:
    """Process everything available now, then read the result table."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not sink.store.exists(sink.table):
        return stream.sparkSession.createDataFrame([], empty_schema)
    return sink.store.read(sink.table)


# ---------------------------------------------------------------- settlement


def settlement_aggregate(batch: DataFrame) -> DataFrame:
    return batch.groupBy("invoice_no").agg(
        F.sum("amount").cast("decimal(18,2)").alias("paid_total"),
        F.count(F.lit(1)).alias("payments"),
        F.max("event_date").alias("last_paid_on"),
    )


def payments_stream_settlement(
    spark: SparkSession, folder: str, store: TableStore, checkpoint: str | None = None
) -> DataFrame:
    """Running settlement per normalized invoice number from the payment stream.

    Late payments count fully, so de-duplication keeps every request_id seen.
    """
    payments = (
        intake_stream(spark, folder)
        .where(F.col("kind") == "payment")
        .withColumn("invoice_no", normalize_invoice_no(F.col("invoice_no")))
        .where(F.col("invoice_no").isNotNull())
        .dropDuplicates(["request_id"])
    )
    sink = VersionedMerge(
        store, "settlement", settlement_aggregate, sum_merge(["invoice_no"], ["paid_total", "payments"], ["last_paid_on"])
    )
    result = run_to_end(
        payments,
        sink,
        checkpoint or f"{store.root}/_checkpoints/settlement",
        "settlement",
        "invoice_no string, paid_total decimal(18,2), payments bigint, last_paid_on date",
    )
    return result.select("invoice_no", "paid_total", "payments", "last_paid_on")


# ---------------------------------------------------------------- daily payments

LATENESS_DAYS = 60


def daily_aggregate(batch: DataFrame) -> DataFrame:
    return batch.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(18,2)").alias("amount_total"),
        F.max(utc_date("received_at")).alias("last_received"),
    )


def daily_payments_stream(
    spark: SparkSession, folder: str, store: TableStore, checkpoint: str | None = None
) -> DataFrame:
    """Daily payment totals by paid-on day, accepting payments up to 60 days late.

    Only a payment's own lateness decides whether it counts, so the totals do
    not depend on how the log is spread over files. A day whose 60 days have
    passed by the latest arrival is recorded once in ``daily_payments_final``.
    """
    payments = (
        intake_stream(spark, folder)
        .where(F.col("kind") == "payment")
        .where(F.datediff(utc_date("received_at"), F.col("event_date")) <= LATENESS_DAYS)
        .dropDuplicates(["request_id"])
    )
    merge = sum_merge(["event_date"], ["payments", "amount_total"], ["last_received"])

    class DailySink(VersionedMerge):
        def __call__(self, batch: DataFrame, batch_id: int) -> None:
            super().__call__(batch, batch_id)
            current = self.store.read_version(self.table, batch_id + 1)
            latest = current.agg(F.max("last_received")).first()[0]
            final = current.where(F.datediff(F.lit(latest), F.col("event_date")) > LATENESS_DAYS).drop("last_received")
            if batch_id > 0:  # days recorded before keep the totals they were recorded with
                before = self.store.read_version("daily_payments_final", batch_id)
                final = before.unionByName(final.join(before, "event_date", "left_anti"))
            self.store.write_version("daily_payments_final", final, batch_id + 1)

    sink = DailySink(store, "daily_payments", daily_aggregate, merge)
    result = run_to_end(
        payments,
        sink,
        checkpoint or f"{store.root}/_checkpoints/daily_payments",
        "daily_payments",
        "event_date date, payments bigint, amount_total decimal(18,2), last_received date",
    )
    return result.select("event_date", "payments", "amount_total")


# ---------------------------------------------------------------- moves


def moves_aggregate(batch: DataFrame) -> DataFrame:
    return batch.groupBy("dorm_id", "month").agg(
        F.count(F.when(F.col("kind") == "check_in", 1)).alias("check_ins"),
        F.count(F.when(F.col("kind") == "check_out", 1)).alias("check_outs"),
    )


def move_counts_stream(spark: SparkSession, folder: str, store: TableStore, checkpoint: str | None = None) -> DataFrame:
    """Monthly check-ins and check-outs per building from the intake stream."""
    moves = (
        intake_stream(spark, folder)
        .where(F.col("kind").isin("check_in", "check_out"))
        .withColumn("month", F.trunc("event_date", "month"))
        .dropDuplicates(["request_id"])
    )
    sink = VersionedMerge(store, "move_counts", moves_aggregate, sum_merge(["dorm_id", "month"], ["check_ins", "check_outs"]))
    result = run_to_end(
        moves,
        sink,
        checkpoint or f"{store.root}/_checkpoints/move_counts",
        "move_counts",
        "dorm_id bigint, month date, check_ins bigint, check_outs bigint",
    )
    return result.select(
        "dorm_id", "month", "check_ins", "check_outs", (F.col("check_ins") - F.col("check_outs")).alias("net")
    )


PAYMENTS_STREAM_SETTLEMENT_SQL = """
WITH req AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM requests) WHERE rn = 1)
SELECT upper(trim(invoice_no)) AS invoice_no, CAST(SUM(amount) AS DECIMAL(18,2)) AS paid_total,
       CAST(COUNT(*) AS BIGINT) AS payments, max(event_date) AS last_paid_on
FROM req WHERE kind = 'payment' AND invoice_no IS NOT NULL GROUP BY 1
"""

DAILY_PAYMENTS_STREAM_SQL = """
WITH req AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM requests) WHERE rn = 1)
SELECT event_date, CAST(COUNT(*) AS BIGINT) AS payments, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount_total
FROM req WHERE kind = 'payment'
  AND CAST(timezone('UTC', received_at) AS DATE) - event_date <= 60
GROUP BY 1
"""

MOVE_COUNTS_STREAM_SQL = """
WITH req AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM requests) WHERE rn = 1)
SELECT dorm_id, CAST(date_trunc('month', event_date) AS DATE) AS month,
       CAST(COUNT(*) FILTER (WHERE kind = 'check_in') AS BIGINT) AS check_ins,
       CAST(COUNT(*) FILTER (WHERE kind = 'check_out') AS BIGINT) AS check_outs,
       CAST(COUNT(*) FILTER (WHERE kind = 'check_in') - COUNT(*) FILTER (WHERE kind = 'check_out') AS BIGINT) AS net
FROM req WHERE kind IN ('check_in', 'check_out') GROUP BY 1, 2
"""
