"""Jobs over data that grows or lasts: logs in many files, stores shared by
several jobs, refunds, and raw files with other types than declared.

All rows below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from conftest import rows

from dormetric.plans import loading, receivables
from dormetric.session import new_work_dir
from dormetric.sources.schemas import SCHEMAS
from dormetric.sources.store import TableStore
from dormetric.sources.tables import Tables
from dormetric.streaming import intake

D = dt.date


@pytest.mark.parametrize("job", [intake.daily_payments_stream, intake.payments_stream_settlement, intake.move_counts_stream])
def test_streams_do_not_depend_on_how_the_log_is_stored(spark, data_dir, tmp_path, job):
    source = os.path.join(data_dir, "sf0.001")
    log = spark.read.schema(SCHEMAS["requests"]).parquet(f"{source}/requests.parquet")
    log.repartition(40, "request_id").write.parquet(str(tmp_path / "requests.parquet"))
    one, many = (job(spark, str(folder), TableStore(spark, new_work_dir(spark, "test"))) for folder in (source, tmp_path))
    assert rows(one) == rows(many)
    assert not one.isEmpty()


def test_a_refund_reopens_an_invoice(spark):
    request = {f.name: None for f in SCHEMAS["requests"].fields}
    pay = lambda i, amount, day: tuple((request | {
        "request_id": i, "kind": "payment", "received_at": dt.datetime(2024, 1, 1), "invoice_no": "FV/2024/01/1", "amount": Decimal(amount), "event_date": day
    }).values())
    t = Tables.from_frames(spark, {
        "invoices": spark.createDataFrame(
            [("FV/2024/01/1", D(2024, 1, 5), False, Decimal(100), "600000001"), ("FV/2024/04/1", D(2024, 4, 5), False, Decimal(7), "600000001")],
            SCHEMAS["invoices"]),
        "requests": spark.createDataFrame([pay(1, 100, D(2024, 1, 9)), pay(2, -50, D(2024, 2, 9)), pay(3, 50, D(2024, 4, 9))], SCHEMAS["requests"]),
    })
    got = [(r.month_end.month, r.outstanding_count, int(r.outstanding_amount)) for r in receivables.arrears_trend_monthly(t).collect()]
    assert got == [(1, 0, 0), (2, 1, 100), (3, 1, 100), (4, 1, 7)]


def test_the_trend_follows_every_invoice_of_a_number(spark):
    request = {f.name: None for f in SCHEMAS["requests"].fields}
    pay = lambda i, number, amount, day: tuple((request | {
        "request_id": i, "kind": "payment", "received_at": dt.datetime(2024, 1, 1), "invoice_no": number, "amount": amount, "event_date": day
    }).values())
    # Made-up rows: copies, a number issued again, unknown dates and amounts, payments before the issue month.
    invoices = [
        ("A", D(2024, 1, 5), False, Decimal(100), "600000001"),
        ("A", D(2024, 1, 5), False, Decimal(100), "600000001"),
        ("A", D(2024, 1, 5), False, Decimal(100), "600000002"),
        ("A", D(2024, 3, 5), None, Decimal(30), None),
        ("B", None, False, Decimal(10), "600000001"),
        ("C", None, False, Decimal(1000), "600000001"),
        ("D", D(2024, 2, 5), False, None, "600000001"),
        ("E", D(1999, 2, 5), False, Decimal(3), "600000001"),
        (None, D(2024, 4, 5), False, Decimal(2), "600000001"),
    ]
    requests = [
        pay(1, " a ", Decimal(40), D(2023, 12, 9)), pay(1, " a ", Decimal(40), D(2023, 12, 9)), pay(2, "A", Decimal(60), D(2024, 2, 9)),
        pay(3, "A", Decimal(-1), D(2024, 4, 9)), pay(4, "b", Decimal(4), D(2024, 2, 9)), pay(5, "B", Decimal(6), D(2024, 3, 9)),
        pay(6, "B", None, D(2024, 4, 9)), pay(7, None, Decimal(2), D(2024, 4, 9)), pay(8, "E", Decimal(3), None),
    ]
    t = Tables.from_frames(spark, {
        "invoices": spark.createDataFrame(invoices, SCHEMAS["invoices"]), "requests": spark.createDataFrame(requests, SCHEMAS["requests"])
    })
    trend = receivables.arrears_trend_monthly(t)
    # Invoices are dealt out twice, to find copies and to meet payments; payments three times; then months.
    plan = trend._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 6, plan
    got = [(r.month_end.month, r.outstanding_count, int(r.outstanding_amount)) for r in trend.collect()]
    assert got == [(1, 3, 203), (2, 2, 13), (3, 1, 3), (4, 4, 205)]


def test_load_fills_defaults_and_counts_values_that_do_not_convert(spark, data_dir, tmp_path):
    source = Tables(spark, os.path.join(data_dir, "sf0.001"))
    for name in loading.LOAD_ORDER:
        source.raw(name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame([("600000001", "Anna", "Nowak")], SCHEMAS["residents"]).write.mode("append").parquet(str(tmp_path / "residents.parquet"))
    raw = [("FV/2024/01/1", D(2024, 1, 5), "12.50", "600000001")]
    columns = "invoice_no string, issue_date date, amount string, phone string"
    for text, folder in (("12.50", "good"), ("a dozen", "bad")):
        os.makedirs(tmp_path / folder)
        for name in loading.LOAD_ORDER:
            if name != "invoices":
                os.symlink(tmp_path / f"{name}.parquet", tmp_path / folder / f"{name}.parquet")
        spark.createDataFrame([(raw[0][0], raw[0][1], text, raw[0][3])], columns).write.parquet(str(tmp_path / folder / "invoices.parquet"))
        store = TableStore(spark, new_work_dir(spark, "test"))
        result = {r.table_name: r for r in loading.load_validated_tables(Tables(spark, str(tmp_path / folder)), store).collect()}
        assert result["residents"].rows_written == 1
        if folder == "good":
            assert rows(store.read("invoices").select("is_paid", "amount")) == [(False, Decimal("12.50"))]
        else:
            assert result["invoices"].rows_written == 0
