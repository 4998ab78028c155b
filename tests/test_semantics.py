"""Edge cases on tiny invented tables: the ranking fan-out, the clock, NULL
payment states, month arithmetic and text rules.

Every name, phone number and amount below is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import rows

from dormetric.plans import quality
from dormetric.sources.schemas import SCHEMAS
from dormetric.sources.tables import Tables

D = dt.date


def make(spark, **tables):
    frames = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in tables.items()}
    return Tables.from_frames(spark, frames)


@pytest.mark.parametrize(
    ("value", "ok"),
    [("101", True), ("101A", True), ("101A2", True), ("099", False), ("101D", False), ("101A5", False), ("101\n", False)],
)
def test_room_number_rule(spark, value, ok):
    t = make(spark, rooms=[(value, 1, 1)])
    found = rows(quality.check_room_number(t.with_frame("stays", spark.createDataFrame([], SCHEMAS["stays"]))))
    assert (found == []) == ok


@pytest.mark.parametrize(
    ("name", "ok"),
    [("Anna", True), ("Łucja", True), ("Żaneta", True), ("anna", False), (" Anna", False), ("Ümit", False), ("", False)],
)
def test_name_initial_rule(spark, name, ok):
    t = make(spark, residents=[("600000001", name, "Nowak")])
    assert (rows(quality.check_name_initial(t)) == []) == ok


def test_phone_rule_rejects_line_break_and_short(spark):
    t = make(spark, residents=[("600000001", "A", "B"), ("60000001", "A", "B"), ("600000002\n", "A", "B")])
    got = {r[2] for r in rows(quality.violations(t, ["phone"], ["residents"]))}
    assert got == {"60000001", "600000002\n"}


def test_billing_gaps_cover_every_stay_month_or_those_since_a_date(spark):
    from dormetric.plans import models

    t = make(
        spark,
        rooms=[("101", 1, 1)],
        prices=[(1, 1, Decimal("500.00"))],
        stays=[
            (1, D(1999, 3, 1), D(1999, 9, 1), "600000001", "101", 1),
            (2, D(2024, 1, 15), D(2024, 3, 1), "600000002", "101", 1),
        ],
        invoices=[("FV/1", D(2024, 1, 20), False, Decimal("500.00"), "600000002")],
    )
    at = dt.datetime(2024, 3, 15)
    got = [(r.stay_id, r.month, r.billed) for r in models.rent_billing_gaps(t, at, since=D(2000, 1, 1)).collect()]
    assert got == [(2, D(2024, 2, 1), Decimal("0.00"))]
    assert sorted({r.stay_id for r in models.rent_billing_gaps(t, at).collect()}) == [1, 2]


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        ("top_student_debtors", "debt", True),
        ("resident_arrears", "debt", True),
        ("student_ranking", "score", True),
        ("faculty_revenue", "total_amount", True),
        ("dorm_revenue", "total_amount", True),
        ("free_rooms", "price", False),
        ("scholarship_candidates", "points", True),
    ],
)
def test_reports_come_ordered(spark, data_dir, job, column, descending):
    import os

    from dormetric import jobs

    values = [r[column] for r in getattr(jobs, job)(spark, os.path.join(data_dir, "sf0.001")).collect()]
    present = [v for v in values if v is not None]
    assert present == sorted(present, reverse=descending)
    assert values[: len(present)] == present  # NULLs last


def test_references_are_checked_without_holding_all_parents_in_a_task(spark):
    frames = {name: spark.createDataFrame([], SCHEMAS[name]) for name in SCHEMAS}
    invoice = "invoice_no string, issue_date date, is_paid boolean, amount decimal(10,2), phone string"
    held = [(f"FV/{i}", None, None, None, "600000001" if i % 2 else "600000002") for i in range(40)] + [("FV/none", None, None, None, None)]
    frames["invoices"] = spark.createDataFrame(held, invoice)
    frames["residents"] = spark.createDataFrame([("600000001", "Anna", "Nowak")], "phone string, first_name string, last_name string")
    found = quality.foreign_key_violations(Tables.from_frames(spark, frames), ["invoices"])
    assert rows(found) == sorted(("invoices", "fk:phone->residents", f"FV/{i}") for i in range(0, 40, 2))
    # The table of parents is not sent to every task that reads the child rows.
    assert "LeftAnti" not in found._jdf.queryExecution().executedPlan().toString()
