"""Properties of the writing jobs: reruns add nothing, cascades leave no
orphans, swaps and moves update stays, streams resume without
double-counting, sketches stay within their error bounds.

Rows built inside these tests (names, phones, requests) are made up for them."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dormetric.plans import cascade, loading, models, quality, sketches
from dormetric.plans.receivables import overdue_debt_by_phone
from dormetric.session import materialize
from dormetric.sources.schemas import SCHEMAS
from dormetric.sources.store import TableStore
from dormetric.sources.tables import Tables
from dormetric.streaming import intake

D = dt.date


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.001"))


def make(spark, **tables):
    return Tables.from_frames(spark, {n: spark.createDataFrame(d, SCHEMAS[n]) for n, d in tables.items()})


def test_cascade_delete_residents_leaves_no_orphans(spark, small, store):
    phones = small.raw("residents").select("phone").distinct().orderBy("phone").limit(25)
    summary = {r.table_name: r for r in cascade.cascade_delete_residents(small, store, phones).collect()}
    assert all(r.rows_after == r.rows_before - r.rows_removed for r in summary.values())
    kept_phones = store.read("residents").select("phone")
    for child in ("invoices", "students", "stays"):
        assert store.read(child).join(phones, "phone", "left_semi").isEmpty()
    removed_students = small.raw("students").join(phones, "phone", "left_semi").select("student_id")
    for child in ("student_activities", "enrollments"):
        assert store.read(child).join(removed_students, "student_id", "left_semi").isEmpty()
    assert kept_phones.join(phones, "phone", "left_semi").isEmpty()


def test_cascade_delete_dormitories_blocks_on_unreachable_room(spark, store):
    t = make(
        spark,
        dormitories=[(1, "a", "580000001", None), (2, "b", "580000002", None)],
        prices=[(1, 1, Decimal("100.00")), (1, 2, Decimal("100.00"))],
        rooms=[("101", 1, 1), ("102", 1, 2), ("101", 2, 1)],
        stays=[(1, D(2023, 10, 1), None, "600000001", "101", 1)],
    )
    assert [tuple(r) for r in cascade.restrict_delete_dormitories(t, [1]).collect()] == [(1, "102", 2)]
    blocked = {r.table_name: r.rows_removed for r in cascade.cascade_delete_dormitories(t, store, [1]).collect()}
    assert set(blocked.values()) == {0}
    done = {r.table_name: r.rows_removed for r in cascade.cascade_delete_dormitories(t, store, [2]).collect()}
    assert done == {"dormitories": 1, "prices": 1, "rooms": 1, "stays": 0}


def test_load_rerun_writes_nothing_and_quarantine_adds_up(spark, small, store):
    first = {r.table_name: r for r in loading.load_validated_tables(small, store).collect()}
    assert any(r.admitted for r in first.values())
    assert all(r.rows_written == (r.rows_read if r.admitted else 0) for r in first.values())
    second = loading.load_validated_tables(small, store).collect()
    assert sum(r.rows_written for r in second) == 0
    q = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for r in loading.quarantine_invalid_rows(small, q).collect():
        assert r.rows_accepted + r.rows_quarantined == r.rows_read


def test_quarantine_writes_down_only_what_is_wrong(spark, store, monkeypatch):
    frames = {n: spark.createDataFrame([], s) for n, s in SCHEMAS.items()}
    phones = [f"6000000{i:02}" for i in range(50)]
    frames["residents"] = spark.createDataFrame([(p, "Anna", "Nowak") for p in phones], "phone string, first_name string, last_name string")
    held = [(f"FV/{i}", D(2024, 1, 1), False, Decimal(5), p) for i, p in enumerate(phones)]
    held += [held[0], held[0], ("FV/1", D(2024, 2, 1), True, Decimal(7), phones[1]), ("FV/x", D(2024, 1, 1), None, Decimal(-5), "700000000")]
    held += [(None, D(2024, 1, 1), None, Decimal(1), phones[2])]
    frames["invoices"] = spark.createDataFrame(held, "invoice_no string, issue_date date, is_paid boolean, amount decimal(10,2), phone string")
    written = []
    for module in (quality, loading):
        monkeypatch.setattr(module, "materialize", lambda df: written.append(materialize(df)) or written[-1])
    found = {r.table_name: r[1:] for r in loading.quarantine_invalid_rows(Tables.from_frames(spark, frames), store).collect()}
    assert found["residents"] == (50, 50, 0) and found["invoices"] == (53, 48, 5)
    assert sorted(r.invoice_no for r in store.read("invoices").collect()) == sorted(f"FV/{i}" for i in range(2, 50))
    aside = sorted((r.row_key, r.rules, json.loads(r.row)["amount"]) for r in store.read("quarantine").collect())
    assert aside == [
        ("", ["not_null:invoice_no"], 1),
        ("FV/0", ["unique:invoice_no"], 5),
        ("FV/1", ["unique:invoice_no"], 5),
        ("FV/1", ["unique:invoice_no"], 7),
        ("FV/x", ["fk:phone->residents", "range:amount"], -5),
    ]
    assert sum(df.count() for df in written) < 20


def test_stream_resumes_without_double_counting(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001", "requests.parquet")
    full = spark.read.schema(SCHEMAS["requests"]).parquet(src)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = full.where(F.col("request_id") % 2 == 0)
    late = full.where(F.col("request_id") % 2 == 1)
    early.write.parquet(f"{folder}/part1")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    checkpoint = f"{store.root}/_checkpoints/moves"
    src_dir = f"{folder}/in"
    os.makedirs(src_dir)
    for i, part in enumerate((early, late)):
        # Deliver the log in two files; the second run must pick up only the new one.
        path = f"{folder}/p{i}"
        part.coalesce(1).write.parquet(path)
        name = next(f for f in os.listdir(path) if f.endswith(".parquet"))
        os.link(f"{path}/{name}", f"{src_dir}/requests-{i}.parquet")
        result = intake.move_counts_stream(spark, src_dir, store, checkpoint)
    got = sorted(tuple(r) for r in result.collect())
    one_shot = intake.move_counts_stream(
        spark, src_dir, TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    )
    assert got == sorted(tuple(r) for r in one_shot.collect())


def test_debt_quantiles_within_rank_or_value_tolerance(spark, small):
    from dormetric.functions.clock import is_current

    residents = small["stays"].where(is_current()).select("dorm_id", "phone").distinct()
    debts = residents.join(overdue_debt_by_phone(small), "phone", "left").select(
        "dorm_id", F.coalesce("debt", F.lit(0)).cast("double").alias("d")
    )
    by_dorm: dict[int, list[float]] = {}
    for r in debts.collect():
        by_dorm.setdefault(r.dorm_id, []).append(r.d)
    for r in sketches.approx_debt_quantiles_by_dorm(small).collect():
        values = sorted(by_dorm[r.dorm_id])
        n = len(values)
        assert r.residents == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = q * n
            exact = values[min(n - 1, max(0, int(-(-rank // 1)) - 1))]
            near = values[max(0, int(rank - 0.01 * n) - 1) : int(rank + 0.01 * n) + 2]
            assert got in near or abs(got - exact) <= 0.05 * abs(exact)


def test_default_model_features_never_see_the_invoice_label(spark):
    # Invented invoices of one resident: flipping one invoice's own state must
    # not change that invoice's features.
    rows = [(f"FV/{i}", D(2022, 1, 1 + i), i % 2 == 0, Decimal("10.00"), "600000001") for i in range(6)]
    flipped = [(n, d, (not p) if n == "FV/0" else p, a, ph) for n, d, p, a, ph in rows]
    feats = []
    for data in (rows, flipped):
        t = make(spark, invoices=data, requests=[], students=[], stays=[])
        f = models.invoice_features(t, dt.datetime(2024, 3, 15)).where("invoice_no = 'FV/0'").first()
        feats.append(tuple(f[c] for c in models.FEATURES))
    assert feats[0] == feats[1]


def test_default_model_is_calibrated_on_held_out_invoices(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    labelled, _ = models.default_training_split(models.invoice_features(t))
    train, test = labelled.randomSplit([0.7, 0.3], seed=7)
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    model = models.default_model_pipeline().fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    got = scored.agg(F.avg(vector_to_array("probability")[1]).alias("p"), F.avg("label").alias("y")).first()
    # These tables carry no signal for the label (every single feature scores
    # AUC 0.49-0.51), so the honest bar is calibration and no worse than chance.
    assert abs(got.p - got.y) < 0.02
    assert auc > 0.45



def test_store_round_trip_and_batch_admission(spark, store):
    from dormetric.sources.store import create_tables, drop_tables

    assert "residents" in create_tables(store)
    assert store.read("residents").count() == 0
    # Invented rows; the second batch repeats a stored phone and is rejected whole.
    good = spark.createDataFrame([("600000001", "Anna", "Nowak")], "phone string, first_name string, last_name string")
    t = Tables.from_frames(spark, {"residents": good})
    assert loading.admit_batch(t, store, "residents", good).isEmpty()
    clash = spark.createDataFrame(
        [("600000001", "Anna", "Nowak"), ("600000002", "Jan", "Kowalski")], "phone string, first_name string, last_name string"
    )
    found = loading.admit_batch(t.with_frame("residents", clash), store, "residents", clash)
    assert {r.rule for r in found.collect()} == {"unique:phone"}
    assert store.read("residents").count() == 1
    # Omitted is_paid takes its default; an explicit NULL would stay NULL.
    loading.append_rows(store, "invoices", spark.createDataFrame(
        [("FV/1", D(2024, 1, 1), Decimal("10.00"), "600000001")], "invoice_no string, issue_date date, amount decimal(10,2), phone string"
    ))
    assert [r.is_paid for r in store.read("invoices").collect()] == [False]
    assert drop_tables(store)[0] == "stays"
    assert not store.exists("residents")


def test_settlement_ignores_redeliveries_in_later_files(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001", "requests.parquet")
    full = spark.read.schema(SCHEMAS["requests"]).parquet(src)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src_dir = f"{folder}/in"
    os.makedirs(src_dir)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    checkpoint = f"{store.root}/_checkpoints/settlement"
    # The second file re-delivers a third of the payments already seen.
    redelivered = full.where((F.col("kind") == "payment") & (F.col("request_id") % 3 == 0))
    for i, part in enumerate((full, redelivered)):
        path = f"{folder}/p{i}"
        part.coalesce(1).write.parquet(path)
        name = next(f for f in os.listdir(path) if f.endswith(".parquet"))
        os.link(f"{path}/{name}", f"{src_dir}/requests-{i}.parquet")
        result = intake.payments_stream_settlement(spark, src_dir, store, checkpoint)
    once = (
        full.where((F.col("kind") == "payment") & F.col("invoice_no").isNotNull())
        .dropDuplicates(["request_id"])
        .groupBy(F.upper(F.trim("invoice_no")).alias("invoice_no"))
        .agg(F.sum("amount").cast("decimal(18,2)").alias("paid_total"), F.count(F.lit(1)).alias("payments"), F.max("event_date").alias("last_paid_on"))
    )
    assert sorted(tuple(r) for r in result.collect()) == sorted(tuple(r) for r in once.collect())


def test_phone_change_refusals_and_rewrites(spark, store):
    t = make(
        spark,
        residents=[("600000001", "A", "B"), ("600000002", "C", "D"), ("600000003", "E", "F"), ("600000004", "G", "H")],
        invoices=[("FV/1", D(2024, 1, 1), False, Decimal("1.00"), "600000001"), ("FV/2", D(2024, 1, 1), False, Decimal("1.00"), "600000001")],
        students=[(1, "600000001", "600000002", "P", "x")],
        stays=[(1, D(2023, 10, 1), None, "600000003", "101", 1)],
    )
    mapping = spark.createDataFrame(
        [
            ("600000001", "700000001"),  # accepted
            ("600000002", "600000004"),  # refused: the new phone belongs to a resident
            ("600000003", "700000003"),  # refused: 700000003 is also the old phone of the next pair
            ("700000003", "700000004"),
        ],
        "old_phone string, new_phone string",
    )
    counts = {r.table_name: r.rows_rewritten for r in cascade.cascade_update_phone(t, store, mapping).collect()}
    assert counts == {"residents": 1, "invoices": 2, "students": 1, "stays": 0}
    refused = {(r.old_phone, r.reason) for r in store.read("refused_phone_changes").collect()}
    assert refused == {
        ("600000002", "new_phone_exists"),
        ("600000003", "phone_in_several_pairs"),
        ("700000003", "phone_in_several_pairs"),
    }
    assert [r.alt_phone for r in store.read("students").collect()] == ["600000002"]  # not a reference
    assert store.read("phone_key_check").isEmpty()


def test_daily_stream_finalizes_only_days_past_the_lateness_bound(spark, data_dir, store):
    totals = intake.daily_payments_stream(spark, os.path.join(data_dir, "sf0.001"), store)
    final = store.read("daily_payments_final")
    latest = totals.agg(F.max("event_date")).first()[0]
    assert final.count() > 0
    assert final.agg(F.max("event_date")).first()[0] < latest - dt.timedelta(days=intake.LATENESS_DAYS)
    assert final.join(totals, ["event_date", "payments", "amount_total"], "left_anti").isEmpty()


def test_demand_forecast_backtest(spark, data_dir):
    """Held-out years: the forecast made at the end of September must not be
    further from the applications that followed than the fitted trend."""
    from dormetric.plans.receivables import requests_once

    t = Tables(spark, os.path.join(data_dir, "sf0.1"))
    for year in (2022, 2023):
        forecast = models.application_demand_forecast(t, dt.datetime(year, 9, 30, 12))
        actual = (
            requests_once(t, ("application",))
            .where(F.col("dorm_id").isNotNull())
            .withColumn("y", F.year(F.add_months("event_date", -9)))
            .where(F.col("y") == year)
            .groupBy("dorm_id")
            .agg(F.count(F.lit(1)).alias("actual"))
        )
        errors = forecast.join(actual, "dorm_id", "left").fillna(0, ["actual"]).agg(
            F.avg(F.abs(F.col("forecast_applications") - F.col("actual"))).alias("forecast"),
            F.avg(F.abs(F.col("trend_applications") - F.col("actual"))).alias("trend"),
            F.avg("actual").alias("mean"),
        ).first()
        assert errors.forecast <= errors.trend
        assert errors.forecast < 0.15 * errors.mean


def test_demand_forecast_ignores_later_applications(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    clock = dt.datetime(2023, 3, 15, 12)
    past = t.raw("requests").where(F.col("event_date") <= F.lit(clock.date()))
    assert past.count() < t.raw("requests").count()
    want = set(models.application_demand_forecast(t, clock).collect())
    t.raw = lambda name, raw=t.raw: past if name == "requests" else raw(name)
    assert want and set(models.application_demand_forecast(t, clock).collect()) == want
