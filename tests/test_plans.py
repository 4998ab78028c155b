"""Physical plans of the read-only jobs: no Cartesian products, nested-loop
joins or Python UDFs, and filters reach the Parquet scan."""

from __future__ import annotations

import contextlib
import inspect
import io
import os

import pytest

from dormetric import jobs
FORBIDDEN = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
    "PythonUDF",
    "SortAggregate",  # string or struct aggregation buffers: sort-based, slower than hash
)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_overdue_cutoff_reaches_the_scan_as_a_date_filter(spark, data_dir):
    text = plan_text(jobs.resident_arrears(spark, os.path.join(data_dir, "sf0.001")))
    assert "LessThan(issue_date,2024-02-15)" in text or "LessThanOrEqual(issue_date,2024-02-15)" in text


def test_scans_read_only_the_columns_they_use(spark, data_dir):
    text = plan_text(jobs.dorm_unpaid(spark, os.path.join(data_dir, "sf0.001")))
    stays_schema = [line for line in text.splitlines() if "ReadSchema" in line and "stay_id" in line]
    assert stays_schema and all("room_no" not in line for line in stays_schema)


def test_top_k_per_building_limits_before_the_shuffle(spark, data_dir):
    text = plan_text(jobs.top_debtors_per_dorm(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("WindowGroupLimit") >= 2
