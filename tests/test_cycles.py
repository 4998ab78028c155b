"""Jobs over one named store that outlives their session."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from conftest import rows

from dormetric import jobs
from dormetric.session import STORE_SETTING
from dormetric.sources.schemas import FULL_LOAD_ORDER
from dormetric.sources.store import TableStore
from dormetric.sources.tables import Tables


@pytest.fixture()
def small(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture()
def store(spark):
    return TableStore.named(spark, "housing_" + uuid.uuid4().hex[:8])


def forget(spark, store):
    """The store as a later session finds it whose catalog keeps nothing."""
    for table in spark.catalog.listTables(store.database):
        kind = "VIEW" if table.tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {store.qualified(table.name)}")
    return TableStore.named(spark, store.database)


def test_jobs_use_the_store_the_session_names(spark, data_dir, store):
    spark.conf.set(STORE_SETTING, store.database)
    try:
        folder = os.path.join(data_dir, "sf0.001")
        published = rows(jobs.publish_arrears_view(spark, folder))
        assert rows(spark.table(f"{store.database}.resident_arrears")) == published
        jobs.publish_arrears_view(spark, folder)
        forget(spark, store)
        assert rows(spark.table(f"{store.database}.resident_arrears")) == published
    finally:
        spark.conf.unset(STORE_SETTING)


def test_dropped_tables_stay_dropped(spark, store):
    store.write("notes", spark.range(3))
    store.write("notes", spark.range(4))
    store.drop("notes")
    again = forget(spark, store)
    assert not again.exists("notes")
    again.write("notes", spark.range(5))
    assert forget(spark, again).read("notes").count() == 5


def test_tables_are_created_filled_and_dropped_by_jobs(spark, data_dir, store):
    spark.conf.set(STORE_SETTING, store.database)
    try:
        folder = os.path.join(data_dir, "sf0.001")
        assert {r.row_count for r in jobs.create_tables(spark, folder).collect()} == {0}
        filled = {r.table_name: r.row_count for r in jobs.append_tables(spark, folder).collect()}
        assert filled == {name: Tables(spark, folder).raw(name).count() for name in FULL_LOAD_ORDER}
        assert [r.table_name for r in jobs.drop_tables(spark, folder).collect()] == list(reversed(FULL_LOAD_ORDER))
        assert jobs.drop_tables(spark, folder).isEmpty()
    finally:
        spark.conf.unset(STORE_SETTING)
