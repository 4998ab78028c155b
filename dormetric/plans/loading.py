"""Loading raw housing tables into typed, validated stored tables.

``load_validated_tables`` admits a table's batch only when none of its rows
breaks a rule (all or nothing per table, parents first).
``quarantine_invalid_rows`` keeps the valid rows and sets each invalid row
aside with the rules it breaks. Both evaluate the rules of
:mod:`dormetric.plans.quality` as set-based jobs; only per-table verdicts
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormetric.functions.text import key_text
from dormetric.plans.quality import ALL_KINDS, all_violations, checks_sql, key_sql, violations
from dormetric.sources.schemas import LOAD_ORDER, RULES, SCHEMAS
from dormetric.session import materialize
from dormetric.sources.store import TableStore
from dormetric.sources.tables import Tables

LOAD_SCHEMA = "table_name string, rows_read bigint, violations bigint, admitted boolean, rows_written bigint"
QUARANTINE_SCHEMA = "table_name string, rows_read bigint, rows_accepted bigint, rows_quarantined bigint"
LOAD_LEDGER = "load_ledger"

# Defaults of omitted columns; an explicit NULL stays NULL.
DEFAULTS = {"invoices": {"is_paid": False}, "students": {"alt_phone": None}}


def coerce_batch(batch: DataFrame, table: str) -> DataFrame:
    """Convert a batch to the table's declared types and fill omitted columns.

    Values that do not convert become NULL and carry a ``conversion:COLUMN``
    flag, which the load treats as a violation.
    """
    schema = SCHEMAS[table]
    cols, bad = [], []
    for field in schema.fields:
        if field.name in batch.columns:
            src = F.col(field.name)
            if batch.schema[field.name].dataType == field.dataType:
                cols.append(src.alias(field.name))
            else:
                conv = src.try_cast(field.dataType)
                cols.append(conv.alias(field.name))
                bad.append(F.when(src.isNotNull() & conv.isNull(), F.lit(f"conversion:{field.name}")))
        else:
            default = DEFAULTS.get(table, {}).get(field.name)
            cols.append(F.lit(default).cast(field.dataType).alias(field.name))
    flags = F.filter(F.array(*bad), lambda x: x.isNotNull()) if bad else F.array().cast("array<string>")
    return batch.select(*cols, flags.alias("_conversion"))


def _batch_violations(t: Tables, store: TableStore, batches: dict[str, DataFrame]) -> DataFrame:
    """Distinct ``table_name, rule, row_key`` violations of the batches: the tables'
    checks, conversion failures, and keys clashing with rows already stored."""
    for table, batch in batches.items():  # references are checked against converted parents
        t = t.with_frame(table, batch.drop("_conversion"))
    out = violations(t, ALL_KINDS, batches)
    for table, batch in batches.items():
        rules = RULES[table]
        parts = [batch.select(F.explode("_conversion").alias("rule"), key_text(*rules.key).alias("row_key"))]
        if store.exists(table):
            stored = store.read(table)
            for key in rules.unique:
                clash = batch.select(*key).distinct().join(stored.select(*key).distinct(), list(key), "left_semi")
                parts.append(clash.select(F.lit("unique:" + ",".join(key)).alias("rule"), key_text(*key).alias("row_key")))
        for part in parts:
            out = out.unionByName(part.withColumn("table_name", F.lit(table)))
    return out.distinct()


def admit_batch(t: Tables, store: TableStore, table: str, batch: DataFrame) -> DataFrame:
    """Append ``batch`` to ``table`` only when none of its rows breaks a rule.

    Returns the violations found (empty when the batch was written). The batch
    is checkpointed first, so the rows checked are the rows written.
    """
    coerced = coerce_batch(batch, table).transform(materialize)
    found = _batch_violations(t, store, {table: coerced}).select("rule", "row_key").transform(materialize)
    if found.isEmpty():
        store.append(table, coerced.drop("_conversion"))
    return found


def append_rows(store: TableStore, table: str, batch: DataFrame) -> None:
    """Append rows by column name; omitted columns take their defaults, no checks."""
    store.append(table, coerce_batch(batch, table).drop("_conversion"))


def load_validated_tables(t: Tables, store: TableStore) -> DataFrame:
    """Load every raw table, parents first, writing a table only when its whole batch is valid.

    Row counts and violation counts of all tables are each computed in one
    job; only the per-table verdicts reach the driver. A table already loaded
    into ``store`` by an earlier run is not written again, so a rerun never
    writes a row twice.
    """
    spark = t.spark
    loaded = set()
    if store.exists(LOAD_LEDGER):
        loaded = {r["table_name"] for r in store.read(LOAD_LEDGER).collect()}
    batches = {table: coerce_batch(t.as_stored(table), table) for table in LOAD_ORDER}
    counts = None
    for table, batch in batches.items():
        c = batch.agg(F.count(F.lit(1)).alias("n")).select(F.lit(table).alias("table_name"), "n")
        counts = c if counts is None else counts.unionByName(c)
    found = _batch_violations(t, store, batches)
    rows_read = {r["table_name"]: r["n"] for r in counts.collect()}
    bad = {r["table_name"]: r["n"] for r in found.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    results = []
    for table in LOAD_ORDER:
        n_bad = bad.get(table, 0)
        admitted = n_bad == 0
        written = 0
        if admitted and table not in loaded:
            store.write(table, batches[table].drop("_conversion"))
            store.append(LOAD_LEDGER, spark.createDataFrame([(table,)], "table_name string"))
            written = rows_read[table]
        results.append((table, rows_read[table], n_bad, admitted, written))
    return spark.createDataFrame(results, LOAD_SCHEMA)


def quarantine_invalid_rows(t: Tables, store: TableStore) -> DataFrame:
    """Write valid rows to the stored tables and invalid rows, with the rules
    they break, to a ``quarantine`` table. Returns per-table counts.

    The violations of all tables are found first and materialized. The rows
    they name are set aside in one job; each table's other rows then go
    straight to the store, and are counted there.
    """
    broken = (
        all_violations(t)
        .groupBy("table_name", "row_key")
        .agg(F.sort_array(F.collect_set("rule")).alias("rules"))
        .transform(materialize)
    )
    valid, invalid = {}, None
    for table in LOAD_ORDER:
        rules, raw = RULES[table], t.raw(table)
        rows = raw.withColumn("_row_key", key_text(*rules.key))
        mine = broken.where(F.col("table_name") == table).select(F.col("row_key").alias("_row_key"), "rules")
        rest = rows.join(mine.select("_row_key"), "_row_key", "left_anti").drop("_row_key")
        # Copies of a row hold its key twice, so where the key is unique none of them is left.
        valid[table] = rest if rules.key in rules.unique else rest.distinct()
        payload = F.to_json(F.struct(*[F.col(c) for c in raw.columns]))
        found = rows.join(mine, "_row_key").distinct().select(
            F.lit(table).alias("table_name"), F.col("_row_key").alias("row_key"), "rules", payload.alias("row")
        )
        invalid = found if invalid is None else invalid.unionByName(found)
    invalid = materialize(invalid)
    counts = invalid.select("table_name", F.lit(False).alias("accepted"))
    for table, rows in valid.items():
        store.write(table, rows)
        counts = counts.unionByName(store.read(table).select(F.lit(table).alias("table_name"), F.lit(True).alias("accepted")))
    n = {(r["table_name"], r["accepted"]): r["count"] for r in counts.groupBy("table_name", "accepted").count().collect()}
    if any(not accepted for _, accepted in n):
        store.append("quarantine", invalid)
    summary = []
    for table in LOAD_ORDER:
        accepted, quarantined = n.get((table, True), 0), n.get((table, False), 0)
        summary.append((table, accepted + quarantined, accepted, quarantined))
    return t.spark.createDataFrame(summary, QUARANTINE_SCHEMA)


# ---------------------------------------------------------------- DuckDB SQL for the tests
# Written out per table from the rule specs, over the check SQL of every rule.


def _load_sql() -> str:
    parts = []
    for table in LOAD_ORDER:
        parts.append(
            f"SELECT '{table}' AS table_name, (SELECT COUNT(*) FROM {table}) AS rows_read, "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT rule, row_key FROM v WHERE table_name = '{table}')) AS violations"
        )
    return (
        "WITH v AS (" + checks_sql(ALL_KINDS) + "),\nc AS (" + "\nUNION ALL ".join(parts) + ")\n"
        "SELECT table_name, rows_read, violations, violations = 0 AS admitted, "
        "CASE WHEN violations = 0 THEN rows_read ELSE 0 END AS rows_written FROM c"
    )


def _quarantine_sql() -> str:
    parts = []
    for table in LOAD_ORDER:
        key = key_sql(RULES[table].key)
        bad = f"k IN (SELECT row_key FROM v WHERE table_name = '{table}')"
        parts.append(
            f"SELECT '{table}' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT {bad}) AS rows_accepted, "
            f"COUNT(*) FILTER (WHERE {bad}) AS rows_quarantined FROM (SELECT *, {key} AS k FROM (SELECT DISTINCT * FROM {table}))"
        )
    return "WITH v AS (" + checks_sql(ALL_KINDS) + ")\n" + "\nUNION ALL ".join(parts)


LOAD_VALIDATED_TABLES_SQL = _load_sql()
QUARANTINE_INVALID_ROWS_SQL = _quarantine_sql()
