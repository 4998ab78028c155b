"""Setting up, filling and emptying a lasting store of the housing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from dormetric.plans import cycles, workflows
from dormetric.plans.loading import append_rows
from dormetric.plans.quality import ROW_KINDS, row_rule_conditions, row_rules_sql
from dormetric.sources.schemas import CATALOG_KEYS, FOREIGN_KEYS, FULL_LOAD_ORDER, RULES
from dormetric.sources.store import TableStore, create_tables, drop_tables
from dormetric.sources.tables import BAGS, Tables

# What jobs remember about the stays and invoices of a store.
LEDGERS = (
    workflows.LEDGER,
    workflows.HIGH_WATER,
    cycles.SEASON_STEPS,
    cycles.MONTHS_OPENED,
    cycles.MONTHS_CLOSED,
)


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for condition in conditions:
        out = out | F.coalesce(condition, F.lit(False))
    return out


def _graded(t: Tables, store: TableStore, table: str) -> DataFrame:
    """The rows given for ``table`` with ``_broken`` and ``_orphaned``, the latter
    judged by the parents loaded into ``store`` before."""
    rules = RULES[table]
    rows = t.raw(table) if table in BAGS else t.raw(table).distinct()
    rows = rows.withColumn("_broken", _any([bad for _, bad in row_rule_conditions(rules, ROW_KINDS)]))
    orphaned = []
    for n, key in enumerate(rules.unique):
        # Copies are gone, so a key held twice belongs to rows that differ.
        twice = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        twice = twice.select(*[F.col(c).alias(f"_k{c}") for c in key], F.lit(True).alias(f"_twice{n}"))
        same = [F.col(c).eqNullSafe(F.col(f"_k{c}")) for c in key]
        rows = rows.join(twice, same, "left").drop(*[f"_k{c}" for c in key])
        rows = rows.withColumn("_broken", F.col("_broken") | F.col(f"_twice{n}").isNotNull()).drop(f"_twice{n}")
    for n, fk in enumerate(k for k in (*FOREIGN_KEYS, *CATALOG_KEYS) if k.child == table):
        parents = store.read(fk.parent).select(
            *[F.col(p).alias(c) for c, p in zip(fk.child_cols, fk.parent_cols, strict=True)]
        )
        rows = rows.join(parents.distinct().withColumn(f"_parent{n}", F.lit(True)), list(fk.child_cols), "left")
        given = F.lit(True)
        for column in fk.child_cols:
            given = given & F.col(column).isNotNull()
        orphaned.append(given & F.col(f"_parent{n}").isNull())
    return rows.withColumn("_orphaned", ~F.col("_broken") & _any(orphaned))


def rebuild_store(t: Tables, store: TableStore) -> DataFrame:
    """Set up the store anew with every given row that keeps all rules.

    Drops the old tables, children first, with what jobs remember about them,
    creates all of them typed and empty, and loads parents before children. A
    row is broken if it breaks a rule by itself or differs from another row with
    its key, and orphaned if it refers to a row that was not loaded. Returns
    ``table_name, rows_given, broken, orphaned, loaded``.
    """
    drop_tables(store, [*FULL_LOAD_ORDER, *LEDGERS])
    create_tables(store, FULL_LOAD_ORDER)
    summary = []
    for table in FULL_LOAD_ORDER:
        seen = Observation()
        graded = _graded(t, store, table).observe(
            seen,
            F.count(F.lit(1)).alias("given"),
            F.count_if("_broken").alias("broken"),
            F.count_if("_orphaned").alias("orphaned"),
        )
        kept = graded.where(~F.col("_broken") & ~F.col("_orphaned"))
        store.append(table, kept.select(*store.read(table).columns))
        n = seen.get
        summary.append((table, n["given"], n["broken"], n["orphaned"], n["given"] - n["broken"] - n["orphaned"]))
    columns = "table_name string, rows_given bigint, broken bigint, orphaned bigint, loaded bigint"
    return t.spark.createDataFrame(summary, columns)


def stored_tables(store: TableStore) -> DataFrame:
    """``table_name, row_count`` of the housing tables the store holds."""
    names = [name for name in FULL_LOAD_ORDER if store.exists(name)]
    return store.spark.createDataFrame([(n, store.read(n).count()) for n in names], "table_name string, row_count bigint")


def append_tables(t: Tables, store: TableStore, tables=FULL_LOAD_ORDER) -> DataFrame:
    """Append the given rows of every table, unchecked, and list the store."""
    for table in tables:
        append_rows(store, table, t.as_stored(table))
    return stored_tables(store)


# ---------------------------------------------------------------- DuckDB SQL for the tests


def _rebuild_sql() -> str:
    """One chain of tables, parents first: the graded rows of each, and what was loaded."""
    steps, counts = [], []
    for table in FULL_LOAD_ORDER:
        broken = [q.split(" WHERE ", 1)[1] for kind in ROW_KINDS for q in row_rules_sql(table, kind)]
        broken += [f"COUNT(*) OVER (PARTITION BY {', '.join(key)}) > 1" for key in RULES[table].unique]
        orphaned = []
        for fk in (k for k in (*FOREIGN_KEYS, *CATALOG_KEYS) if k.child == table):
            given = " AND ".join(f"g.{c} IS NOT NULL" for c in fk.child_cols)
            match = " AND ".join(f"p.{p} = g.{c}" for c, p in zip(fk.child_cols, fk.parent_cols, strict=True))
            orphaned.append(f"({given} AND NOT EXISTS (SELECT 1 FROM loaded_{fk.parent} p WHERE {match}))")
        rows = table if table in BAGS else f"(SELECT DISTINCT * FROM {table})"
        flag = " OR ".join(f"COALESCE({c}, false)" for c in broken) or "false"
        steps.append(f"broken_{table} AS (SELECT *, {flag} AS _broken FROM {rows})")
        steps.append(
            f"graded_{table} AS (SELECT *, NOT _broken AND ({' OR '.join(orphaned) or 'false'}) AS _orphaned FROM broken_{table} g)"
        )
        steps.append(f"loaded_{table} AS (SELECT * FROM graded_{table} WHERE NOT _broken AND NOT _orphaned)")
        counts.append(
            f"SELECT '{table}' AS table_name, COUNT(*) AS rows_given, COUNT(*) FILTER (WHERE _broken) AS broken, "
            f"COUNT(*) FILTER (WHERE _orphaned) AS orphaned, COUNT(*) FILTER (WHERE NOT _broken AND NOT _orphaned) AS loaded "
            f"FROM graded_{table}"
        )
    return "WITH " + ",\n".join(steps) + "\n" + "\nUNION ALL\n".join(counts)


REBUILD_STORE_SQL = _rebuild_sql()
