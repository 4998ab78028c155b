"""Integrity rules of the housing schema as table-scale data-quality jobs.

Each check returns violations as ``table_name, rule, row_key``. A check fails
only when its condition is false, so NULL passes every rule except
``not_null``. All row-level rules of a table are evaluated in one projection
over one scan of it; key and reference rules are one aggregation or anti-join
per rule.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormetric.functions.text import INITIAL_PATTERN, PHONE_PATTERN, ROOM_PATTERN, key_text
from dormetric.session import materialize
from dormetric.sources.schemas import CATALOG_KEYS, FOREIGN_KEYS, HOUSING_TABLES, RULES, ForeignKey, TableRules
from dormetric.sources.tables import Tables

ROW_KINDS = ("not_null", "phone", "initial", "room_no", "range", "year", "allowed", "width", "alt_phone")
ALL_KINDS = ROW_KINDS + ("unique", "fk")

VIOLATION_COLUMNS = ("table_name", "rule", "row_key")


def row_rule_conditions(rules: TableRules, kinds: Iterable[str]) -> list[tuple[str, Column]]:
    """``(rule name, violation condition)`` pairs of one table's row-level rules."""
    kinds = set(kinds)
    out: list[tuple[str, Column]] = []
    c = F.col
    if "not_null" in kinds:
        out += [(f"not_null:{n}", c(n).isNull()) for n in rules.not_null]
    if "phone" in kinds:
        out += [(f"phone:{n}", ~c(n).rlike(PHONE_PATTERN)) for n in rules.phones]
    if "initial" in kinds:
        out += [(f"initial:{n}", ~c(n).rlike(INITIAL_PATTERN)) for n in rules.initials]
    if "room_no" in kinds:
        out += [(f"room_no:{n}", ~c(n).rlike(ROOM_PATTERN)) for n in rules.room_numbers]
    if "range" in kinds:
        out += [(f"range:{n}", c(n) <= 0) for n in rules.positive]
        out += [(f"range:{n}", ~c(n).between(lo, hi)) for n, (lo, hi) in rules.ranges.items()]
    if "year" in kinds:
        out += [(f"year:{n}", ~F.year(c(n)).between(lo, hi)) for n, (lo, hi) in rules.years.items()]
    if "allowed" in kinds:
        out += [(f"allowed:{n}", ~c(n).isin(list(vals))) for n, vals in rules.allowed.items()]
    if "width" in kinds:
        out += [(f"width:{n}", F.length(c(n)) > w) for n, w in rules.widths.items()]
    if "alt_phone" in kinds and rules.alt_phone:
        bad = c("alt_phone").isNotNull() & ((c("alt_phone") == c("phone")) | ~c("alt_phone").rlike(PHONE_PATTERN))
        out.append(("alt_phone", bad))
    return out


def row_violations(df: DataFrame, table: str, kinds: Iterable[str] = ROW_KINDS) -> DataFrame | None:
    """Row-level violations of one table from a single scan: rows breaking any
    rule, then one row per broken rule. ``None`` when the table has no such rule."""
    rules = RULES[table]
    conds = row_rule_conditions(rules, kinds)
    if not conds:
        return None
    # coalesce(cond, false): a NULL comparison is not a violation. The combined
    # test is one generated predicate; rule names are listed only for the
    # (rare) rows that fail it.
    flags = [(name, F.coalesce(cond, F.lit(False))) for name, cond in conds]
    any_broken = flags[0][1]
    for _, flag in flags[1:]:
        any_broken = any_broken | flag
    names = F.array(*[F.when(flag, F.lit(name)) for name, flag in flags])
    return (
        df.where(any_broken)
        .select(key_text(*rules.key).alias("row_key"), F.explode(names).alias("rule"))
        .where(F.col("rule").isNotNull())
        .select(F.lit(table).alias("table_name"), "rule", "row_key")
    )


def unique_violations(t: Tables, tables: Iterable[str] = HOUSING_TABLES) -> DataFrame | None:
    """Key values held by more than one stored row, copies counted, with ``occurrences``."""
    parts = []
    for table in tables:
        for key in RULES[table].unique:
            parts.append(
                t.raw(table)
                .groupBy(*key)
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select(
                    F.lit(table).alias("table_name"),
                    F.lit("unique:" + ",".join(key)).alias("rule"),
                    key_text(*key).alias("row_key"),
                    "occurrences",
                )
            )
    return _union(parts)


def foreign_key_violations(
    t: Tables, tables: Iterable[str] = HOUSING_TABLES, keys: Iterable[ForeignKey] = FOREIGN_KEYS
) -> DataFrame | None:
    """Child rows whose non-NULL reference has no parent row.

    One aggregation per edge over references and parent keys finds those without
    a parent, so no task holds all parents; only these then meet the child rows.
    """
    edges = [fk for fk in keys if fk.child in set(tables)]
    if not edges:
        return None

    def references(fk: ForeignKey) -> list[Column]:
        return [F.col(c).cast("string").alias(f"_k{i}") for i, c in enumerate(fk.child_cols)]

    def unanswered(fk: ForeignKey) -> DataFrame:
        names = [f"_k{i}" for i in range(len(fk.child_cols))]
        held = t.raw(fk.child).select(*references(fk), F.lit(False).alias("_parent")).dropna(subset=names)
        parents = t.raw(fk.parent).select(*[F.col(p).cast("string").alias(n) for n, p in zip(names, fk.parent_cols, strict=True)], F.lit(True).alias("_parent"))
        missing = held.unionByName(parents).groupBy(*names).agg(F.bool_or("_parent").alias("_parent")).where(~F.col("_parent"))
        second = F.col("_k1") if len(names) > 1 else F.lit(None).cast("string")
        return missing.select(F.lit(fk.child).alias("child"), F.lit(fk.rule).alias("rule"), "_k0", second.alias("_k1"))

    missing = _union([unanswered(fk) for fk in edges]).transform(materialize)
    return _union([
        t.raw(fk.child)
        .select(key_text(*RULES[fk.child].key).alias("row_key"), *references(fk))
        .join(missing.where((F.col("child") == fk.child) & (F.col("rule") == fk.rule)), [f"_k{i}" for i in range(len(fk.child_cols))], "left_semi")
        .select(F.lit(fk.child).alias("table_name"), F.lit(fk.rule).alias("rule"), "row_key")
        for fk in edges
    ])


def check_faculty_catalog(t: Tables) -> DataFrame:
    """Faculties, their assigned buildings and enrollments that break the
    catalog's rules: widths, building numbers and references."""
    tables = ("faculties", "dorm_faculties")
    parts = [row_violations(t.raw(table), table, ("width", "range")) for table in tables]
    return _union([*parts, foreign_key_violations(t, (*tables, "enrollments"), CATALOG_KEYS)]).distinct()


def _union(parts: list[DataFrame]) -> DataFrame | None:
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violations(t: Tables, kinds: Iterable[str] = ALL_KINDS, tables: Iterable[str] = HOUSING_TABLES) -> DataFrame:
    """Distinct ``table_name, rule, row_key`` violations of the given rule kinds."""
    kinds = set(kinds)
    tables = list(tables)
    parts = []
    for table in tables:
        rv = row_violations(t.raw(table), table, kinds & set(ROW_KINDS))
        if rv is not None:
            parts.append(rv)
    if "unique" in kinds:
        u = unique_violations(t, tables)
        if u is not None:
            parts.append(u.select(*VIOLATION_COLUMNS))
    if "fk" in kinds:
        f = foreign_key_violations(t, tables)
        if f is not None:
            parts.append(f)
    out = _union(parts)
    if out is None:
        return t.spark.createDataFrame([], "table_name string, rule string, row_key string")
    return out.distinct()


def _keys(table: str, columns: Iterable[str], rows: DataFrame, used: Iterable[str], own: bool) -> DataFrame:
    """The values of ``table``'s key ``columns`` that stand in the columns ``used`` of ``rows``."""
    return rows.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(columns)).alias("key_name"),
        F.array(*[F.col(c).cast("string") for c in used]).alias("key"),
        F.lit(own).alias("own"),
    )


def all_violations(t: Tables, tables: Iterable[str] = HOUSING_TABLES) -> DataFrame:
    """Distinct violations of every rule.

    One aggregation over keys and references finds both the keys held twice and
    the references that no row answers. Only these are written down, so what is
    joined afterwards follows the violations, not the rows.
    """
    tables = list(tables)
    edges = [fk for fk in FOREIGN_KEYS if fk.child in tables]
    unique = [(table, key) for table in tables for key in RULES[table].unique]
    held = dict.fromkeys([*unique, *[(fk.parent, fk.parent_cols) for fk in edges]])
    keys = [_keys(table, key, t.raw(table), key, own=True) for table, key in held]
    keys += [_keys(fk.parent, fk.parent_cols, t.raw(fk.child).dropna(subset=list(fk.child_cols)), fk.child_cols, own=False) for fk in edges]
    wrong = (
        _union(keys)
        .groupBy("table_name", "key_name", "key")
        .agg(F.count_if("own").alias("rows"))
        .where(F.col("rows") != 1)
        .transform(materialize)
    )

    def of(table: str, columns: Iterable[str]) -> Column:
        return (F.col("table_name") == table) & (F.col("key_name") == ",".join(columns))

    declared = F.lit(False)
    for table, key in unique:
        declared = declared | of(table, key)
    twice = wrong.where((F.col("rows") > 1) & declared).select(
        "table_name", F.concat(F.lit("unique:"), "key_name").alias("rule"), F.array_join("key", "|", "").alias("row_key")
    )
    orphans = [
        t.raw(fk.child)
        .select(key_text(*RULES[fk.child].key).alias("row_key"), F.array(*[F.col(c).cast("string") for c in fk.child_cols]).alias("key"))
        .join(wrong.where((F.col("rows") == 0) & of(fk.parent, fk.parent_cols)).select("key"), "key", "left_semi")
        .select(F.lit(fk.child).alias("table_name"), F.lit(fk.rule).alias("rule"), "row_key")
        for fk in edges
    ]
    broken = [found for table in tables if (found := row_violations(t.raw(table), table)) is not None]
    return _union([*broken, twice, *orphans]).distinct()


def check_not_null(t: Tables) -> DataFrame:
    return violations(t, ["not_null"])


def check_phone_format(t: Tables) -> DataFrame:
    return violations(t, ["phone"])


def check_name_initial(t: Tables) -> DataFrame:
    return violations(t, ["initial"], ["residents"])


def check_room_number(t: Tables) -> DataFrame:
    return violations(t, ["room_no"], ["rooms", "stays"])


def check_numeric_range(t: Tables) -> DataFrame:
    return violations(t, ["range"])


def check_year_range(t: Tables) -> DataFrame:
    return violations(t, ["year"], ["invoices", "stays", "enrollments"])


def check_allowed_values(t: Tables) -> DataFrame:
    return violations(t, ["allowed"], ["enrollments"])


def check_width(t: Tables) -> DataFrame:
    return violations(t, ["width"])


def check_unique_keys(t: Tables) -> DataFrame:
    return unique_violations(t)


def check_foreign_keys(t: Tables) -> DataFrame:
    return violations(t, ["fk"])


def check_alt_phone(t: Tables) -> DataFrame:
    return violations(t, ["alt_phone"], ["students"])


def data_quality_report(t: Tables) -> DataFrame:
    """Violations of every rule in every table, counted per ``table_name, rule``."""
    return (
        all_violations(t)
        .groupBy("table_name", "rule")
        .agg(F.count(F.lit(1)).alias("violations"))
        .orderBy("table_name", "rule")
    )


# ---------------------------------------------------------------- DuckDB SQL for the tests
# DuckDB SQL for each check, written out from the rule specs above. Regular
# expressions use full-match semantics there, so they carry no anchors.


def key_sql(cols: Iterable[str]) -> str:
    return " || '|' || ".join(f"COALESCE(CAST({c} AS VARCHAR), '')" for c in cols)


def row_rules_sql(table: str, kind: str) -> list[str]:
    r = RULES[table]
    key = key_sql(r.key)
    sel = []

    def add(rule: str, cond: str) -> None:
        sel.append(f"SELECT '{table}' AS table_name, '{rule}' AS rule, {key} AS row_key FROM {table} WHERE {cond}")

    if kind == "not_null":
        for n in r.not_null:
            add(f"not_null:{n}", f"{n} IS NULL")
    if kind == "phone":
        for n in r.phones:
            add(f"phone:{n}", f"NOT regexp_full_match({n}, '[0-9]{{9}}')")
    if kind == "initial":
        for n in r.initials:
            add(f"initial:{n}", f"NOT regexp_matches({n}, '^[A-ZĄĆĘŁŃÓŚŹŻ]')")
    if kind == "room_no":
        for n in r.room_numbers:
            add(f"room_no:{n}", f"NOT regexp_full_match({n}, '[1-9][0-9]{{2}}([A-C][1-4]?)?')")
    if kind == "range":
        for n in r.positive:
            add(f"range:{n}", f"{n} <= 0")
        for n, (lo, hi) in r.ranges.items():
            add(f"range:{n}", f"{n} NOT BETWEEN {lo} AND {hi}")
    if kind == "year":
        for n, (lo, hi) in r.years.items():
            add(f"year:{n}", f"year({n}) NOT BETWEEN {lo} AND {hi}")
    if kind == "allowed":
        for n, vals in r.allowed.items():
            add(f"allowed:{n}", f"{n} NOT IN ({', '.join(repr(v) for v in vals)})")
    if kind == "width":
        for n, w in r.widths.items():
            add(f"width:{n}", f"length({n}) > {w}")
    if kind == "alt_phone" and r.alt_phone:
        add("alt_phone", "alt_phone IS NOT NULL AND (alt_phone = phone OR NOT regexp_full_match(alt_phone, '[0-9]{9}'))")
    return sel


def unique_sql() -> list[str]:
    out = []
    for table in HOUSING_TABLES:
        for key in RULES[table].unique:
            out.append(
                f"SELECT '{table}' AS table_name, 'unique:{','.join(key)}' AS rule, {key_sql(key)} AS row_key, "
                f"COUNT(*) AS occurrences FROM {table} GROUP BY {', '.join(key)} HAVING COUNT(*) > 1"
            )
    return out


def foreign_keys_sql() -> list[str]:
    out = []
    for fk in FOREIGN_KEYS:
        present = " AND ".join(f"c.{x} IS NOT NULL" for x in fk.child_cols)
        match = " AND ".join(f"p.{p} = c.{x}" for x, p in zip(fk.child_cols, fk.parent_cols, strict=True))
        key = " || '|' || ".join(f"COALESCE(CAST(c.{k} AS VARCHAR), '')" for k in RULES[fk.child].key)
        out.append(
            f"SELECT '{fk.child}' AS table_name, '{fk.rule}' AS rule, {key} AS row_key FROM {fk.child} c "
            f"WHERE {present} AND NOT EXISTS (SELECT 1 FROM {fk.parent} p WHERE {match})"
        )
    return out


def checks_sql(kinds: Iterable[str], tables: Iterable[str] = HOUSING_TABLES) -> str:
    parts: list[str] = []
    for kind in kinds:
        if kind == "unique":
            parts += [f"SELECT table_name, rule, row_key FROM ({q})" for q in unique_sql()]
        elif kind == "fk":
            parts += foreign_keys_sql()
        else:
            for table in tables:
                parts += row_rules_sql(table, kind)
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


CHECK_NOT_NULL_SQL = checks_sql(["not_null"])
CHECK_PHONE_FORMAT_SQL = checks_sql(["phone"])
CHECK_NAME_INITIAL_SQL = checks_sql(["initial"], ["residents"])
CHECK_ROOM_NUMBER_SQL = checks_sql(["room_no"], ["rooms", "stays"])
CHECK_NUMERIC_RANGE_SQL = checks_sql(["range"])
CHECK_YEAR_RANGE_SQL = checks_sql(["year"])
CHECK_ALLOWED_VALUES_SQL = checks_sql(["allowed"])
CHECK_WIDTH_SQL = checks_sql(["width"])
CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(unique_sql())
CHECK_FOREIGN_KEYS_SQL = checks_sql(["fk"])
CHECK_ALT_PHONE_SQL = checks_sql(["alt_phone"], ["students"])
DATA_QUALITY_REPORT_SQL = (
    "SELECT table_name, rule, COUNT(DISTINCT row_key) AS violations FROM (\n"
    + checks_sql(ALL_KINDS)
    + "\n) GROUP BY table_name, rule"
)

CHECK_FACULTY_CATALOG_SQL = """
SELECT 'faculties' AS table_name, 'width:faculty_code' AS rule, faculty_code AS row_key FROM faculties WHERE length(faculty_code) > 6
UNION SELECT 'faculties', 'width:name', faculty_code FROM faculties WHERE length(name) > 64
UNION SELECT 'faculties', 'range:building_no', faculty_code FROM faculties WHERE building_no <= 0
UNION SELECT 'dorm_faculties', 'width:faculty_code', concat(dorm_id, '|', faculty_code) FROM dorm_faculties WHERE length(faculty_code) > 6
UNION SELECT 'dorm_faculties', 'fk:dorm_id->dormitories', concat(dorm_id, '|', faculty_code) FROM dorm_faculties
      WHERE dorm_id NOT IN (SELECT dorm_id FROM dormitories)
UNION SELECT 'dorm_faculties', 'fk:faculty_code->faculties', concat(dorm_id, '|', faculty_code) FROM dorm_faculties
      WHERE faculty_code NOT IN (SELECT faculty_code FROM faculties)
UNION SELECT 'enrollments', 'fk:faculty_code->faculties', CAST(enrollment_id AS VARCHAR) FROM enrollments
      WHERE faculty_code NOT IN (SELECT faculty_code FROM faculties)
"""
