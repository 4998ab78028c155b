"""Declared schemas, keys and integrity rules of the housing tables.

The raw tables arrive with ids as ``bigint``, money as ``decimal`` and dates as
``date``; these specs are what every load, check and cascade job reads.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

HOUSING_TABLES = (
    "residents",
    "dormitories",
    "invoices",
    "students",
    "activities",
    "student_activities",
    "room_types",
    "prices",
    "rooms",
    "stays",
    "enrollments",
)

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
MONEY = T.DecimalType(10, 2)
PRICE = T.DecimalType(6, 2)
TOTAL = T.DecimalType(18, 2)


def _schema(*cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "residents": _schema(("phone", S), ("first_name", S), ("last_name", S)),
    "dormitories": _schema(("dorm_id", L), ("address", S), ("office_phone", S), ("description", S)),
    "invoices": _schema(("invoice_no", S), ("issue_date", D), ("is_paid", B), ("amount", MONEY), ("phone", S)),
    "students": _schema(
        ("student_id", L), ("phone", S), ("alt_phone", S), ("nationality", S), ("home_address", S)
    ),
    "activities": _schema(("activity_id", L), ("name", S), ("points", I)),
    "student_activities": _schema(("activity_id", L), ("student_id", L)),
    "room_types": _schema(("room_type_id", L), ("label", S)),
    "prices": _schema(("room_type_id", L), ("dorm_id", L), ("price", PRICE)),
    "rooms": _schema(("room_no", S), ("dorm_id", L), ("room_type_id", L)),
    "stays": _schema(
        ("stay_id", L), ("date_from", D), ("date_to", D), ("phone", S), ("room_no", S), ("dorm_id", L)
    ),
    "enrollments": _schema(
        ("enrollment_id", L),
        ("student_id", L),
        ("faculty_code", S),
        ("date_from", D),
        ("date_to", D),
        ("semester", I),
        ("degree", I),
        ("study_mode", S),
    ),
    "faculties": _schema(("faculty_code", S), ("name", S), ("building_no", L)),
    "dorm_faculties": _schema(("dorm_id", L), ("faculty_code", S)),
    "requests": _schema(
        ("request_id", L),
        ("kind", S),
        ("received_at", T.TimestampType()),
        ("phone", S),
        ("student_id", L),
        ("dorm_id", L),
        ("room_no", S),
        ("claimed_score", L),
        ("stay_id", L),
        ("other_stay_id", L),
        ("invoice_no", S),
        ("amount", MONEY),
        ("event_date", D),
        ("planned_end", D),
    ),
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    child_cols: tuple[str, ...]
    parent: str
    parent_cols: tuple[str, ...]
    on_delete: str = "cascade"  # or "no_action"

    @property
    def rule(self) -> str:
        return f"fk:{','.join(self.child_cols)}->{self.parent}"


@dataclass(frozen=True)
class TableRules:
    """Row-level and key rules of one table."""

    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    phones: tuple[str, ...] = ()
    initials: tuple[str, ...] = ()
    room_numbers: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    ranges: dict[str, tuple[int, int]] = field(default_factory=dict)
    years: dict[str, tuple[int, int]] = field(default_factory=dict)
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)
    widths: dict[str, int] = field(default_factory=dict)
    unique: tuple[tuple[str, ...], ...] = ()
    alt_phone: bool = False


# Study modes the enrollments table accepts: full-time, part-time, evening, external.
STUDY_MODES = ("Stacjonarny", "Niestacjonarny", "Wieczorowy", "Eksternistyczny")

RULES: dict[str, TableRules] = {
    "residents": TableRules(
        key=("phone",),
        not_null=("phone", "first_name", "last_name"),
        phones=("phone",),
        initials=("first_name", "last_name"),
        widths={"phone": 9, "first_name": 32, "last_name": 32},
        unique=(("phone",),),
    ),
    "dormitories": TableRules(
        key=("dorm_id",),
        not_null=("dorm_id", "address", "office_phone"),
        phones=("office_phone",),
        positive=("dorm_id",),
        widths={"office_phone": 9, "address": 128, "description": 400},
        unique=(("dorm_id",),),
    ),
    "invoices": TableRules(
        key=("invoice_no",),
        not_null=("invoice_no", "issue_date", "amount", "phone"),
        phones=("phone",),
        positive=("amount",),
        years={"issue_date": (2000, 2100)},
        widths={"phone": 9, "invoice_no": 24},
        unique=(("invoice_no",),),
    ),
    "students": TableRules(
        key=("student_id",),
        not_null=("student_id", "phone", "nationality", "home_address"),
        phones=("phone",),
        positive=("student_id",),
        widths={"phone": 9, "alt_phone": 9, "nationality": 32, "home_address": 128},
        unique=(("student_id",),),
        alt_phone=True,
    ),
    "activities": TableRules(
        key=("activity_id",),
        not_null=("activity_id", "name", "points"),
        positive=("points",),
        widths={"name": 128},
        unique=(("activity_id",), ("name",)),
    ),
    "student_activities": TableRules(
        key=("activity_id", "student_id"),
        not_null=("activity_id", "student_id"),
        positive=("student_id",),
    ),
    "room_types": TableRules(
        key=("room_type_id",),
        not_null=("room_type_id", "label"),
        widths={"label": 64},
        unique=(("room_type_id",), ("label",)),
    ),
    "prices": TableRules(
        key=("dorm_id", "room_type_id"),
        not_null=("room_type_id", "dorm_id", "price"),
        positive=("price",),
        unique=(("dorm_id", "room_type_id"),),
    ),
    "rooms": TableRules(
        key=("room_no", "dorm_id"),
        not_null=("room_no", "dorm_id", "room_type_id"),
        room_numbers=("room_no",),
        widths={"room_no": 5},
        unique=(("room_no", "dorm_id"),),
    ),
    "stays": TableRules(
        key=("stay_id",),
        not_null=("stay_id", "date_from", "phone", "room_no", "dorm_id"),
        phones=("phone",),
        room_numbers=("room_no",),
        years={"date_from": (2000, 2100), "date_to": (2000, 2100)},
        widths={"phone": 9, "room_no": 5},
        unique=(("stay_id",),),
    ),
    "enrollments": TableRules(
        key=("enrollment_id",),
        not_null=(
            "enrollment_id",
            "student_id",
            "faculty_code",
            "date_from",
            "semester",
            "degree",
            "study_mode",
        ),
        positive=("student_id",),
        ranges={"semester": (1, 10), "degree": (0, 3)},
        years={"date_from": (1904, 2100), "date_to": (1904, 2100)},
        allowed={"study_mode": STUDY_MODES},
        widths={"faculty_code": 6, "study_mode": 20},
        unique=(("enrollment_id",),),
    ),
    # The faculty catalog is kept beside the housing tables.
    "faculties": TableRules(
        key=("faculty_code",),
        positive=("building_no",),
        widths={"faculty_code": 6, "name": 64},
        unique=(("faculty_code",),),
    ),
    "dorm_faculties": TableRules(key=("dorm_id", "faculty_code"), widths={"faculty_code": 6}),
}

# Foreign-key graph. Every edge cascades except rooms -> dormitories.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("invoices", ("phone",), "residents", ("phone",)),
    ForeignKey("students", ("phone",), "residents", ("phone",)),
    ForeignKey("stays", ("phone",), "residents", ("phone",)),
    ForeignKey("student_activities", ("activity_id",), "activities", ("activity_id",)),
    ForeignKey("student_activities", ("student_id",), "students", ("student_id",)),
    ForeignKey("enrollments", ("student_id",), "students", ("student_id",)),
    ForeignKey("prices", ("room_type_id",), "room_types", ("room_type_id",)),
    ForeignKey("prices", ("dorm_id",), "dormitories", ("dorm_id",)),
    ForeignKey("rooms", ("dorm_id",), "dormitories", ("dorm_id",), on_delete="no_action"),
    ForeignKey("rooms", ("dorm_id", "room_type_id"), "prices", ("dorm_id", "room_type_id")),
    ForeignKey("stays", ("room_no", "dorm_id"), "rooms", ("room_no", "dorm_id")),
)

CATALOG_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("dorm_faculties", ("dorm_id",), "dormitories", ("dorm_id",)),
    ForeignKey("dorm_faculties", ("faculty_code",), "faculties", ("faculty_code",)),
    ForeignKey("enrollments", ("faculty_code",), "faculties", ("faculty_code",)),
)

# Parents before children: the order loads must follow and deletes must reverse.
LOAD_ORDER = (
    "residents",
    "dormitories",
    "room_types",
    "activities",
    "invoices",
    "students",
    "prices",
    "student_activities",
    "enrollments",
    "rooms",
    "stays",
)

# The same with the faculty catalog, for a store that holds every table.
FULL_LOAD_ORDER = ("faculties", *LOAD_ORDER, "dorm_faculties")
