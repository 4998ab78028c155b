"""Reading the housing tables.

Raw tables are read with their declared schema, never inferred. Exact repeated
rows are copies of one fact, so :class:`Tables` hands out each table with
copies removed, except the ``student_activities`` bag, where every row counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dormetric.sources.schemas import SCHEMAS

# Tables whose repeated rows are separate facts.
BAGS = frozenset({"student_activities", "dorm_faculties"})
# Tables whose first column never repeats, so they hold no copies.
UNIQUE_ROWS = frozenset({"activities", "enrollments", "dormitories", "room_types"})
# Tables whose rows agreeing on these columns are copies of one row. Removing
# copies by key lets Spark read only the columns a query uses.
COPY_KEYS = {
    "students": ("student_id",),
    "stays": ("stay_id",),
    "requests": ("request_id",),
    "rooms": ("dorm_id", "room_no"),
    "prices": ("dorm_id", "room_type_id"),
}


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table of the folder ``root``, with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """The housing tables of one folder (or of given DataFrames).

    ``t["invoices"]`` is the table with exact copies removed; ``t.raw("invoices")``
    is the table as stored. Copies are removed by the columns that identify a
    row where the data promises such columns, and by the whole row otherwise. Frames are cached per instance so that one query
    reuses a single plan node per table.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames = dict(frames or {})
        self._clean: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
        return cls(spark, None, frames)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str, names=None) -> Tables:
        """The tables registered in a catalog ``database`` (for example the
        stored tables of a validated load)."""
        present = {t.name for t in spark.catalog.listTables(database)}
        wanted = present if names is None else set(names) & present
        return cls(spark, None, {n: spark.table(f"{database}.{n}") for n in wanted})

    def raw(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not given")
            self._frames[name] = read_raw(self.spark, self.root, name)
        return self._frames[name]

    def as_stored(self, name: str) -> DataFrame:
        """The table with the columns and types its files have, whatever is declared."""
        if name in self._frames or self.root is None:
            return self.raw(name)
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._clean:
            df = self.raw(name)
            if name in BAGS or name in UNIQUE_ROWS:
                self._clean[name] = df
            else:
                self._clean[name] = df.distinct()
        return self._clean[name]

    def rows(self, name: str, *cols: str) -> DataFrame:
        """Columns ``cols`` of ``name``, one row per distinct row of the table.

        Where the data names the columns identifying a row, copies are removed
        over those columns plus ``cols`` only, so the scan reads no more.
        """
        if name in BAGS or name in UNIQUE_ROWS:
            return self.raw(name).select(*cols)
        if name in COPY_KEYS:
            keep = list(dict.fromkeys([*COPY_KEYS[name], *cols]))
            return self.raw(name).select(*keep).distinct().select(*cols)
        return self[name].select(*cols)

    def with_frame(self, name: str, df: DataFrame) -> Tables:
        """A copy of these tables with ``name`` replaced."""
        frames = {k: v for k, v in self._frames.items()}
        frames[name] = df
        out = Tables(self.spark, self.root, frames)
        return out
