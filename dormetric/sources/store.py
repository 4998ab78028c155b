"""A versioned table store: Parquet tables under one folder, registered in a
catalog database.

Every write of a table goes to a new version folder (``<root>/<name>/v00001``)
and re-points the catalog table at it, so a job never overwrites its input and
a reader of the previous version is unaffected. Appends add files to the
current version.

A named store (:meth:`TableStore.named`) is a catalog database that outlives
the session: opened again, also by a session whose catalog keeps nothing, it
holds the tables and views that earlier jobs left there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dormetric.sources.schemas import LOAD_ORDER, SCHEMAS
from dormetric.sources.tables import Tables

VERSION_PROPERTY = "dormetric.version"
VIEWS = "published_views"
DROPPED = ".dropped"  # ends the name of the folder that marks a table as dropped


class TableStore:
    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "dormetric_" + uuid.uuid4().hex[:10]
        location = f"{self.root}/_catalog".replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{location}'")

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> TableStore:
        """The lasting store ``name``, made in the session's warehouse if it is new."""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
        store = cls(spark, spark.catalog.getDatabase(name).locationUri, name)
        store._restore()
        return store

    def _restore(self) -> None:
        """Register the newest complete version of every table the catalog does
        not know, then the views published over them."""
        for name in self._folders(self.root):
            if self.exists(name):
                continue
            for folder in sorted(self._folders(f"{self.root}/{name}"), reverse=True):
                path = f"{self.root}/{name}/{folder}"
                if folder.endswith(DROPPED):
                    break
                if folder.startswith("v") and self._exists(f"{path}/_SUCCESS"):
                    self._register(name, int(folder[1:].split("-")[0]), path)
                    break
        if self.exists(VIEWS):
            for view in self.read(VIEWS).collect():
                if not self.exists(view["name"]):
                    self.spark.sql(f"CREATE VIEW {self.qualified(view['name'])} AS {view['query']}")

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def names(self) -> list[str]:
        """Names of the store's tables and views."""
        return [t.name for t in self.spark.catalog.listTables(self.database)]

    def version(self, name: str) -> int:
        """Current version of ``name``; 0 when it was never written."""
        if not self.exists(name):
            return 0
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        props = {r["key"]: r["value"] for r in rows}
        return int(props.get(VERSION_PROPERTY, "0"))

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:05d}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def over(self, t: Tables) -> Tables:
        """``t`` with the tables stored here in place of the raw ones, so a job
        builds on what earlier jobs wrote."""
        for name in SCHEMAS:
            if self.exists(name):
                t = t.with_frame(name, self.read(name))
        return t

    def write(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the next version of ``name`` and return that version."""
        version = self.version(name) + 1
        while True:
            try:
                df.write.mode("errorifexists").parquet(self.path(name, version))
                break
            except AnalysisException as err:
                # A folder left by an interrupted earlier attempt: take the next version.
                if "already exists" not in str(err).lower() and "PATH_ALREADY_EXISTS" not in str(err):
                    raise
                version += 1
        self._register(name, version)
        return version

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the current version of ``name`` (creating it if needed)."""
        if not self.exists(name):
            self.write(name, df)
            return
        version = self.version(name)
        df.write.mode("append").parquet(self.path(name, version))
        self.spark.catalog.refreshTable(self.qualified(name))

    def _on_disk(self, path: str):
        """``path`` as the shared file system sees it, with that file system."""
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, files = self._on_disk(path)
        return bool(files.exists(p))

    def _folders(self, path: str) -> list[str]:
        p, files = self._on_disk(path)
        return [f.getPath().getName() for f in files.listStatus(p) if f.isDirectory()] if files.exists(p) else []

    def _attempts(self, name: str, version: int):
        """Folders one version may live in: the plain one, then retry folders."""
        base = self.path(name, version)
        yield base
        n = 1
        while True:
            yield f"{base}-retry{n}"
            n += 1

    def committed_path(self, name: str, version: int) -> str | None:
        """The completely written folder of ``version`` (with its success marker), if any."""
        for path in self._attempts(name, version):
            if not self._exists(path):
                return None
            if self._exists(path + "/_SUCCESS"):
                return path

    def write_version(self, name: str, df: DataFrame, version: int) -> None:
        """Write ``df`` as exactly ``version`` of ``name``.

        A committed version is left as it is, so replaying the same write is
        harmless; a folder left incomplete by an interrupted attempt is kept
        and the write goes to the next retry folder.
        """
        path = self.committed_path(name, version)
        if path is None:
            path = next(p for p in self._attempts(name, version) if not self._exists(p))
            df.write.mode("errorifexists").parquet(path)
        self._register(name, version, path)

    def read_version(self, name: str, version: int) -> DataFrame:
        path = self.committed_path(name, version)
        if path is None:
            raise FileNotFoundError(f"version {version} of {name} was never completed")
        return self.spark.read.parquet(path)

    def _register(self, name: str, version: int, path: str | None = None) -> None:
        table = self.qualified(name)
        location = (path or self.path(name, version)).replace("'", "\\'")
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} USING parquet LOCATION '{location}' "
            f"TBLPROPERTIES ('{VERSION_PROPERTY}' = '{version}')"
        )

    def publish_view(self, name: str, select_sql: str) -> DataFrame:
        """Drop the view ``name`` if present, create it from ``select_sql`` and read it."""
        view = self.qualified(name)
        self.spark.sql(f"DROP VIEW IF EXISTS {view}")
        self.spark.sql(f"CREATE VIEW {view} AS {select_sql}")
        published = self.spark.createDataFrame([(name, select_sql)], "name string, query string")
        if self.exists(VIEWS):
            published = published.unionByName(self.read(VIEWS).where(F.col("name") != name))
        self.write(VIEWS, published)
        return self.spark.table(view)

    def drop(self, name: str) -> None:
        """Drop a table from the store. Its version folders stay where they are,
        behind a marker that keeps them from being registered again."""
        _, files = self._on_disk(self.root)
        marker, _ = self._on_disk(self.path(name, self.version(name)) + DROPPED)
        files.mkdirs(marker)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")


def create_tables(store: TableStore, tables=None) -> list[str]:
    """Create the housing tables, typed and empty, parents first."""
    created = []
    for name in tables or LOAD_ORDER:
        if not store.exists(name):
            store.write(name, store.spark.createDataFrame([], SCHEMAS[name]))
            created.append(name)
    return created


def drop_tables(store: TableStore, tables=None) -> list[str]:
    """Drop the housing tables, children first; repeatable."""
    dropped = []
    for name in reversed(tables or LOAD_ORDER):
        if store.exists(name):
            store.drop(name)
            dropped.append(name)
    return dropped
