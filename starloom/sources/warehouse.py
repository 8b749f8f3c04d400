"""Warehouse tables on shared storage with an append-only commit log.

Each write goes to a fresh version folder; the table only becomes visible when a commit
record naming that folder is appended to the log. A reader always resolves the latest
committed version, so a stopped job never leaves a partial table visible, a re-run
never writes a row twice, and a resumed build can skip the tables it already committed.
Old version folders are left in place for the operator to expire.

Columns whose name begins with an underscore are notes of the job that wrote a table;
readers don't see them unless they ask for ``notes``.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

COMMIT_SCHEMA = StructType(
    [
        StructField("build_id", StringType()),
        StructField("table_name", StringType()),
        StructField("version", StringType()),
        StructField("path", StringType()),
        StructField("row_count", LongType()),
        StructField("committed_at_ms", LongType()),
    ]
)

# Bump when the content a job writes changes, so state written by an older version of
# the library is never resumed.
LAYOUT_VERSION = "3"


# Commit that ends a star build; readers use builds that have it.
BUILD_DONE = "_build_done"


def state_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return root.rstrip("/")


def state_dir(spark: SparkSession, kind: str, source_dir: str) -> str:
    """A folder under the shared state root, private to one kind of job and one input."""
    key = hashlib.sha1(f"{LAYOUT_VERSION}:{source_dir.rstrip('/')}".encode()).hexdigest()[:16]
    return f"{state_root(spark)}/starloom/{kind}/{key}"


class Warehouse:
    """Tables under ``root``, each ``<root>/<table>/v=<version>``, plus ``<root>/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"

    # -- commit log ------------------------------------------------------------------------

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self.log_path)
        except Exception as exc:  # the log does not exist before the first commit
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def _append_commit(self, *records: dict) -> None:
        """Append commit records in one file: they become visible together."""
        rows = [
            self.spark.range(1).select(
                *[F.lit(r[f.name]).cast(f.dataType).alias(f.name) for f in COMMIT_SCHEMA.fields]
            )
            for r in records
        ]
        reduce(DataFrame.unionByName, rows).coalesce(1).write.mode("append").json(self.log_path)

    def committed(self, build_id: str | None = None) -> dict[str, dict]:
        """Latest commit per table (optionally of one build), as plain dicts."""
        log = self.commits()
        if build_id is not None:
            log = log.where(F.col("build_id") == build_id)
        latest = log.groupBy("table_name").agg(
            F.max(F.struct("committed_at_ms", "version", "path", "row_count", "build_id")).alias("c")
        )
        return {r["table_name"]: r["c"].asDict() for r in latest.collect()}

    def latest_build(self) -> str | None:
        rows = (
            self.commits()
            .groupBy("build_id")
            .agg(F.min("committed_at_ms").alias("started"))
            .orderBy(F.col("started").desc())
            .limit(1)
            .collect()
        )
        return rows[0]["build_id"] if rows else None

    # -- tables ----------------------------------------------------------------------------

    def write(self, table_name: str, df: DataFrame, build_id: str, count_rows: bool = True) -> dict:
        """Write ``df`` as a new version of ``table_name`` and commit it.

        Returns the commit record (``path``, ``row_count``, ...). The row count is read back
        from the written files (Parquet footers) unless ``count_rows`` is false.
        """
        return self.write_together({table_name: df}, build_id, count_rows)[table_name]

    def write_together(self, tables: dict, build_id: str, count_rows: bool = True) -> dict[str, dict]:
        """Write several tables as new versions and commit them with one record file, so
        they become visible together (or, if the job stops first, not at all)."""
        records = {name: self.stage(name, df, build_id, count_rows) for name, df in tables.items()}
        self._append_commit(*records.values())
        return records

    def stage(
        self, table_name: str, df: DataFrame, build_id: str, count_rows: bool = True, partition_by: tuple = ()
    ) -> dict:
        """Write ``df`` as a version that stays invisible until its record is committed."""
        version = uuid.uuid4().hex
        path = f"{self.root}/{table_name}/v={version}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return {
            "build_id": build_id,
            "table_name": table_name,
            "version": version,
            "path": path,
            "row_count": self.spark.read.parquet(path).count() if count_rows else None,
            "committed_at_ms": int(time.time() * 1000),
        }

    def commit(self, *records: dict) -> None:
        """Make staged versions visible together."""
        self._append_commit(*records)

    def mark(self, marker: str, build_id: str) -> None:
        """Commit a row-less marker (for example the end of a build)."""
        self._append_commit(
            {
                "build_id": build_id,
                "table_name": marker,
                "version": None,
                "path": None,
                "row_count": 0,
                "committed_at_ms": int(time.time() * 1000),
            }
        )

    def read(self, table_name: str, build_id: str | None = None) -> DataFrame:
        """The latest committed version of ``table_name``."""
        return self.read_many([table_name], build_id)[table_name]

    def read_parts(self, table_name: str) -> DataFrame | None:
        """All committed versions of a table that grows by parts, with the part in ``v``."""
        parts = self.commits().where(F.col("table_name") == table_name).select("path").collect()
        if not parts:
            return None
        folder = f"{self.root}/{table_name}"
        return self.spark.read.option("basePath", folder).parquet(*[p["path"] for p in parts])

    def read_version(self, path: str, notes: bool = False) -> DataFrame:
        """One written version, committed or not."""
        table = self.spark.read.parquet(path)
        return table if notes else table.drop(*[c for c in table.columns if c.startswith("_")])

    def read_many(self, table_names, build_id: str | None = None, notes: bool = False) -> dict[str, DataFrame]:
        """The latest committed versions of several tables, resolved with one log read."""
        commits = self.committed(build_id)
        out = {}
        for name in table_names:
            info = commits.get(name)
            if info is None or info["path"] is None:
                raise KeyError(f"no committed version of {name} under {self.root}")
            out[name] = self.read_version(info["path"], notes)
        return out
