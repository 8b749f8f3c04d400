"""The star build: six load jobs, type conformance, key repair and a violations report.

Order: the five dimensions are cleaned and written first, side by side; the fact's orphan
sale and customer ids are then repaired against the *written* dimensions (reading them
back also cuts the lineage), and finally the key and type checks run over the written
tables. Each source is cleaned once: texts that could not be read as their column's type
are written next to it, for the type check. Each table is committed atomically
(``sources.warehouse``); a resumed build skips committed tables and finishes with exactly
the tables of an uninterrupted run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.conform import WAREHOUSE_TYPES, conform, type_violations
from starloom.plans.audits import key_violations, written_type_violations
from starloom.plans.star import TABLE_ORDER, Star
from starloom.sources.warehouse import BUILD_DONE, Warehouse

# Spark types of the warehouse columns (uuid and varchar columns are strings).
SPARK_TYPES = {
    "uuid": "string",
    "varchar": "string",
    "smallint": "smallint",
    "date": "date",
    "double": "double",
    "decimal(12,2)": "decimal(12,2)",
    "boolean": "boolean",
}

VIOLATION_TABLES = ("key_violations", "type_violations")


def conform_table(
    df: DataFrame, table_name: str, mode: str = "report", keep_unreadable: bool = False
) -> DataFrame:
    """Cast every declared column to its warehouse type and apply the value checks."""
    spec = WAREHOUSE_TYPES[table_name]
    casts = {
        c: F.col(c).cast(SPARK_TYPES[kind])
        for c, (kind, _) in spec.items()
        if c in df.columns
    }
    return conform(df.withColumns(casts), spec, mode, keep_unreadable)


# Load job -> (warehouse table it replaces, its declared types).
LOAD_TABLES = {
    "users": "dim_users",
    "card_details": "dim_card_details",
    "store_details": "dim_store_details",
    "products": "dim_products",
    "date_times": "dim_date_times",
    "orders": "dim_orders",
}


def load_table(
    spark: SparkSession, loaded: DataFrame, warehouse: Warehouse, load_name: str, mode: str = "report"
) -> DataFrame:
    """Run one load job to completion: conform ``loaded`` to its warehouse types, replace the
    table ``load_name`` (a new committed version), record its type violations next to it
    as ``<load_name>_type_violations``, and return the written table.

    In ``report`` mode a value that does not fit (for example a name longer than its
    column) is kept and listed; ``null`` and ``fail`` modes replace it or stop the job.
    """
    table, job_id = LOAD_TABLES[load_name], uuid.uuid4().hex
    loading = warehouse.stage(load_name, conform_table(loaded, table, mode, keep_unreadable=True), job_id, count_rows=False)
    # In null mode the written values no longer show what was wrong with them.
    checked = loaded if mode == "null" else warehouse.read_version(loading["path"], notes=True)
    violations = type_violations(checked, table, WAREHOUSE_TYPES[table])
    warehouse.commit(loading, warehouse.stage(f"{load_name}_type_violations", violations, job_id, count_rows=False))
    return warehouse.read_version(loading["path"])


class StopAfter(Exception):
    """Raised by ``build_star(stop_after=...)`` to simulate a job stopped mid-build."""


def build_star(
    spark: SparkSession,
    star: Star,
    warehouse: Warehouse,
    resume: bool = False,
    mode: str = "report",
    stop_after: int | None = None,
) -> DataFrame:
    """Write the star schema and its violations; return ``table_name, row_count``.

    With ``resume`` the latest build continues (a finished one is reused) if it read the
    same source files; otherwise a new build starts. ``stop_after`` raises ``StopAfter`` once that many
    tables are committed in this call, to exercise restarts.
    """
    inputs = star.sources.fingerprint() if star.sources else "given"
    build_id = warehouse.latest_build() if resume else None
    if not build_id or not build_id.endswith(f"-{inputs}"):
        build_id = f"{uuid.uuid4().hex}-{inputs}"
    done = warehouse.committed(build_id)
    written = 0

    def write(tables: dict[str, Callable[[], DataFrame]]) -> None:
        """Write the tables that aren't committed yet side by side; commit each in order."""
        nonlocal written
        left = [name for name in tables if name not in done]
        with ThreadPoolExecutor(max(1, len(left)) if stop_after is None else 1) as pool:
            staged = {name: pool.submit(lambda name=name: warehouse.stage(name, tables[name](), build_id)) for name in left}
            for name in left:
                warehouse.commit(staged[name].result())
                written += 1
                if stop_after is not None and written >= stop_after:
                    pool.shutdown(cancel_futures=True)
                    raise StopAfter(name)

    def conformed(source: Star, name: str) -> DataFrame:
        return conform_table(source.table_with_source_text(name), name, mode, keep_unreadable=True)

    def with_written(tables: tuple[str, ...]) -> Star:
        return Star(spark, star.sources, orders=star.orders, **warehouse.read_many(tables, build_id))

    write({name: lambda name=name: conformed(star, name) for name in TABLE_ORDER[:-1]})

    def fact() -> DataFrame:
        written_star = Star(
            spark, orders=star.with_source_text("dim_orders"), **warehouse.read_many(TABLE_ORDER[:-1], build_id)
        )
        return conform_table(written_star.dim_orders, "dim_orders", mode, keep_unreadable=True)

    write({"dim_orders": fact})
    write(
        {
            "key_violations": lambda: key_violations(with_written(TABLE_ORDER)),
            "type_violations": lambda: written_type_violations(warehouse.read_many(TABLE_ORDER, build_id, notes=True)),
        }
    )
    if BUILD_DONE not in done:
        warehouse.mark(BUILD_DONE, build_id)

    counts = warehouse.committed(build_id)
    rows = [(t, int(counts[t]["row_count"])) for t in TABLE_ORDER]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
