"""Conform columns to declared warehouse types and report values that do not fit.

Warehouse types are declared once, as data. A check never changes the row count; the
mode decides what happens to a value that fails: ``report`` keeps it (and the caller
writes the violations), ``null`` replaces it with NULL, ``fail`` stops the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.business import UUID_PATTERN
from starloom.functions.text import BLANK_PATTERN, MISSING_MARKERS_PATTERN

# column -> (warehouse type, maximum length in characters or None)
Spec = Mapping[str, tuple[str, int | None]]

WAREHOUSE_TYPES: dict[str, dict[str, tuple[str, int | None]]] = {
    "dim_orders": {
        "date_uuid": ("uuid", None),
        "user_uuid": ("uuid", None),
        "card_number": ("varchar", 40),
        "store_code": ("varchar", 40),
        "product_code": ("varchar", 40),
        "product_quantity": ("smallint", None),
    },
    "dim_users": {
        "first_name": ("varchar", 40),
        "last_name": ("varchar", 40),
        "date_of_birth": ("date", None),
        "country_code": ("varchar", 10),
        "join_date": ("date", None),
        "user_uuid": ("uuid", None),
    },
    "dim_store_details": {
        "longitude": ("double", None),
        "locality": ("varchar", 25),
        "store_code": ("varchar", 25),
        "address": ("varchar", 255),
        "staff_numbers": ("smallint", None),
        "opening_date": ("date", None),
        "latitude": ("double", None),
        "country_code": ("varchar", 255),
        "continent": ("varchar", 25),
        "store_type": ("varchar", 255),
    },
    "dim_products": {
        "product_price": ("decimal(12,2)", None),
        "uuid": ("uuid", None),
        "EAN": ("varchar", 50),
        "product_code": ("varchar", 50),
        "date_added": ("date", None),
        "weight_class": ("varchar", 50),
        "still_available": ("boolean", None),
    },
    "dim_date_times": {
        "date_uuid": ("uuid", None),
        "month": ("varchar", 15),
        "year": ("varchar", 15),
        "day": ("varchar", 15),
        "time_period": ("varchar", 15),
    },
    "dim_card_details": {
        "card_number": ("varchar", 30),
        "expiry_date": ("varchar", 15),
        "date_payment_confirmed": ("date", None),
    },
}


# Columns that the load jobs parse from text (or narrow from a wider number).
PARSED_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_orders": ("product_quantity",),
    "dim_users": ("date_of_birth", "join_date"),
    "dim_store_details": ("longitude", "latitude", "staff_numbers", "opening_date"),
    "dim_products": ("product_price", "date_added"),
    "dim_date_times": (),
    "dim_card_details": ("date_payment_confirmed",),
}

_TEXT = "_text_"


def keep_source_text(raw: DataFrame, table_name: str) -> DataFrame:
    """Add a copy of each parsed column's source text, which the load jobs pass through."""
    texts = {_TEXT + c: F.col(c).cast("string") for c in PARSED_COLUMNS[table_name]}
    return raw.withColumns(texts) if texts else raw


def source_texts(df: DataFrame) -> list[str]:
    """Names of the source-text columns of ``df``."""
    return [c for c in df.columns if c.startswith(_TEXT)]


def _unreadable(df: DataFrame, col: str) -> Column:
    """True where ``col`` is NULL although its source text holds a value."""
    if _TEXT + col not in df.columns:
        return F.lit(False)
    text = F.col(_TEXT + col)
    missing = text.isNull() | text.rlike(MISSING_MARKERS_PATTERN) | text.rlike(BLANK_PATTERN)
    return F.col(col).isNull() & ~missing


def _problem(c: Column, kind: str, max_len: int | None) -> Column:
    """Name of the failed check for a non-null value, else NULL."""
    if kind == "uuid":
        return F.when(~c.rlike(UUID_PATTERN), F.lit("not_uuid"))
    if kind == "varchar" and max_len is not None:
        return F.when(F.length(c) > max_len, F.lit(f"longer_than_{max_len}"))
    return F.lit(None).cast("string")


def type_violations(df: DataFrame, table_name: str, spec: Spec) -> DataFrame:
    """Distinct failing values per column: ``table_name, column_name, value, problem, rows``.

    A value fails if it breaks the type or length of its column, or if its source text
    could not be read as that type (see ``keep_source_text``). One scan of ``df``: each row
    yields an array of its failures, which is exploded and counted (a partial aggregation,
    so a repeated bad value costs one row per task).
    """

    def failure(col: str, value: Column, problem: Column) -> Column:
        return F.struct(F.lit(col).alias("column_name"), value.cast("string").alias("value"), problem.alias("problem"))

    present = {col: kind for col, kind in spec.items() if col in df.columns}
    items = [failure(col, F.col(col), _problem(F.col(col), kind, n)) for col, (kind, n) in present.items()]
    items += [
        failure(col, F.col(_TEXT + col), F.when(_unreadable(df, col), F.lit(f"not_{kind.split('(')[0]}")))
        for col, (kind, _) in present.items()
        if _TEXT + col in df.columns
    ]
    if not items:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, value string, problem string, rows bigint"
        )
    failures = F.filter(F.array(*items), lambda s: s["problem"].isNotNull())
    exploded = df.select(F.explode(failures).alias("v")).select("v.*")
    return (
        exploded.groupBy("column_name", "value", "problem")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "value", "problem", "rows")
    )


def conform(df: DataFrame, spec: Spec, mode: str = "report", keep_unreadable: bool = False) -> DataFrame:
    """Apply the checks of ``spec`` to ``df``; see the module docstring for ``mode``.

    Source-text columns are checked too and then dropped. An unreadable value is NULL in
    every mode but ``fail``, which stops the job. With ``keep_unreadable`` the source-text
    columns stay, holding only texts that could not be read: nearly all are NULL, so a
    written table can be checked later at no cost in size.
    """
    if mode not in ("report", "null", "fail"):
        raise ValueError(f"unknown mode {mode!r}")
    out = {}
    for col, (kind, n) in spec.items():
        if mode == "report" or col not in df.columns:
            continue
        c = F.col(col)
        bad = _problem(c, kind, n).isNotNull()
        if mode == "null":
            out[col] = F.when(~bad, c)
        else:
            value = F.coalesce(c.cast("string"), F.col(_TEXT + col)) if _TEXT + col in df.columns else c.cast("string")
            error = F.raise_error(F.concat(F.lit(f"{col} fails its warehouse type: "), value))
            out[col] = F.when(bad | _unreadable(df, col), error).otherwise(c)
    texts = source_texts(df)
    if keep_unreadable:
        out |= {text: F.when(_unreadable(df, text.removeprefix(_TEXT)), F.col(text)) for text in texts}
        texts = []
    return (df.withColumns(out) if out else df).drop(*texts)
