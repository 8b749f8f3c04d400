"""Data-quality reports: key violations, duplicate audits, reject counts and type checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.conform import WAREHOUSE_TYPES, type_violations
from starloom.operators.frames import flag_duplicates, rejected
from starloom.operators.integrity import check_foreign_key, check_primary_key, count_nulls
from starloom.plans import loads
from starloom.plans.star import DIMENSION_KEYS, FOREIGN_KEYS, Star


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_key_report(star: Star) -> DataFrame:
    """One row per dimension: NULL primary-key values of its load job's output."""
    loaded = {
        "dim_users": star.users,
        "dim_card_details": star.cards,
        "dim_store_details": star.stores,
        "dim_products": star.products,
        "dim_date_times": star.dates,
    }
    return _union(
        [
            loaded[t].agg(count_nulls(loaded[t], key).alias("null_rows")).select(
                F.lit(t).alias("table_name"), F.lit(key).alias("key_column"), "null_rows"
            )
            for t, key in DIMENSION_KEYS.items()
        ]
    )


def duplicate_key_report(star: Star) -> DataFrame:
    """Key values held by two or more rows of each dimension, plus a NULL-key count row."""
    return _union(
        [
            check_primary_key(star.dimension(t), key, "rows").select(
                F.lit(t).alias("table_name"), F.col(key).alias("key_value"), F.col("rows")
            )
            for t, key in DIMENSION_KEYS.items()
        ]
    )


def foreign_key_report(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """Distinct non-null fact key values missing from their dimension, with severity."""
    fact = star.orders if fact is None else fact
    parts = []
    for col, (dim_name, severity) in FOREIGN_KEYS.items():
        parts.append(
            check_foreign_key(fact.select(col), star.dimension(dim_name), col, "fact_rows").select(
                F.lit(col).alias("fact_column"),
                F.col(col).alias("key_value"),
                "fact_rows",
                F.lit(severity).alias("severity"),
            )
        )
    return _union(parts)


def key_violations(star: Star) -> DataFrame:
    """All key checks of the star in one table: ``check, table_name, column_name,
    key_value, rows, severity``."""
    nulls = null_key_report(star).select(
        F.lit("null_key").alias("check"), "table_name", F.col("key_column").alias("column_name"),
        F.lit(None).cast("string").alias("key_value"), F.col("null_rows").alias("rows"),
        F.lit("error").alias("severity"),
    ).where(F.col("rows") > 0)
    cols = {t: k for t, k in DIMENSION_KEYS.items()}
    dups = duplicate_key_report(star)
    dups = dups.select(
        F.lit("duplicate_key").alias("check"), "table_name",
        F.coalesce(*[F.when(F.col("table_name") == t, F.lit(k)) for t, k in cols.items()]).alias("column_name"),
        "key_value", "rows", F.lit("error").alias("severity"),
    )
    fks = foreign_key_report(star, star.dim_orders).select(
        F.lit("foreign_key").alias("check"), F.lit("dim_orders").alias("table_name"),
        F.col("fact_column").alias("column_name"), "key_value", F.col("fact_rows").alias("rows"),
        "severity",
    )
    return _union([nulls, dups, fks])


# -- duplicate audits --------------------------------------------------------------------------


def duplicate_orders_audit(orders: DataFrame) -> DataFrame:
    cols = ["date_uuid", "user_uuid", "card_number", "product_code"]
    return flag_duplicates(orders.select(*cols), cols)


def duplicate_stores_audit(stores: DataFrame) -> DataFrame:
    out = stores.select("store_code", "address", "opening_date", "locality")
    return flag_duplicates(out, ["address", "opening_date", "locality"])


def duplicate_products_audit(products: DataFrame) -> DataFrame:
    out = products.select("row_index", "product_name", "weight", "category", "product_code")
    return flag_duplicates(out, ["product_name", "weight", "category", "product_code"])


def duplicate_cards_audit(cards: DataFrame) -> DataFrame:
    out = cards.select("card_number", "expiry_date", "card_provider", "source_doc", "page_no")
    return flag_duplicates(out, ["card_number", "expiry_date", "card_provider"])


# -- rejects and types -------------------------------------------------------------------------


def cleaning_rejects(star: Star) -> DataFrame:
    """Rows each load job removes, by table and first applicable reason."""
    src = star.sources
    marked = {
        "dim_users": loads.marked_users(src.user_records),
        "dim_card_details": loads.marked_cards(src.card_rows),
        "dim_store_details": loads.marked_stores(star.store_records),
        "dim_products": loads.marked_products(src.product_rows),
        "dim_date_times": loads.marked_date_times(src.sale_time_rows),
    }
    return _union(
        [
            rejected(df)
            .groupBy(F.col("_reject").alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(t).alias("table_name"), "reason", "rows")
            for t, df in marked.items()
        ]
    )


def conform_type_violations(star: Star) -> DataFrame:
    """Values of the loaded tables that fail their warehouse type or length, unreadable
    source texts (impossible dates, quantities outside smallint) included."""
    return _union([type_violations(star.with_source_text(t), t, spec) for t, spec in WAREHOUSE_TYPES.items()])


def written_type_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """The same for written tables that hold their unreadable source texts."""
    return _union([type_violations(tables[t], t, spec) for t, spec in WAREHOUSE_TYPES.items()])
