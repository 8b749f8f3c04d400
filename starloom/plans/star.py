"""The star schema: one fact of order lines and five dimensions.

``Star`` assembles the cleaned tables from the raw sources (or from an already written
warehouse) and offers the joins every report shares. Join strategy:

* The product and store catalogs keep their size as the fact grows. Joins to them carry
  no broadcast hint: Spark broadcasts a side only when its estimated size (from file
  statistics, and again from measured shuffle sizes under adaptive execution) is below
  ``spark.sql.autoBroadcastJoinThreshold``, and falls back to a shuffle join above it.
  A cleaned catalog is never larger than its source file, so the estimate is a bound.
* Sale times, customers and cards grow with the fact and are joined by shuffle. Sales
  reports (``sales_by_sale``) move the fact once, to join sale times, and then aggregate by
  their own keys; adaptive execution can split a hot sale id or store in those joins,
  because the aggregation shuffles its partial sums afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.business import line_sales
from starloom.operators.conform import keep_source_text
from starloom.operators.integrity import drop_orphans, null_orphan_keys
from starloom.plans import loads, stores
from starloom.sources.tables import Sources
from starloom.sources.warehouse import BUILD_DONE

DIMENSION_KEYS = {
    "dim_users": "user_uuid",
    "dim_card_details": "card_number",
    "dim_store_details": "store_code",
    "dim_products": "product_code",
    "dim_date_times": "date_uuid",
}

# Fact column -> (dimension, severity of a missing key).
FOREIGN_KEYS = {
    "date_uuid": ("dim_date_times", "error"),
    "user_uuid": ("dim_users", "error"),
    "card_number": ("dim_card_details", "error"),
    "store_code": ("dim_store_details", "warning"),
    "product_code": ("dim_products", "warning"),
}

TABLE_ORDER = (
    "dim_users", "dim_card_details", "dim_store_details", "dim_products", "dim_date_times", "dim_orders",
)


class Star:
    """Cleaned warehouse tables, built lazily from raw sources.

    ``tables`` may pre-set any of ``dim_users, dim_card_details, dim_store_details,
    dim_products, dim_date_times, orders`` (the unrepaired fact) and ``dim_orders``,
    for example from a written warehouse.
    """

    def __init__(self, spark: SparkSession, sources: Sources | None = None, **tables: DataFrame):
        self.spark = spark
        self.sources = sources
        self._given = tables

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "Star":
        """The star computed from the raw source snapshots under ``source_dir``."""
        return cls(spark, Sources(spark, source_dir))

    @classmethod
    def from_warehouse(cls, spark: SparkSession, warehouse) -> "Star":
        """The star of the last finished build (``sources.warehouse.Warehouse``).

        All tables come from that one build, also while another is being written.
        """
        done = warehouse.committed().get(BUILD_DONE)
        if done is None:
            raise KeyError(f"no finished star build under {warehouse.root}")
        tables = warehouse.read_many(TABLE_ORDER, done["build_id"])
        return cls(spark, None, orders=tables["dim_orders"], **tables)

    def _get(self, name: str, build):
        return self._given[name] if name in self._given else build()

    # -- load jobs -------------------------------------------------------------------

    @cached_property
    def users(self) -> DataFrame:
        return self._get("dim_users", lambda: loads.load_users(self.sources.user_records))

    @cached_property
    def cards(self) -> DataFrame:
        return self._get("dim_card_details", lambda: loads.load_card_details(self.sources.card_rows))

    @cached_property
    def store_records(self) -> DataFrame:
        return stores.promised_store_records(self.sources.store_fetches)

    @cached_property
    def stores(self) -> DataFrame:
        return self._get("dim_store_details", lambda: loads.load_store_details(self.store_records))

    @cached_property
    def products(self) -> DataFrame:
        return self._get("dim_products", lambda: loads.load_products(self.sources.product_rows))

    @cached_property
    def dates(self) -> DataFrame:
        return self._get("dim_date_times", lambda: loads.load_date_times(self.sources.sale_time_rows))

    @cached_property
    def orders(self) -> DataFrame:
        """The fact as loaded, orphan keys still in place."""
        return self._get("orders", lambda: loads.load_orders(self.sources.order_rows))

    def with_source_text(self, table_name: str) -> DataFrame:
        """A loaded table that also holds the source text of its parsed columns, so that a
        check can tell unreadable values from missing ones. A table that was given comes
        as it is."""
        given = "orders" if table_name == "dim_orders" else table_name
        if given in self._given:
            return self._given[given]
        load, raw = {
            "dim_users": lambda: (loads.load_users, self.sources.user_records),
            "dim_card_details": lambda: (loads.load_card_details, self.sources.card_rows),
            "dim_store_details": lambda: (loads.load_store_details, self.store_records),
            "dim_products": lambda: (loads.load_products, self.sources.product_rows),
            "dim_date_times": lambda: (loads.load_date_times, self.sources.sale_time_rows),
            "dim_orders": lambda: (loads.load_orders, self.sources.order_rows),
        }[table_name]()
        return load(keep_source_text(raw, table_name))

    def table_with_source_text(self, table_name: str) -> DataFrame:
        """``with_source_text`` without the rows that a dimension leaves out."""
        loaded = self.with_source_text(table_name)
        key = {"dim_users": "user_uuid", "dim_date_times": "date_uuid"}.get(table_name)
        return loaded.where(F.col(key).isNotNull()) if key else loaded

    # -- the star build ----------------------------------------------------------------

    @cached_property
    def dim_users(self) -> DataFrame:
        return self.users.where(F.col("user_uuid").isNotNull())

    @cached_property
    def dim_date_times(self) -> DataFrame:
        return self.dates.where(F.col("date_uuid").isNotNull())

    @cached_property
    def dim_orders(self) -> DataFrame:
        """The fact with orphan sale and customer ids set to NULL; row count unchanged."""
        if "dim_orders" in self._given:
            return self._given["dim_orders"]
        return repair_orphan_keys(self.orders, self.dim_date_times, self.dim_users)

    def dimension(self, table_name: str) -> DataFrame:
        return {
            "dim_users": lambda: self.dim_users,
            "dim_card_details": lambda: self.cards,
            "dim_store_details": lambda: self.stores,
            "dim_products": lambda: self.products,
            "dim_date_times": lambda: self.dim_date_times,
        }[table_name]()

    def table(self, table_name: str) -> DataFrame:
        return self.dim_orders if table_name == "dim_orders" else self.dimension(table_name)

    # -- shared joins ------------------------------------------------------------------

    @property
    def small_products(self) -> DataFrame:
        """The product catalog as a join side (broadcast by Spark's size threshold)."""
        return self.products

    @property
    def small_stores(self) -> DataFrame:
        """The store catalog as a join side (broadcast by Spark's size threshold)."""
        return self.stores

    def priced_lines(self, product_cols: Sequence[str] = (), fact: DataFrame | None = None) -> DataFrame:
        """Fact lines joined to every product row of their code, with ``line_sales``.

        Lines whose product is unknown drop out; a code listed twice yields two lines.
        ``fact`` defaults to the loaded fact: repairing orphan sale ids changes nothing
        for a report that inner-joins sale times, so reports skip that shuffle and only
        use the repaired fact where a repaired column is part of the output.
        """
        prods = self.small_products.select(
            "product_code", "product_price", *[c for c in product_cols if c != "product_code"]
        )
        base = self.orders if fact is None else fact
        return base.join(prods, "product_code").withColumn(
            "line_sales", line_sales(F.col("product_quantity"), F.col("product_price"))
        )

    def store_lines(self, lines: DataFrame, store_cols: Sequence[str]) -> DataFrame:
        """``lines`` joined to every store row of their store code."""
        st = self.small_stores.select("store_code", *[c for c in store_cols if c != "store_code"])
        return lines.join(st, "store_code")

    def sales_by_sale(
        self,
        fact_keys: Sequence[str] = (),
        date_keys: Sequence[str] = (),
        product_cols: Sequence[str] = (),
        store_cols: Sequence[str] | None = (),
    ) -> DataFrame:
        """Sales of enriched lines, grouped by ``fact_keys`` + ``date_keys``.

        An enriched line is a fact line matched to a sale time, a product and (when
        ``store_cols`` is not None) a store; every combination of matches counts once.
        ``fact_keys`` may name fact, product and store columns. Returns the keys with
        ``sales`` (exact decimal), ``units`` and ``lines``.

        The sale-time join comes last, so that no report groups by the key of the join
        before it: Spark would keep that join's layout and leave its hot keys in one task.
        """
        lines = self.priced_lines(product_cols)
        if store_cols is not None:
            lines = self.store_lines(lines, store_cols)
        times = self.dim_date_times.select("date_uuid", *date_keys)
        return lines.join(times, "date_uuid").groupBy(*fact_keys, *date_keys).agg(
            F.sum("line_sales").alias("sales"),
            F.sum("product_quantity").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )

    def enriched_order_lines(self) -> DataFrame:
        """Each repaired fact line joined to every matching sale time, product and store row.

        Only the customer id needs repairing here: the inner join to sale times already
        drops exactly the lines whose sale id the repair would set to NULL, so the second
        repair join (a shuffle of the whole fact) is skipped.
        """
        if "dim_orders" in self._given:
            fact = self._given["dim_orders"]
        else:
            fact = null_orphan_keys(self.orders, self.dim_users, "user_uuid")
        lines = self.priced_lines(fact=fact)
        lines = self.store_lines(lines, ["store_type", "country_code"])
        times = self.dim_date_times.select("date_uuid", "year", "month", "day", "timestamp")
        return lines.join(times, "date_uuid").select(
            "date_uuid", "user_uuid", "card_number", "store_code", "product_code",
            "product_quantity", "year", "month", "day", "timestamp", "store_type",
            "country_code", "product_price", "line_sales",
        )


def repair_orphan_keys(orders: DataFrame, dates: DataFrame, users: DataFrame) -> DataFrame:
    """Keep every fact line; set sale and customer ids missing from their dimension to NULL."""
    fixed = null_orphan_keys(orders, users, "user_uuid")
    return null_orphan_keys(fixed, dates, "date_uuid")


def drop_orphan_orders(orders: DataFrame, dates: DataFrame, users: DataFrame) -> DataFrame:
    """Delete fact lines whose non-null sale or customer id is missing from its dimension."""
    kept_rows = drop_orphans(orders, users, "user_uuid")
    return drop_orphans(kept_rows, dates, "date_uuid")
