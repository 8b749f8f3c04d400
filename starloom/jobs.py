"""Job entry points: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw sources as Parquet snapshots named ``user_records``,
``card_rows``, ``store_fetches``, ``product_rows``, ``sale_time_rows`` and
``order_rows``. Jobs that write (the star build, streaming ingestion) keep their output
under the session's shared state folder (see ``starloom.sources.warehouse``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.integrity import find_orphans, null_orphan_keys
from starloom.plans import arrivals, audits, baskets, build, customers, demand, loads, periods, reports, stores, unique_keys
from starloom.plans.deliveries import DeliveredStar
from starloom.plans.star import Star
from starloom.plans.star import drop_orphan_orders as _drop_orphans
from starloom.plans.star import repair_orphan_keys as _repair
from starloom.sources import rest
from starloom.sources.tables import SCHEMAS, STORE_API_REPLIES, Sources, table_path
from starloom.sources.warehouse import Warehouse, state_dir
from starloom.streaming import ingest


def _star(spark: SparkSession, source_dir: str) -> Star:
    return Star.from_dir(spark, source_dir)


# -- loads -------------------------------------------------------------------------------------


def _load(spark: SparkSession, source_dir: str, load_name: str) -> DataFrame:
    loaded = _star(spark, source_dir).with_source_text(build.LOAD_TABLES[load_name])
    return build.load_table(spark, loaded, Warehouse(spark, state_dir(spark, "loads", source_dir)), load_name)


def load_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the customer table and replace the customer table of the warehouse."""
    return _load(spark, source_dir, "users")


def load_card_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the extracted card rows and replace the card table."""
    return _load(spark, source_dir, "card_details")


def load_store_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turn the store fetch log into the store table and replace it."""
    return _load(spark, source_dir, "store_details")


def load_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the product catalog and replace the product table."""
    return _load(spark, source_dir, "products")


def load_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order lines (orphans kept) and replace the loaded fact table."""
    return _load(spark, source_dir, "orders")


def load_date_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the sale-time records and replace the sale-time table."""
    return _load(spark, source_dir, "date_times")


def product_weights_kg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalog row's weight text converted to kilograms, with its delivery band."""
    return loads.product_weights(Sources(spark, source_dir).product_rows)


# -- store fetch log ---------------------------------------------------------------------------


def latest_store_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the store fetch log into the current store-record table and return it."""
    warehouse = Warehouse(spark, state_dir(spark, "store_records", source_dir))
    return stores.upsert_store_records(Sources(spark, source_dir).store_fetches, warehouse)


def store_fetch_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store numbers the store count promises that never got a usable record, with attempts."""
    return stores.store_fetch_completeness(spark, Sources(spark, source_dir).store_fetches)


def store_fetch_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store API responses that cannot be used, with the reason (status or bad body)."""
    return stores.store_fetch_failures(Sources(spark, source_dir).store_fetches)


def store_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the store fetch log to the history of store records and return all versions."""
    warehouse = Warehouse(spark, state_dir(spark, "store_history", source_dir))
    return stores.update_store_history(Sources(spark, source_dir).store_fetches, warehouse)


def store_api_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetch every store from a recorded API, past throttling and errors; stores that never
    answered have NULL fields. The result is written once, so no call is repeated later."""
    recording = spark.read.schema(STORE_API_REPLIES).parquet(table_path(source_dir, "store_api_replies"))
    warehouse = Warehouse(spark, state_dir(spark, "store_api", source_dir))
    fetched = warehouse.write("store_records", rest.fetch_stores(recording), uuid.uuid4().hex, count_rows=False)
    return stores.fetched_store_records(spark.read.parquet(fetched["path"]))


# -- keys --------------------------------------------------------------------------------------


def find_orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded fact lines whose sale id has no sale-time row (NULL ids included)."""
    star = _star(spark, source_dir)
    return find_orphans(star.orders, star.dates, "date_uuid")


def find_orphan_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded fact lines whose customer id has no customer row (NULL ids included)."""
    star = _star(spark, source_dir)
    return find_orphans(star.orders, star.users, "user_uuid")


def repair_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loaded fact line, with orphan sale and customer ids set to NULL."""
    star = _star(spark, source_dir)
    return _repair(star.orders, star.dates, star.users)


def drop_orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded fact without the lines whose non-null sale or customer id is an orphan."""
    star = _star(spark, source_dir)
    return _drop_orphans(star.orders, star.dates, star.users)


def null_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL primary-key values per cleaned dimension."""
    return audits.null_key_report(_star(spark, source_dir))


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key values held by more than one row of each cleaned dimension."""
    return audits.duplicate_key_report(_star(spark, source_dir))


def foreign_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact key values missing from their dimension: errors for sale, customer and card
    ids, warnings for stores and products."""
    return audits.foreign_key_report(_star(spark, source_dir))


def duplicate_orders_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact line flagged when its sale, customer, card and product ids repeat."""
    return audits.duplicate_orders_audit(_star(spark, source_dir).orders)


def duplicate_stores_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned store flagged when its address, opening date and locality repeat."""
    return audits.duplicate_stores_audit(_star(spark, source_dir).stores)


def duplicate_products_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned product row flagged when its name, weight, category and code repeat."""
    return audits.duplicate_products_audit(_star(spark, source_dir).products)


def duplicate_cards_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned card row flagged when its number, expiry and provider repeat."""
    return audits.duplicate_cards_audit(_star(spark, source_dir).cards)


def cleaning_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each load job removes, counted by table and first reason."""
    return audits.cleaning_rejects(_star(spark, source_dir))


def conform_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded values that do not fit their warehouse type or length."""
    return audits.conform_type_violations(_star(spark, source_dir))


# -- reports -----------------------------------------------------------------------------------


def enriched_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each repaired fact line with its sale time, product price and store: the base of the sales reports."""
    return _star(spark, source_dir).enriched_order_lines()


def stores_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores per country code, the web portal included."""
    return reports.stores_per_country(_star(spark, source_dir).stores)


def top_localities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Localities with at least ten stores, most first."""
    return reports.top_localities(_star(spark, source_dir).stores)


def staff_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff headcount per country code."""
    return reports.staff_by_country(_star(spark, source_dir).stores)


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per calendar month over all years, highest first."""
    return reports.sales_by_month(_star(spark, source_dir))


def sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and lines sold through the web portal versus physical stores."""
    return reports.sales_by_channel(_star(spark, source_dir))


def sales_share_by_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and share of all sales per store type, highest first."""
    return reports.sales_share_by_store_type(_star(spark, source_dir))


def best_month_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best-selling month of each year, years ordered by that month's sales."""
    return reports.best_month_per_year(_star(spark, source_dir))


def country_sales_by_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per store type in Germany, lowest first."""
    return reports.country_sales_by_store_type(_star(spark, source_dir))


def sales_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean time between consecutive same-day sales per year, as a text label."""
    return reports.sales_velocity(_star(spark, source_dir).dim_date_times)


def sales_velocity_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and mean length in seconds of same-day gaps per year and month."""
    return reports.sales_velocity_by_month(_star(spark, source_dir).dim_date_times)


def sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, units and lines per store."""
    return reports.sales_by_store(_star(spark, source_dir))


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and units per product category, highest first."""
    return reports.sales_by_category(_star(spark, source_dir))


def sales_by_weight_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, units and lines per delivery weight band."""
    return reports.sales_by_weight_class(_star(spark, source_dir))


def sales_by_time_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and lines per time-of-day period and sales channel."""
    return reports.sales_by_time_period(_star(spark, source_dir))


def sales_by_country_and_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and units per store country and sale year."""
    return reports.sales_by_country_and_year(_star(spark, source_dir))


def hourly_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and lines per hour of the day."""
    return reports.hourly_sales_profile(_star(spark, source_dir))


def top_products_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling products of each store country."""
    return reports.top_products_per_country(_star(spark, source_dir))


def store_rank_within_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every selling store ranked by sales within its country."""
    return reports.store_rank_within_country(_star(spark, source_dir))


def monthly_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per year and month with growth over the same month a year earlier."""
    return reports.monthly_sales_growth(_star(spark, source_dir))


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, lines and units per calendar day with sales."""
    return reports.daily_sales(_star(spark, source_dir))


def web_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web portal and physical-store sales per year, with the web share."""
    return reports.web_share_by_year(_star(spark, source_dir))


def sales_per_staff_member(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per member of staff for each store that reports staff."""
    return reports.sales_per_staff_member(_star(spark, source_dir))


def customer_lifetime_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime sales, lines and first and last active year per known customer."""
    return reports.customer_lifetime_sales(_star(spark, source_dir))


def sales_by_customer_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per customer home country."""
    return reports.sales_by_customer_country(_star(spark, source_dir))


def card_provider_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per provider of the card used."""
    return reports.card_provider_sales(_star(spark, source_dir))


def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced sales with and without a known sale time, reconciling monthly and store-type totals."""
    return reports.sales_reconciliation(_star(spark, source_dir))


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog product codes that no order line names."""
    star = _star(spark, source_dir)
    return reports.unsold_products(star.products, star.orders)


def removed_products_still_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products marked removed that still appear on order lines."""
    star = _star(spark, source_dir)
    return reports.removed_products_still_sold(star.products, star.orders)


def new_customers_by_join_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per join year and country."""
    return reports.new_customers_by_join_year(_star(spark, source_dir).users)


def approx_distinct_customers_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimate of distinct known customers per store."""
    return reports.approx_distinct_customers_per_store(_star(spark, source_dir).dim_orders)


def late_sale_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale-time records delivered more than 90 days after later sale dates were already known."""
    return arrivals.late_sale_records(_star(spark, source_dir).dates)


def sales_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by store country, store type and category, with all subtotals and the grand total."""
    return reports.sales_subtotals(_star(spark, source_dir))


def longest_time_without_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The longest time without any sale that starts in each year."""
    return periods.longest_time_without_sale(_star(spark, source_dir).dim_date_times)


def store_rush_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which a store sold without a pause of an hour."""
    return periods.store_rush_periods(_star(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products that most customers of each product bought as well."""
    star = _star(spark, source_dir)
    return baskets.products_bought_together(null_orphan_keys(star.orders, star.users, "user_uuid"))


def customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer id with the smallest id of the same person."""
    star = _star(spark, source_dir)
    return customers.customer_identities(star.users, star.orders)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and sales of each first-purchase year in the years after it."""
    return customers.customer_retention(_star(spark, source_dir))


def product_demand_forecast(spark: SparkSession, source_dir: str, year: int = 2022) -> DataFrame:
    """Units each product is expected to sell in each month of ``year``, and those it sold."""
    warehouse = Warehouse(spark, state_dir(spark, "demand", source_dir))
    stored = warehouse.write("monthly_units", demand.monthly_units(_star(spark, source_dir)), uuid.uuid4().hex, count_rows=False)
    return demand.demand_forecast(warehouse.read_version(stored["path"]), year)


# -- star build --------------------------------------------------------------------------------


def _warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, state_dir(spark, "warehouse", source_dir))


def build_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a fresh star build; returns the row count of each written table."""
    return build.build_star(spark, _star(spark, source_dir), _warehouse(spark, source_dir))


def restart_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resume the latest star build of this input (a finished build is reused as it is)."""
    return build.build_star(spark, _star(spark, source_dir), _warehouse(spark, source_dir), resume=True)


def unique_key_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star, then write it with one row per dimension key."""
    warehouse = Warehouse(spark, state_dir(spark, "unique-keys", source_dir))
    build.build_star(spark, _star(spark, source_dir), warehouse)
    return unique_keys.make_keys_unique(warehouse)


def refresh_star_by_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start a star without sale times, deliver them, and report what each delivery added."""
    star = _star(spark, source_dir)
    delivered = DeliveredStar(Warehouse(spark, f"{state_dir(spark, 'deliveries', source_dir)}/{uuid.uuid4().hex}"))
    delivered.start(star.orders, star.users)
    delivered.deliver(star.sources.sale_time_rows)
    return delivered.deliveries()


# -- streams -----------------------------------------------------------------------------------


STREAM_FILES_PER_BATCH = 100


def _stream_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Files of one table as they land: a single file or a folder of part files.

    A stream reads folders; the pattern, which only the table's own name matches, lets it
    read a single file too.
    """
    files = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", STREAM_FILES_PER_BATCH)
    return files.parquet(f"{source_dir}/{name}.parque[t]")


def stream_order_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order lines into the fact table and return the fact table's content."""
    root = state_dir(spark, "streams/order_lines", source_dir)
    sink = f"{root}/sink"
    ingest.run_to_end(
        lambda: ingest.ingest_order_lines(
            _stream_source(spark, source_dir, "order_rows"), sink, f"{root}/checkpoint"
        )
    )
    return spark.read.parquet(sink)


def stream_sale_times_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream sale-time records into the sale-time dimension and return its content."""
    root = state_dir(spark, "streams/sale_times", source_dir)
    sink = f"{root}/sink"
    ingest.run_to_end(
        lambda: ingest.ingest_sale_times(
            _stream_source(spark, source_dir, "sale_time_rows"), sink, f"{root}/checkpoint"
        )
    )
    return spark.read.parquet(sink)


def stream_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream order lines into running monthly totals and return the current totals."""
    root = state_dir(spark, "streams/sales_by_month", source_dir)
    star = _star(spark, source_dir)
    sink = f"{root}/totals"
    ingest.run_to_end(
        lambda: ingest.running_sales_by_month(
            _stream_source(spark, source_dir, "order_rows"), star.dim_date_times, star.products,
            sink, f"{root}/checkpoint",
        )
    )
    return ingest.read_monthly_totals(spark, sink)
