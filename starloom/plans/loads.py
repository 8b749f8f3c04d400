"""The six load jobs: raw source rows in, one cleaned warehouse table out.

Each job is a single narrow projection over its source (no shuffle), except the store
job, which first picks one response per store from the fetch log. Rows a job removes
are marked with the first rule that removes them (see ``operators.frames.mark_reject``),
so ``marked_*`` feeds both the load (``load_*``) and the reject report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.business import (
    availability_flag,
    canonical_uuid,
    normalize_phone,
    parse_price,
    weight_class,
    weight_to_kg,
)
from starloom.functions.temporal import DATE_FORMATS, parse_date, parse_date_part, parse_time_of_day
from starloom.functions.text import (
    BLANK_PATTERN,
    JUNK_PATTERN,
    MISSING_MARKERS_PATTERN,
    digits_only,
    drop_last_segment,
    flatten_lines,
    null_if_junk,
    parse_count,
    strip_prefix,
)
from starloom.operators.conform import source_texts
from starloom.operators.frames import (
    all_null,
    fill_nulls,
    kept,
    map_columns,
    mark_reject,
    null_by_pattern,
    null_sentinels,
    recode_values,
)

# Product names that are known bad catalog entries and are deleted from the dimension.
DELETED_PRODUCT_NAMES: tuple[str, ...] = ("QX7RT2MZ9K", "HB4WN8PL3D")

KEY_LENGTH = 36


def _bad_key(col: str) -> F.Column:
    return F.col(col).isNull() | (F.length(col) != KEY_LENGTH)


# -- customers -------------------------------------------------------------------------


def marked_users(raw: DataFrame, date_formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    df = raw.withColumns(
        {
            "join_date": parse_date(F.col("join_date"), date_formats),
            "date_of_birth": parse_date(F.col("date_of_birth"), date_formats),
        }
    )
    cc = null_if_junk(F.col("country_code"))
    df = df.withColumn("country_code", F.when(cc != "", cc))
    df = recode_values(df, "country_code", {"GGB": "GB"})
    df = null_sentinels(df, ["NULL"])
    df = mark_reject(df, all_null(["first_name", "last_name"]), "no_name")
    df = df.withColumn("phone_number", normalize_phone(F.col("phone_number"), F.col("country_code")))
    df = mark_reject(df, _bad_key("user_uuid"), "bad_key")
    return df.withColumn("user_uuid", F.lower("user_uuid"))


def load_users(raw: DataFrame) -> DataFrame:
    """Customer dimension: dates parsed, country codes and phone numbers normalised,
    nameless rows and rows without a 36-character id removed. Repeated rows stay."""
    return kept(marked_users(raw))


# -- cards -----------------------------------------------------------------------------


def marked_cards(raw: DataFrame, date_formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    df = null_sentinels(raw, ["", "NULL"])
    df = df.withColumns(
        {
            "card_provider": null_if_junk(F.col("card_provider")),
            "card_number": digits_only(F.col("card_number")),
        }
    )
    df = mark_reject(df, F.col("card_provider").isNull(), "no_provider")
    return df.withColumn(
        "date_payment_confirmed", parse_date(F.col("date_payment_confirmed"), date_formats)
    )


def load_card_details(raw: DataFrame) -> DataFrame:
    """Card dimension: card numbers reduced to digits, rows without a provider removed.
    Rows repeated across page breaks stay; the card number is not made unique here."""
    return kept(marked_cards(raw))


# -- products --------------------------------------------------------------------------


def marked_products(
    raw: DataFrame,
    deleted_names: Sequence[str] = DELETED_PRODUCT_NAMES,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    kg = weight_to_kg(F.col("weight"))
    df = raw.withColumns(
        {
            "weight": kg,
            "product_price": parse_price(F.col("product_price")),
        }
    )
    df = df.withColumn("weight_class", weight_class(F.col("weight")))
    df = mark_reject(df, all_null(["product_name", "category", "product_code"]), "no_identity")
    df = df.withColumns(
        {
            "category": null_if_junk(F.col("category")),
            "date_added": parse_date(F.col("date_added"), date_formats),
        }
    )
    df = mark_reject(df, _bad_key("uuid"), "bad_key")
    df = df.withColumn("uuid", F.lower("uuid"))
    df = df.withColumn("still_available", availability_flag(F.col("removed")))
    name = F.col("product_name")
    df = mark_reject(df, name.isNotNull() & name.isin(list(deleted_names)), "deleted_name")
    return df.select(
        F.col("row_index").try_cast("bigint").alias("row_index"), "product_name", "product_price", "weight", "category", "EAN",
        "date_added", "uuid", "still_available", "product_code", "weight_class",
        "_reject", *source_texts(df),
    )


def load_products(raw: DataFrame, deleted_names: Sequence[str] = DELETED_PRODUCT_NAMES) -> DataFrame:
    """Product dimension: weights in kilograms with a delivery band, prices as exact money,
    an availability flag, and unusable or deleted catalog rows removed."""
    return kept(marked_products(raw, deleted_names))


def product_weights(raw: DataFrame) -> DataFrame:
    """Every catalog row's weight text, its weight in kilograms and its delivery band."""
    kg = weight_to_kg(F.col("weight"))
    return raw.select(
        "row_index",
        "weight",
        kg.alias("weight_kg"),
        weight_class(kg).alias("weight_class"),
    )


# -- sale times ------------------------------------------------------------------------


def marked_date_times(raw: DataFrame) -> DataFrame:
    df = raw.withColumns(
        {
            "timestamp": parse_time_of_day(F.col("timestamp")),
            "month": parse_date_part(F.col("month")),
            "year": parse_date_part(F.col("year")),
            "day": parse_date_part(F.col("day")),
            "time_period": null_if_junk(F.col("time_period")),
        }
    )
    df = null_sentinels(df, ["NULL"])
    df = mark_reject(df, _bad_key("date_uuid"), "bad_key")
    return df.withColumn("date_uuid", F.lower("date_uuid"))


def load_date_times(raw: DataFrame) -> DataFrame:
    """Sale-time dimension: times as HH:mm:ss, date parts as integer text, ids lower-cased.
    Late and repeated records stay."""
    return kept(marked_date_times(raw))


# -- order lines -----------------------------------------------------------------------

ORDER_COLUMNS = ("date_uuid", "user_uuid", "card_number", "store_code", "product_code", "product_quantity")


def load_orders(raw: DataFrame) -> DataFrame:
    """Fact table of order lines: leftover columns dropped, ids canonical, card numbers as
    digit text, quantities as small integers. No row is removed; orphans are kept."""
    return raw.select(
        canonical_uuid(F.col("date_uuid")).alias("date_uuid"),
        canonical_uuid(F.col("user_uuid")).alias("user_uuid"),
        digits_only(F.col("card_number")).alias("card_number"),
        F.col("store_code"),
        F.col("product_code"),
        F.col("product_quantity").try_cast("smallint").alias("product_quantity"),
        *source_texts(raw),
    )


# -- stores ----------------------------------------------------------------------------

STORE_TEXT_COLUMNS = (
    "address", "longitude", "lat", "store_code", "staff_numbers", "opening_date",
    "store_type", "latitude", "country_code", "continent", "locality",
)


def marked_stores(records: DataFrame, date_formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Clean one raw record per store (see ``plans.stores.store_records``)."""
    text = list(STORE_TEXT_COLUMNS)
    df = records.select("index", *text, *source_texts(records))
    df = map_columns(
        df,
        lambda c: F.when(~c.rlike(MISSING_MARKERS_PATTERN) & ~c.rlike(BLANK_PATTERN), c),
        text,
    )
    df = df.withColumn("address", flatten_lines(F.col("address")))
    df = null_by_pattern(df, JUNK_PATTERN, text)
    df = df.withColumn("address", drop_last_segment(F.col("address")))
    df = df.drop("lat")
    df = df.withColumns(
        {
            "continent": strip_prefix(F.col("continent"), "ee"),
            "opening_date": parse_date(F.col("opening_date"), date_formats),
            "staff_numbers": parse_count(F.col("staff_numbers"), "smallint"),
        }
    )
    df = mark_reject(df, all_null(["address", "store_code", "locality"]), "no_identity")
    df = fill_nulls(df, "locality", "N/A")
    df = df.withColumns(
        {
            "longitude": F.col("longitude").try_cast("double"),
            "latitude": F.col("latitude").try_cast("double"),
        }
    )
    return df.select(
        "index", "address", "longitude", "store_code", "staff_numbers", "opening_date",
        "store_type", "latitude", "country_code", "continent", "locality", "_reject",
        *source_texts(df),
    )


def load_store_details(records: DataFrame) -> DataFrame:
    """Store dimension from one raw record per store."""
    return kept(marked_stores(records))
