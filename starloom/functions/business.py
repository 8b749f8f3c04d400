"""Business expressions: weights, prices, identifiers, phone numbers and report labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import JUNK_PATTERN, null_if_junk

# One weight: optional spaces; an optional whole count followed by ``x``; an amount with
# at most one decimal point; an optional lower-case unit; then only spaces or dots.
WEIGHT_PATTERN = r"^ *(?:([0-9]+) *x *)?([0-9]*\.?[0-9]+) *(kg|g|ml|oz)?[ .]*\z"

# Unit conversions to kilograms: no unit means kilograms, grams and millilitres are
# divided by 1000 (a millilitre weighs one gram), ounces multiplied by 0.0283495.
GRAMS_UNITS = ("g", "ml")
KG_PER_OUNCE = 0.0283495

# Weight bands in kilograms: lower bound (inclusive) and label, in increasing order.
WEIGHT_CLASSES: Sequence[tuple[float, str]] = (
    (float("-inf"), "Light"),
    (2.0, "Mid_sized"),
    (40.0, "Heavy"),
    (140.0, "Truck_Required"),
)

# A price after the currency sign is removed: digits with an optional decimal part.
PLAIN_DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"

# Canonical 8-4-4-4-12 hexadecimal identifier, either case.
UUID_PATTERN = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
)

# Dialling prefixes and extensions removed from phone numbers before the digits are kept.
PHONE_NOISE_PATTERN = r"\+1|\+44|\+49|x\w+"

MONEY = "decimal(12,2)"
LINE_MONEY = "decimal(18,2)"


def weight_to_kg(c: Column, junk_pattern: str = JUNK_PATTERN) -> Column:
    """Free-text weight -> kilograms (double), NULL for junk or anything unreadable.

    ``12 x 100g`` -> 1.2, ``77g .`` -> 0.077, ``16.5oz`` -> 0.46776675, ``2.5`` -> 2.5.
    """
    text = null_if_junk(c, junk_pattern)
    matched = text.rlike(WEIGHT_PATTERN)
    count = F.regexp_extract(text, WEIGHT_PATTERN, 1)
    amount = F.regexp_extract(text, WEIGHT_PATTERN, 2).cast("double")
    unit = F.regexp_extract(text, WEIGHT_PATTERN, 3)
    multiplier = F.when(count == "", F.lit(1.0)).otherwise(count.cast("double"))
    base = multiplier * amount
    kg = (
        F.when(unit.isin(*GRAMS_UNITS), base / 1000)
        .when(unit == "oz", base * KG_PER_OUNCE)
        .otherwise(base)
    )
    return F.when(matched, kg)


def weight_class(kg: Column) -> Column:
    """Delivery band of a weight in kilograms; NULL (and NaN) give NULL."""
    label = F.lit(None).cast("string")
    for lower, name in WEIGHT_CLASSES:
        label = F.when(kg >= F.lit(lower), F.lit(name)).otherwise(label)
    return F.when(kg.isNotNull() & ~F.isnan(kg), label)


def parse_price(c: Column, currency: str = "£", junk_pattern: str = JUNK_PATTERN) -> Column:
    """``£12.99`` -> 12.99 as decimal(12,2); junk or any other form gives NULL."""
    text = null_if_junk(F.replace(c, F.lit(currency), F.lit("")), junk_pattern)
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text).try_cast(MONEY)


def availability_flag(removed: Column, removed_marker: str = "Removed") -> Column:
    """False exactly when the value equals ``removed_marker``; NULL and anything else are true."""
    return ~removed.eqNullSafe(F.lit(removed_marker))


def sales_channel(store_type: Column, web_type: str = "Web Portal") -> Column:
    """``Web`` for the web portal, ``Offline`` for everything else, NULL included."""
    return F.when(store_type.eqNullSafe(F.lit(web_type)), F.lit("Web")).otherwise(F.lit("Offline"))


def canonical_uuid(c: Column) -> Column:
    """Lower-case a value of 8-4-4-4-12 hexadecimal form; other text passes unchanged."""
    return F.when(c.rlike(UUID_PATTERN), F.lower(c)).otherwise(c)


def is_uuid(c: Column) -> Column:
    return c.rlike(UUID_PATTERN)


def normalize_phone(phone: Column, country_code: Column) -> Column:
    """Country-aware phone clean-up.

    Dialling prefixes and extensions go, then every non-digit. US numbers keep their
    last ten digits; GB numbers get a leading 0 when they lack one. No digits -> NULL.
    """
    digits = F.regexp_replace(F.regexp_replace(phone, PHONE_NOISE_PATTERN, ""), "[^0-9]", "")
    digits = F.when(digits != "", digits)
    return (
        F.when(country_code == "US", F.right(digits, F.lit(10)))
        .when((country_code == "GB") & ~digits.startswith("0"), F.concat(F.lit("0"), digits))
        .otherwise(digits)
    )


def line_sales(quantity: Column, price: Column) -> Column:
    """Exact money of one line: quantity times unit price, NULL when the price is NULL."""
    return (quantity.cast("decimal(5,0)") * price).cast(LINE_MONEY)


def rounded_ratio(part: Column, whole: Column, places: int = 2) -> Column:
    """``part / whole`` rounded once, halves away from zero, as double; NULL for a zero whole.

    Works in whole numbers: an ordinary decimal division rounds to a few places first, and
    rounding that again turns 12.3449996 into 12.35.
    """
    step = 10**places
    halves = F.abs(part) * (2 * step) + F.abs(whole)
    units = F.call_function("div", halves, F.abs(whole) * 2)
    sign = F.when((part < 0) != (whole < 0), -1).otherwise(1)
    return F.when(whole != 0, (units * sign).cast("double") / step)


def round_money(amount: Column, places: int = 2) -> Column:
    """Round halves away from zero and report as double."""
    return F.round(amount, places).cast("double")
