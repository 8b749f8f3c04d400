"""Text clean-up expressions: missing-value tokens, junk tokens and digit extraction.

Every function maps Column -> Column and stays inside Spark's generated code, so a
cleaner built from them is one narrow projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ten consecutive capitals or digits anywhere in a value mark a machine-generated
# junk token such as ``K7QZ2M9XWA``; the whole value is discarded, not just the token.
JUNK_PATTERN = "[A-Z0-9]{10}"

# Markers of a missing value inside free text (store API records).
MISSING_MARKERS_PATTERN = "<NA>|N/A|NULL"

# Nothing but white space, the empty text included.
BLANK_PATTERN = r"^\s*$"


def null_if_matches(c: Column, pattern: str) -> Column:
    """NULL when ``c`` contains a match of ``pattern`` (unanchored), else ``c``."""
    return F.when(~c.rlike(pattern), c)


def null_if_junk(c: Column, pattern: str = JUNK_PATTERN) -> Column:
    """NULL for a value holding a junk token; NULL stays NULL."""
    return null_if_matches(c, pattern)


def null_if_in(c: Column, tokens) -> Column:
    """NULL when ``c`` equals one of ``tokens`` exactly."""
    return F.when(~c.isin(list(tokens)), c)


def digits_only(c: Column) -> Column:
    """Keep the decimal digits of a value; NULL, and a value with no digit, give NULL."""
    stripped = F.regexp_replace(c.cast("string"), "[^0-9]", "")
    return F.when(stripped != "", stripped)


def parse_count(c: Column, to_type: str = "bigint") -> Column:
    """A count hidden in text (``3J9`` -> 39); no digits, or too large for ``to_type``, give NULL."""
    return digits_only(c).try_cast(to_type)


def flatten_lines(c: Column, separator: str = ",") -> Column:
    """Replace each newline by ``separator``."""
    return F.translate(c, "\n", separator)


def drop_last_segment(c: Column, separator: str = ",") -> Column:
    """Text before the last ``separator``; ``''`` when there is none; NULL stays NULL."""
    return F.regexp_extract(c, "(?s)^(.*)\\Q" + separator + "\\E", 1)


def strip_prefix(c: Column, prefix: str) -> Column:
    """Remove one leading ``prefix``."""
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)
