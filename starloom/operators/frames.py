"""Row and column operators over whole DataFrames.

All of these are narrow (no shuffle) unless the docstring says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.functions.text import JUNK_PATTERN

REJECT = "_reject"


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def map_columns(df: DataFrame, fn: Callable[[Column], Column], cols: Iterable[str] | None = None) -> DataFrame:
    """Apply ``fn`` to each named column (default: every text column) in one projection."""
    names = list(cols) if cols is not None else string_columns(df)
    return df.withColumns({c: fn(F.col(c)) for c in names}) if names else df


def null_sentinels(df: DataFrame, tokens: Sequence[str], cols: Iterable[str] | None = None) -> DataFrame:
    """Cells equal to one of ``tokens`` become NULL (in ``cols``, default every text column)."""
    return map_columns(df, lambda c: F.when(~c.isin(list(tokens)), c), cols)


def null_by_pattern(df: DataFrame, pattern: str, cols: Iterable[str] | None = None) -> DataFrame:
    """Text cells containing a match of ``pattern`` become NULL."""
    return map_columns(df, lambda c: F.when(~c.rlike(pattern), c), cols)


def null_junk_tokens(df: DataFrame, cols: Iterable[str] | None = None, pattern: str = JUNK_PATTERN) -> DataFrame:
    """Whole cells holding a junk token become NULL."""
    return null_by_pattern(df, pattern, cols)


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Whole-value replacement in one column (``GGB`` -> ``GB``)."""
    c = F.col(col)
    expr = c
    for old, new in mapping.items():
        expr = F.when(c == old, F.lit(new)).otherwise(expr)
    return df.withColumn(col, expr)


def fill_nulls(df: DataFrame, col: str, value) -> DataFrame:
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def drop_all_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop a row when every column of ``subset`` is NULL."""
    return df.na.drop(how="all", subset=list(subset))


def require_key_length(df: DataFrame, col: str, length: int = 36) -> DataFrame:
    """Keep rows whose key has exactly ``length`` characters; NULL keys go too."""
    return df.where(F.length(col) == length)


def delete_by_value(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Delete rows whose ``col`` is one of ``values``; NULL values stay."""
    c = F.col(col)
    return df.where(c.isNull() | ~c.isin(list(values)))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name, filling absent columns with NULL and keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


# -- reject tracking ------------------------------------------------------------------
# A load job marks each row with the first rule that removes it instead of filtering at
# once; the load keeps unmarked rows and the reject report counts the marks. Both read
# the same plan, so they can never disagree.


def mark_reject(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Record ``reason`` on rows that meet ``condition`` and carry no earlier reason."""
    current = F.col(REJECT) if REJECT in df.columns else F.lit(None).cast("string")
    return df.withColumn(REJECT, F.coalesce(current, F.when(condition, F.lit(reason))))


def all_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])


def kept(df: DataFrame) -> DataFrame:
    """Rows without a reject mark, mark column removed."""
    if REJECT not in df.columns:
        return df
    return df.where(F.col(REJECT).isNull()).drop(REJECT)


def rejected(df: DataFrame) -> DataFrame:
    if REJECT not in df.columns:
        return df.limit(0).withColumn(REJECT, F.lit(None).cast("string"))
    return df.where(F.col(REJECT).isNotNull())


# -- audits, ranking and windows ----------------------------------------------------------


def flag_duplicates(df: DataFrame, cols: Sequence[str], flag: str = "is_duplicate") -> DataFrame:
    """Mark every row whose ``cols`` (NULL equal to NULL) occur more than once; remove nothing.

    Key combinations are counted with a partial aggregation before the shuffle (a hot key,
    NULL included, becomes one row per task). The repeated combinations are joined back
    with null-safe equality; adaptive execution broadcasts them if they are few and splits
    a hot key if not. No window is used, so no group has to fit in one task.
    """
    repeated = (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*[F.col(c).alias(f"_k_{i}") for i, c in enumerate(cols)], F.lit(True).alias("_dup"))
    )
    cond = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.col(f"_k_{i}")) for i, c in enumerate(cols)],
    )
    joined = df.join(repeated, cond, "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col("_dup"), F.lit(False)).alias(flag),
    )


def top_per_group(
    df: DataFrame,
    partition: Sequence[str | Column],
    order: Sequence[Column],
    k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` (row_number, ties broken by ``order``).

    Spark plans the filter on the rank as a group limit, so each task keeps at most ``k``
    rows per group before the final window.
    """
    rn = rank_col or "_rank"
    w = Window.partitionBy(*partition).orderBy(*order)
    out = df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= k)
    return out if rank_col else out.drop(rn)


def dense_position(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Competition rank (1 + number of strictly better rows) within each group."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*partition).orderBy(*order)))


def next_event_gap(
    df: DataFrame, partition: Sequence[str], time_col: Column, name: str = "gap"
) -> DataFrame:
    """Gap from each event to the next one of the same group (``LEAD`` minus current).

    The whole group is sorted in one task; prefer the closed form
    ``max - min`` over ``count - 1`` when only the mean gap is needed.
    """
    w = Window.partitionBy(*partition).orderBy(time_col)
    return df.withColumn(name, F.lead(time_col).over(w) - time_col)


def attach_grand_total(df: DataFrame, measure: str, name: str = "grand_total") -> DataFrame:
    """Put the grand total of ``measure`` on every row (an uncorrelated scalar subquery).

    Meant for an aggregated frame whose size is bounded by its grouping keys (for
    example one row per store type): the total is a window over all rows, which runs
    in one task.
    """
    return df.withColumn(name, F.sum(F.col(measure)).over(Window.partitionBy()))


def percent_of_total(df: DataFrame, measure: str, name: str = "percent_of_total") -> DataFrame:
    """Share of each row's ``measure`` in the grand total, in percent (NULL for a zero total).

    For aggregated frames, like ``attach_grand_total``.
    """
    with_total = attach_grand_total(df, measure, "_grand_total")
    return with_total.withColumn(
        name, F.try_divide(F.col(measure) * 100, F.col("_grand_total"))
    ).drop("_grand_total")
