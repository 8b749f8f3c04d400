"""Personal data in texts: fixed forms first, then what stands in the same contexts.

Addresses, network addresses, card and phone numbers of a known form are the seeds. The
words before them are lexical patterns. Patterns and the values that follow them form a
graph; a pattern is trusted as far as its values are known, a value as far as its patterns
are, in turns. Trusted patterns so reveal identifiers that have no known form. Everything
is a DataFrame expression; a text is read once, and only its findings are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import on_spread_key, staged

# A match starts at the beginning of a run or where the last match ended, and never gives
# back what it took: the same matches as without, in one pass over texts of any length.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(FORMS)
IP_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# Anything in one of the forms, or a word or row of numbers with a digit in it.
MENTION = "|".join(
    [FORMS["email"], FORMS["phone"], r"(?<![A-Za-z0-9-])[A-Za-z-]*+[0-9][A-Za-z0-9./()-]*+(?: [0-9(][0-9./()-]*+)*+"]
)
LEAST_DIGITS, MOST_LETTERS = 6, 64
CONTEXT_LETTERS = 80
CONTEXT = r"(?:\S+\s+)?\S*\p{L}\S*\s*$"
BLOCK = 500
SPANS = "array<struct<start: int, end: int, value: string, before: string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _span(start: Column, end: Column, value: Column, before: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), value.alias("value"), before.alias("before"))


def spans_of(text: Column, form: str) -> Column:
    """All matches of ``form`` with their places in code points and the text before each.

    Places are running sums of lengths. They are summed in blocks first, so that a text
    with very many matches doesn't copy a long array for each.
    """
    none = F.expr(f"cast(array() as {SPANS})")

    def one_after_another(parts: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

        def step(done: Column, part: Column) -> Column:
            begin = done["at"] + F.length(part["gap"])
            end = begin + F.length(part["value"])
            span = _span(begin, end, part["value"], F.right(part["gap"], F.lit(CONTEXT_LETTERS)))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        return F.aggregate(parts, start, step)

    def joined(blocks: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{SPANS}>)").alias("spans"))

        def step(done: Column, block: Column) -> Column:
            moved = F.transform(
                block["spans"], lambda s: _span(s["start"] + done["at"], s["end"] + done["at"], s["value"], s["before"])
            )
            at = done["at"] + block["at"]
            return F.struct(at.alias("at"), F.concat(done["spans"], F.array(moved)).alias("spans"))

        return F.flatten(F.aggregate(blocks, start, step)["spans"])

    def placed(values: Column) -> Column:
        gaps = F.slice(F.split(text, form, -1), F.lit(1), F.size(values))
        parts = F.zip_with(values, gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))

        def in_blocks(parts: Column) -> Column:
            starts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK))
            return joined(F.transform(starts, lambda at: one_after_another(F.slice(parts, at, F.lit(BLOCK)))))

        return F.when(F.size(values) == 0, none).otherwise(_let(parts, in_blocks))

    return _let(F.regexp_extract_all(text, F.lit(form), F.lit(0)), placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_kind(value: Column, kind: str) -> Column:
    """Whether a match of a kind's form is one: parts up to 255, digits in number and sum."""
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(13, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _kind_of(value: Column) -> Column:
    """The kind of a mention, or null if it has none of the forms."""
    kinds = F.when(F.contains(value, F.lit("@")), "email").when(value.startswith("+"), F.when(is_kind(value, "phone"), "phone"))
    kinds = kinds.when(is_kind(value, "ip"), "ip")
    return kinds.when(value.rlike(r"^[0-9](?:[ -]?[0-9])+$") & is_kind(value, "card"), "card")


def _trusted_values(
    mentions: DataFrame, least_values: int, least_trust: float, rounds: int
) -> DataFrame | None:
    """Values without a known form that trusted patterns reveal: ``value``, ``kind``, ``trust``."""
    edges = mentions.where("pattern <> ''").select("pattern", "value", "kind").distinct()
    edges = staged(edges, "patterns")
    unknown = edges.where("kind is null").drop("kind")
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n"))
    seeds = edges.where("kind is not null").groupBy("pattern", "kind").agg(F.sum(F.lit(1.0)).alias("trust"))
    seeds = staged(seeds.where(F.col("trust") >= 1), "seeds")
    values, before = None, -1
    for _ in range(rounds):
        known = seeds
        if values is not None:
            found = on_spread_key(unknown, values, "value").select("pattern", "kind", "trust")
            known = known.unionByName(found).groupBy("pattern", "kind").agg(F.sum("trust").alias("trust"))
        # One part of doubt is added, so that a pattern with few values isn't trusted fully.
        scored = on_spread_key(known.where(F.col("trust") >= least_values), sizes, "pattern")
        scored = scored.withColumn("score", F.col("trust") / (F.col("n") + 1)).where(F.col("score") >= least_trust)
        doubt = F.exp(F.sum(F.log1p(-F.col("score"))))
        values = on_spread_key(unknown, scored.select("pattern", "kind", "score"), "pattern")
        values = staged(values.groupBy("value", "kind").agg((1 - doubt).alias("trust")), "trusted-values")
        count = values.count()
        if count in (0, before):
            break
        before = count
    return values if count else None


def personal_data(
    docs: DataFrame,
    least_values: int = 5,
    least_trust: float = 0.6,
    rounds: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Personal data in every whole text, as code-point spans (end exclusive).

    Returns a row for every input row: ``doc_id``, ``base`` (spans in a known form) and
    ``added`` (identifiers revealed by their context), arrays of ``kind``, ``start`` and
    ``end`` ordered by kind (email, ip, card, phone) and start. A null text counts as
    empty; an empty table gives an empty result.

    A pattern is the two words before a value. It needs ``least_values`` known different
    values, which make up at least ``least_trust`` of all values after it. A value found
    through several patterns is trusted more, and counts as known for other patterns in
    the next of at most ``rounds`` rounds. An added span has at least 6 digits.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))

    def of_kind(kind: str) -> Column:
        found = F.filter(spans_of(F.col("text"), FORMS[kind]), lambda s: is_kind(s["value"], kind))
        return F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    likely = F.filter(
        spans_of(F.col("text"), MENTION),
        lambda s: F.contains(s["value"], F.lit("@"))
        | ((F.length(s["value"]) <= MOST_LETTERS) & (F.length(_digits(s["value"])) >= LEAST_DIGITS)),
    )
    read = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*map(of_kind, KINDS)).alias("base"), likely.alias("likely"))
    read = staged(read, "personal-data")
    mentions = read.select("row", F.explode("likely").alias("s")).select(
        "row",
        "s.start",
        "s.end",
        F.lower("s.value").alias("value"),
        F.lower(F.trim(F.regexp_replace(F.regexp_extract("s.before", CONTEXT, 0), r"\s+", " "))).alias("pattern"),
        _kind_of(F.col("s.value")).alias("kind"),
    )
    values = _trusted_values(mentions, least_values, least_trust, rounds)
    if values is None:
        return read.select("doc_id", "base", F.filter("base", lambda s: F.lit(False)).alias("added"))
    likeliest = values.groupBy("value").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))
    added = on_spread_key(mentions.where("kind is null").drop("kind", "pattern"), likeliest, "value")
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("number")
    spans = F.array_sort(F.collect_list(F.struct(number, "start", "end", "kind")))
    spans = F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    added = added.groupBy("row").agg(spans.alias("added"))
    empty = F.filter("base", lambda s: F.lit(False))
    return read.join(added, "row", "left").select("doc_id", "base", F.coalesce("added", empty).alias("added"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
