"""Near-duplicate lines by an exact set-similarity join.

A line is the set of its words, ordered from rare to common. Two sets with a Jaccard
similarity of at least 0.75 share three words for each one that only one of them has, so
somewhere two shared words follow each other in both. With a similarity of ``s`` that
happens within the first ``2 * (1 - s) * n + 2`` of ``n`` words; below 0.75, single words are
shared within the first ``(1 - s) * n + 1``. Only these prefixes are joined. Lengths and 64-bit
summaries of the sets rule out most chance pairs before they are stored, and the rest are
compared in full. All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import shuffles_freed, staged

#: Words are counted by hash bucket, so that the order of all words fits into one constant
#: of the plan. Any order is right; a finer one only leaves fewer candidates.
RARITY_BUCKETS = 1 << 16
WORD = 2**20 - 1
#: Shared runs are looked for, and pairs compared, in this many steps, one after another.
PARTS = 2


def line_words(line: Column) -> Column:
    """Words of a line, split at spaces, tabs and carriage returns, without empty ones."""
    for blank in "\t\r":
        line = F.replace(line, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def rarity_levels(texts: DataFrame) -> str:
    """A level from 0 (rare) to 126 for each hash bucket of words, by its frequency.

    The levels come as text, joined by commas, and stand in the top bits of a long.
    """
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line"))
    words = lines.select(F.explode(line_words(F.col("line"))).alias("word"))
    counts = words.groupBy(_bucket(F.xxhash64("word")).alias("bucket")).agg(F.count("*").alias("n"))
    level = F.least(F.lit(126), F.floor(4 * F.log2(F.coalesce("n", F.lit(0)) + 1))).cast("long")
    levels = texts.sparkSession.range(RARITY_BUCKETS).join(counts, F.col("id") == F.col("bucket"), "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.shiftleft(level, 56).cast("string").alias("level"))))
    return levels.agg(F.array_join(ordered["level"], ",")).first()[0]


def _bucket(hashed: Column) -> Column:
    return hashed.bitwiseAND(RARITY_BUCKETS - 1).cast("int")


def ordered_words(line: Column, levels: str) -> Column:
    """Distinct words as numbers, rare ones first: a frequency level, then 56 bits of hash."""
    table = F.split(F.lit(levels), ",").cast("array<bigint>")
    hashes = F.array_distinct(F.transform(line_words(line), lambda word: F.xxhash64(word)))
    # Every bucket has a level; saying that none is null lets Spark sort plain numbers.
    return F.sort_array(
        F.transform(
            hashes, lambda h: F.coalesce(F.get(table, _bucket(h)), F.lit(0)).bitwiseOR(h.bitwiseAND(2**56 - 1))
        )
    )


def _summary(words: Column) -> Column:
    """64 bits, each set if a word of the set falls on it."""
    one = F.lit(1).cast("long")
    return F.aggregate(
        words,
        F.lit(0).cast("long"),
        lambda bits, word: bits.bitwiseOR(F.call_function("shiftleft", one, word.bitwiseAND(63).cast("int"))),
    )


def similar_lines(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines that resemble an earlier line, in any document or the same.

    Lines come in the order of document id and place; two resemble each other if the
    Jaccard similarity of their word sets is at least ``similarity``. Every input row gives
    one row: ``doc_id``, ``n_lines``, ``n_removed``, ``n_links`` (different word sets that
    its lines resemble) and ``kept_text``. Lines without a word stay. A null text counts as
    empty; a null id comes before all others. Of repeated rows, none loses a line for the
    other's sake.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    ).withColumn("doc_key", F.xxhash64("doc_id", "text"))
    with shuffles_freed(docs.sparkSession):
        lines, firsts, links = _linked_lines(rows, similarity)
    return _remove(rows, lines.select("set", "place"), firsts.withColumnRenamed("place", "first"), links)


def _linked_lines(rows: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lines with their word sets, the first place of each set, and for each set that others
    resemble their number and the first place of any of them."""
    levels = rarity_levels(rows)
    lines = rows.select("doc_id", "doc_key", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    lines = lines.where(F.col("words").rlike("[^ \t\r]")).withColumn("words", ordered_words(F.col("words"), levels))
    size, run = F.size("words"), _run_length(similarity)
    reach = F.floor(size * (run * (1 - similarity)) + 1e-9).cast("int") + run
    lines = lines.select(
        F.xxhash64("words").alias("set"),
        F.struct("doc_id", "line", "doc_key").alias("place"),
        size.alias("size"),
        _summary(F.col("words")).alias("bits"),
        F.transform(F.slice("words", 1, reach), lambda word: F.hash(word)).alias("prefix"),
    )
    lines = staged(lines, "lines")
    parts = [staged(_candidates(lines, similarity, part), "line-pairs") for part in range(PARTS)]
    pairs = staged(reduce(DataFrame.union, parts).distinct(), "line-pairs")
    firsts = lines.groupBy("set").agg(F.min("place").alias("place"))
    words = _words_of(rows, firsts, pairs, levels)
    parts = [pairs.where(F.pmod("a", F.lit(PARTS)) == part) for part in range(PARTS)]
    links = reduce(DataFrame.union, [staged(_links(part, words, similarity), "line-links") for part in parts])
    return lines, firsts, links.groupBy("set").agg(F.min("other").alias("other"), F.sum("links").alias("links"))


def _links(pairs: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """For each set the number of sets in ``pairs`` that resemble it and the first place of any of them."""
    shared = F.size(F.array_intersect("a_words", "b_words"))
    similar = (
        pairs.join(words.toDF("a", "a_place", "a_words"), "a")
        .join(words.toDF("b", "b_place", "b_words"), "b")
        .where(shared * (1 + similarity) >= similarity * (F.size("a_words") + F.size("b_words")) - 1e-9)
    )
    ends = [F.struct(F.col(x).alias("set"), F.col(f"{y}_place").alias("other")) for x, y in ("ab", "ba")]
    links = similar.select(F.inline(F.array(*ends))).groupBy("set")
    return links.agg(F.min("other").alias("other"), F.count("*").alias("links"))


def _run_length(similarity: float) -> int:
    """Words in a row that similar sets are sure to share: two if they share three words for each one that differs."""
    return 2 if similarity >= 0.75 else 1


def _candidates(lines: DataFrame, similarity: float, part: int) -> DataFrame:
    """Pairs of different sets whose prefixes share a run of words and whose lengths and
    summaries allow the overlap; only runs of one ``part``, so that the others need no room.

    Each place in a prefix gives one long: the word before it, the word there and the one
    after it, by 20 bits of hash each. A longer stretch that two sets share makes a pair only
    where it begins. Words that agree in their bits only make one more pair to compare.
    Each bit that only one summary has stands for at least one word that only its set has.
    """
    run = _run_length(similarity)
    sets = lines.groupBy("set").agg(*[F.first(c).alias(c) for c in ("size", "bits", "prefix")])

    before, after = (F.get("prefix", F.col("at") + n).cast("long").bitwiseAND(WORD) for n in (-1, 1))
    here = F.shiftleft(F.col("word").cast("long").bitwiseAND(WORD), 20)
    here = here.bitwiseOR(after) if run == 2 else here
    place = F.shiftleft(F.coalesce(before, F.lit(0)), 40).bitwiseOR(here)
    places = sets.select("*", F.posexplode("prefix").alias("at", "word")).where(F.col("word").bitwiseAND(WORD) % PARTS == part)
    runs = places.select("set", place.alias("run"), "bits", "size").where("run is not null")
    a, b = (runs.select(*[F.col(c).alias(f"{side}_{c}") for c in runs.columns]) for side in "ab")
    before = [F.shiftright(c, 40) for c in ("a_run", "b_run")]
    needed = (F.col("a_size") + F.col("b_size")) * (similarity / (1 + similarity))
    only_a = F.bit_count(F.col("a_bits").bitwiseAND(F.bitwise_not("b_bits")))
    only_b = F.bit_count(F.col("b_bits").bitwiseAND(F.bitwise_not("a_bits")))
    return (
        a.join(b, F.col("a_run").bitwiseAND(2**40 - 1) == F.col("b_run").bitwiseAND(2**40 - 1))
        .where((F.col("a_set") < F.col("b_set")) & ((before[0] != before[1]) | (before[0] == 0)))
        .where(F.least(F.col("a_size") - only_a, F.col("b_size") - only_b) >= needed - 1e-9)
        .select(F.col("a_set").alias("a"), F.col("b_set").alias("b"))
        .distinct()
    )


def _words_of(rows: DataFrame, sets: DataFrame, pairs: DataFrame, levels: str) -> DataFrame:
    """All words of the sets in ``pairs``, read again where each occurs first."""
    wanted = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "set")
    places = sets.join(wanted, "set").select("set", "place")
    by_document = places.groupBy(F.col("place.doc_key").alias("doc_key")).agg(
        F.collect_list(F.struct("set", "place")).alias("wanted")
    )
    found = rows.join(by_document, "doc_key").select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
    line = F.element_at("lines", F.col("w.place.line") + 1)
    found = found.select("w.set", "w.place", ordered_words(line, levels).alias("words"))
    return staged(found.dropDuplicates(["set"]), "line-words")


def _remove(rows: DataFrame, lines: DataFrame, firsts: DataFrame, links: DataFrame) -> DataFrame:
    """Drop each line that has an equal or similar one before it."""
    known = firsts.join(links, "set", "left").select("set", F.least("first", "other").alias("first"), "links")
    hit = lines.join(known, "set").where((F.col("place") > F.col("first")) | F.col("links").isNotNull())
    gone = F.when(F.struct("place.doc_id", "place.line") > F.struct("first.doc_id", "first.line"), F.col("place.line"))
    by_document = hit.groupBy(F.col("place.doc_key").alias("doc_key")).agg(
        F.collect_set(gone).alias("gone"), F.sum("links").alias("n_links")
    )
    kept = F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains(F.coalesce("gone", F.array()), at))
    joined = rows.join(by_document, "doc_key", "left")
    return joined.select(
        "doc_id",
        F.size(F.split("text", "\n")).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.array_join(kept, "\n").alias("kept_text"),
    )
