"""Mix documents to target domain weights with soft domain membership.

A naive Bayes classifier, learned from a table of labelled documents, gives each document a
probability for every domain by its style and by the words that tell the domains apart. Document rates are then fitted by projected
gradient descent so that the expected tokens of each domain meet its target. All steps
are DataFrame expressions; each descent step sums one number per domain over the corpus.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import staged

LEAST_VARIANCE = 1e-4
BLOCK_WORDS = 200
WORD_BUCKETS = 4096


def _distinct_share(words: Column) -> Column:
    """Mean share of distinct words over all blocks of ``BLOCK_WORDS`` words.

    A whole text repeats more of its words the longer it is; blocks of one length don't.
    The last block ends with the text and may overlap the one before it. Only a text
    shorter than a block is measured as it is.
    """

    def share(words: Column) -> Column:
        size = F.size(words)
        last = F.greatest(size - BLOCK_WORDS, F.lit(0)) + 1
        starts = F.sequence(F.lit(1), F.greatest(size, F.lit(1)), F.lit(BLOCK_WORDS))
        distinct = F.transform(
            starts, lambda at: F.size(F.array_distinct(F.slice(words, F.least(at, last), F.lit(BLOCK_WORDS))))
        )
        total = F.aggregate(distinct, F.lit(0), lambda total, n: total + n)
        return total / (F.size(starts) * F.least(F.greatest(size, F.lit(1)), F.lit(BLOCK_WORDS)))

    return share(words)


def word_hashes(text: Column) -> Column:
    """Words of a text as numbers; a text without a word gives one number."""
    words = F.split(F.trim(F.translate(F.coalesce(text.cast("string"), F.lit("")), "\n\t", "  ")), " +")
    return F.transform(words, lambda word: F.xxhash64(word))


def _bucket(hashed: Column) -> Column:
    return hashed.bitwiseAND(WORD_BUCKETS - 1).cast("int")


def word_evidence(rows: DataFrame, known: DataFrame, max_documents: int) -> list[str]:
    """How much likelier each bucket of words is in a domain than in the first domain.

    One text per further domain, in the order of their names: logarithms joined by commas.
    They are learned from at most ``max_documents`` labelled documents, chosen by a hash of
    their ids; only the ids move, not the texts.
    """
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    words = rows.join(F.broadcast(chosen), "doc_id").select("domain", F.explode(word_hashes(F.col("text"))).alias("word"))
    counts: dict[str, dict[int, int]] = {}
    for row in words.groupBy("domain", _bucket(F.col("word")).alias("bucket")).count().collect():
        counts.setdefault(row["domain"], {})[row["bucket"]] = row["count"]
    total = sum(sum(c.values()) for c in counts.values())
    pooled = [(sum(c.get(b, 0) for c in counts.values()) + 1) / (total + WORD_BUCKETS) for b in range(WORD_BUCKETS)]

    def chance(domain: str) -> list[float]:
        seen = counts[domain]
        size = sum(seen.values()) + WORD_BUCKETS
        return [(seen.get(b, 0) + WORD_BUCKETS * p) / size for b, p in enumerate(pooled)]

    first, *others = [chance(domain) for domain in sorted(counts)] or [[]]
    return [",".join(f"{math.log(p / q):.3f}" for p, q in zip(other, first)) for other in others]


def text_traits(rows: DataFrame, kept: list[str], evidence: list[str]) -> DataFrame:
    """The ``kept`` columns, the number of words as ``tokens``, and numbers that tell kinds of
    text apart: three of style and, for each text of ``evidence``, its mean over all words."""

    def measured(words: Column) -> Column:
        def mean(logs: str) -> Column:
            table = F.split(F.lit(logs), ",").cast("array<double>")
            return F.aggregate(words, F.lit(0.0), lambda total, word: total + F.get(table, _bucket(word))) / F.size(words)

        means = [mean(logs).alias(f"words_{k}") for k, logs in enumerate(evidence)]
        return F.struct(F.size(words).alias("n"), _distinct_share(words).alias("distinct_words"), *means)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = F.length(F.translate(text, "%$#&*@{}[]<>|\\/=_~^0123456789", ""))
    # As the element of an array, the words are split and hashed once and not for each trait.
    found = rows.select(
        *kept,
        F.length(text).alias("length"),
        (F.trim(text) == "").alias("empty"),
        F.sqrt(1 - plain / F.greatest(F.length(text), F.lit(1))).alias("symbols"),
        F.transform(F.array(word_hashes(text)), measured)[0].alias("words"),
    )
    n_words = F.when(F.col("empty"), 0).otherwise(F.col("words.n"))
    return found.select(
        *kept,
        n_words.cast("long").alias("tokens"),
        "words.distinct_words",
        "symbols",
        F.least(F.col("length") / F.greatest(n_words, F.lit(1)) / 20, F.lit(1.0)).alias("word_length"),
        *[f"words.words_{k}" for k in range(len(evidence))],
    )


STYLE = ("distinct_words", "symbols", "word_length")


def _posteriors(traits: DataFrame, kept: list[str], labelled: DataFrame) -> tuple[DataFrame, list]:
    """The ``kept`` columns and a probability ``p0``, ``p1``, ... for each learned domain."""
    names = [t for t in traits.columns if t in STYLE or t.startswith("words_")]
    moments = [f(t).alias(f"{f.__name__}_{t}") for t in names for f in (F.avg, F.var_pop)]
    domains = (
        traits.join(labelled, "doc_id").groupBy("domain").agg(F.count("*").alias("n"), *moments).orderBy("domain")
    ).collect()
    scores = [
        reduce(
            add,
            (
                -F.pow(F.col(t) - row[f"avg_{t}"], 2) / (2 * var) - 0.5 * F.log(F.lit(var))
                for t in names
                for var in [row[f"var_pop_{t}"] + LEAST_VARIANCE]
            ),
            F.log(F.lit(float(row["n"]))),
        )
        for row in domains
    ]
    scored = traits.withColumns({f"s{k}": score for k, score in enumerate(scores)})
    top = F.greatest(*[F.col(f"s{k}") for k in range(len(scores))]) if len(scores) > 1 else F.col("s0")
    odds = {f"o{k}": F.exp(F.col(f"s{k}") - top) for k in range(len(scores))}
    scored = scored.withColumns(odds) if scores else scored
    total = reduce(add, map(F.col, odds)) if scores else F.lit(1)
    shares = [(F.col(f"o{k}") / total).alias(f"p{k}") for k in range(len(scores))]
    return scored.select(*kept, *shares), [row["domain"] for row in domains]


def _rate(steps: list[list[float]]) -> Column:
    """Rate after the given steps: each moves it against the error, never below zero."""
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(F.lit(0.0), rate - reduce(add, (F.col(f"p{k}") * e for k, e in enumerate(step))))
    return rate


def document_rates(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    seed: int = 0,
    tolerance: float = 1e-4,
    max_steps: int = 60,
    id_col: str = "doc_id",
    text_col: str = "text",
    key_col: str | None = None,
    max_documents: int = 5_000,
) -> DataFrame:
    """How often to repeat each document so that domains meet their share of the tokens.

    ``labelled`` has ``doc_id`` and ``domain`` for some documents. ``targets`` gives the
    wanted share of each domain (scaled to sum to 1; a domain left out gets none) of as
    many tokens as there are now. Returns a row for every input row: ``doc_id``,
    ``tokens`` (words), ``domains`` (probability by domain), ``rate``, ``copies``, the
    rate rounded up or down at random, with the rate as its mean, and ``reached``, the
    expected tokens of each domain at these rates as a share of all tokens now, the same on
    every row: it shows by how much a target was missed. Word frequencies are learned from
    at most ``max_documents`` labelled documents, all else from every one. If ids are missing or
    repeat, ``key_col`` names a column that tells rows apart; it is returned as well.

    A null text counts as empty, and an empty text has no effect on the fit. Without a
    labelled document, or if no learned domain has a target, every rate is 1. A target
    that no document can serve is met as closely as nonnegative rates allow.
    """
    key = [key_col] if key_col else []
    rows = docs.select(*key, F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    drawn = F.coalesce("doc_id", F.xxhash64("text"))
    known = labelled.select(F.col("doc_id").cast("long"), F.col("domain").cast("string"))
    known = known.where("doc_id is not null and domain is not null").dropDuplicates(["doc_id"])
    evidence = word_evidence(rows, known, max_documents)
    kept = [*key, "doc_id", "drawn"]
    traits = staged(text_traits(rows.withColumn("drawn", drawn), kept, evidence), "traits")
    soft, domains = _posteriors(traits, [*kept, "tokens"], known)
    wanted = [max(0.0, float(targets.get(d, 0.0))) for d in domains]
    steps: list[list[float]] = []
    reached: list[Column] = []
    if sum(wanted) > 0:
        soft = staged(soft, "posteriors")
        wanted = [w / sum(wanted) for w in wanted]
        now = _domain_tokens(soft, steps, len(domains))
        total = sum(now)
        share = [max(n / total, 1e-9) for n in now] if total else []
        while total and len(steps) < max_steps:
            error = [n / total - w for n, w in zip(now, wanted)]
            if max(map(abs, error)) <= tolerance:
                break
            steps.append([e / s for e, s in zip(error, share)])
            now = _domain_tokens(soft, steps, len(domains))
        reached = [F.lit(v) for d, n in zip(domains, now) for v in (d, n / total if total else 0.0)]
    nothing = F.expr("cast(map() as map<string, double>)")
    chance = F.pmod(F.xxhash64("drawn", F.lit(seed)), F.lit(2**32)) / 2**32
    members = [part for k, d in enumerate(domains) for part in (F.lit(d), F.col(f"p{k}"))]
    rated = soft.select(
        *key,
        "doc_id",
        "drawn",
        "tokens",
        (F.create_map(*members) if members else nothing).alias("domains"),
        _rate(steps).alias("rate"),
        (F.create_map(*reached) if reached else nothing).alias("reached"),
    )
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int")).drop("drawn")


def _domain_tokens(soft: DataFrame, steps: list[list[float]], domains: int) -> list[float]:
    """Expected tokens of each domain at the rates that the steps lead to."""
    weighted = soft.select(*[f"p{k}" for k in range(domains)], (_rate(steps) * F.col("tokens")).alias("weight"))
    sums = weighted.agg(*[F.sum(F.col(f"p{k}") * F.col("weight")) for k in range(domains)]).first()
    return [s or 0.0 for s in sums]
