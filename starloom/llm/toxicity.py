"""Toxicity by multiple-instance learning.

Only whole documents are labelled. Each sentence gets a probability from the suspicious
words in it (and from their first letters, which word forms share, each counted once); one
without such a word is clean. A document is toxic if any sentence is (noisy-or), and the
word weights are fitted so that this agrees with the labels. Sentences with the same
suspicious words are one piece of evidence, so a text doesn't turn toxic by its length.
The same probabilities then locate the offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import staged

WORD_OR_END = re.compile(r"[^\W\d_]+|[.!?\n]")
ENDS = frozenset(".!?\n")
STEM_LETTERS = 5
LEAST_DOCUMENTS = 4
LEAST_EXCESS = 3.0
FIT_STEPS = 400


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def traits(word: str) -> tuple[str, str]:
    """The word itself and its stem, marked by a hyphen."""
    return word, word[:STEM_LETTERS] + "-"


class ToxicityModel:
    """Weights of the words and stems that make a sentence toxic, and every sentence's bias."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def sentences(self, text: str | None) -> list[tuple[int, int, frozenset[str]]]:
        """Start, end and known traits of the sentences that have any."""
        known = {w: own for w in set(WORD_OR_END.findall((text or "").lower())) if (own := self.weights.keys() & traits(w))}
        start, held, found = 0, set(), []
        for match in WORD_OR_END.finditer(text if known else ""):
            word = match[0].lower()
            if word not in ENDS:
                held |= known.get(word, held)
                continue
            if held:
                found.append((start, match.end(), frozenset(held)))
            start, held = match.end(), set()
        if held:
            found.append((start, len(text), frozenset(held)))
        return found

    def odds(self, held: frozenset[str]) -> float:
        return self.bias + sum(map(self.weights.get, held))

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """Probability that a text is toxic, and its sentences that are likelier toxic than not."""
        found = self.sentences(text)
        odds = {held: self.odds(held) for held in {held for _, _, held in found}}
        clean = _softplus(np.array([*odds.values()])).sum()
        toxic = [
            {"start": start, "end": end, "score": float(1 / (1 + np.exp(-odds[held])))}
            for start, end, held in found
            if odds[held] >= 0
        ]
        return float(-np.expm1(-clean)), toxic


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 10_000, max_characters: int = 50_000
) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    Rows with a null in any of these are left out. Equal texts with one label count once.
    At most about ``max_documents`` texts of at most ``max_characters`` are learned from,
    since they are fitted in one place. They are chosen by the hash of their text: only ids
    and digests are shuffled for that, and the chosen texts are then read by a small list of
    ids. Only words that toxic documents hold more often than chance allows can have a
    weight, and no weight is negative. Without a toxic document, every text scores zero.
    """
    docs = docs.select("doc_id", "text").where(F.length("text") <= max_characters)
    marks = docs.select("doc_id", F.md5("text").alias("digest"))
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    distinct = marks.join(known, "doc_id").groupBy("digest", "toxic").agg(F.min("doc_id").alias("doc_id"))
    distinct = staged(distinct, "toxicity-sample")
    rows = distinct.count()
    if rows > max_documents:
        distinct = distinct.where(F.pmod(F.xxhash64("digest"), F.lit(rows)) < max_documents)
    chosen = docs.join(F.broadcast(distinct), "doc_id").where(F.md5("text") == F.col("digest"))
    data = chosen.select("text", "toxic").distinct().toArrow()
    toxic = data.column("toxic").to_numpy().astype(bool)
    texts = [WORD_OR_END.findall(t.as_py().lower()) for t in data.column("text")]
    return _fit(texts, toxic)


def _fit(texts: list[list[str]], toxic: np.ndarray) -> ToxicityModel:
    if not toxic.any():
        return ToxicityModel({}, -20.0)
    held, held_toxic = Counter(), Counter()
    for words, label in zip(texts, toxic):
        distinct = {t for w in set(words) - ENDS for t in traits(w)}
        held.update(distinct)
        held_toxic.update(distinct if label else ())
    rate = toxic.mean()
    excess = {w: (n - held[w] * rate) / np.sqrt(held[w] * rate * (1 - rate) + 1e-9) for w, n in held_toxic.items()}
    names = sorted(w for w, z in excess.items() if z > LEAST_EXCESS and held[w] >= LEAST_DOCUMENTS)
    index = {w: i for i, w in enumerate(names)}
    sentence, column, document = [], [], []
    for number, words in enumerate(texts):
        held, distinct = set(), set()
        for word in [*words, "."]:
            if word not in ENDS:
                held |= index.keys() & traits(word)
            elif held:
                distinct.add(frozenset(held))
                held = set()
        for held in distinct:
            sentence += [len(document)] * len(held)
            column += [index[t] for t in held]
            document.append(number)
    sentence, column, document = (np.array(x, np.int64) for x in (sentence, column, document))
    weights, bias = np.full(len(names), 7.0), -7.0
    moment, spread = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, FIT_STEPS + 1):
        odds = bias + np.bincount(sentence, weights[column], len(document))
        clean = np.bincount(document, _softplus(odds), len(texts))
        pull = np.where(toxic, -1 / np.expm1(np.clip(clean, 1e-6, 50)), 1.0) / len(texts)
        slope = pull[document] / (1 + np.exp(-odds))
        gradient = np.append(np.bincount(column, slope[sentence], len(names)), slope.sum())
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        change = 0.1 * moment / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
        weights, bias = np.maximum(0, weights - change[:-1]), bias - change[-1]
    return ToxicityModel({w: float(x) for w, x in zip(names, weights) if x > 0}, float(bias))


def toxicity_of(text: Column, model: ToxicityModel, docs: DataFrame) -> Column:
    """Column of ``score`` (0 to 1) and ``sentences`` (start, end and score of toxic ones).

    A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    kind = pa.struct([("score", pa.float64()), ("sentences", pa.list_(span))])

    @F.arrow_udf("score double, sentences array<struct<start: long, end: long, score: double>>")
    def judge(texts: pa.Array) -> pa.Array:
        found = [shared.value.score(t.as_py()) for t in texts]
        return pa.array([{"score": score, "sentences": spans} for score, spans in found], kind)

    return judge(text.cast("string"))
