"""Language identification: multinomial naive Bayes over hashed character n-grams.

N-grams are counted on the executors; their log-probabilities form one matrix of a fixed
number of buckets, which is broadcast. A text's score is a sum of matrix rows, taken in
numpy over whole texts.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKET_BITS = 16
CHARS_AT_ONCE = 1 << 20
_LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def has_letter(text: str) -> bool:
    """Whether any character is a letter; ``½`` and ``²`` are not."""
    return any(match[0].isalpha() for match in _LETTER_OR_NUMBER.finditer(text))


def ngram_buckets(text: str):
    """Hash buckets of all character n-grams of one to three, in blocks of a long text.

    Upper and lower case count as equal, and ASCII characters that aren't letters as spaces.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    codes[(codes < 97) | ((codes > 122) & (codes < 128))] = 32
    for start in range(0, len(codes), CHARS_AT_ONCE):
        block = codes[start : start + CHARS_AT_ONCE + 2]
        one = block[:CHARS_AT_ONCE]
        two = (block[:-1] << np.uint64(21) | block[1:])[:CHARS_AT_ONCE]
        three = block[:-2] << np.uint64(42) | block[1:-1] << np.uint64(21) | block[2:]
        for grams in (one, two, three):
            yield (grams * _MIX >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)


def _count_ngrams(batches):
    for batch in batches:
        counts: dict[str, np.ndarray] = {}
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            total = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
            for buckets in ngram_buckets(text.as_py()):
                total += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        for lang, total in counts.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(used), pa.string()), "bucket": used, "n": total[used]}
            )


class LanguageModel:
    """Languages and the log-probability of each n-gram bucket under each of them."""

    def __init__(self, languages: list[str], log_probability: np.ndarray):
        self.languages = languages
        self.log_probability = log_probability

    def predict(self, text: str | None) -> tuple[str, float]:
        """Likeliest language of a whole text and its posterior among the learned ones.

        ``und`` with score 0 if the text is null or has no letter, or if no language was
        learned. Of equally likely languages, the first by name is returned.
        """
        if not self.languages or text is None or not has_letter(text):
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        for buckets in ngram_buckets(text):
            total += self.log_probability.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def any_language_model() -> LanguageModel:
    """Tells only texts in some language from those in none."""
    return LanguageModel(["unknown"], np.zeros((1 << BUCKET_BITS, 1), np.float32))


def fit_language_model(labelled: DataFrame, max_documents: int = 20_000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of labelled rows; rows with a null in either are left out.

    At most about ``max_documents`` rows are learned from, chosen by the hash of their
    text; more add nothing to counts of short n-grams. All languages weigh the same.
    """
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    rows = labelled.where("lang is not null").count()
    if rows > max_documents:
        known = known.where(F.pmod(F.xxhash64("text"), F.lit(rows)) < max_documents)
    counted = known.mapInArrow(_count_ngrams, "lang string, bucket long, n long")
    counts = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    matrix = np.ones((1 << BUCKET_BITS, len(languages)))
    matrix[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32))


def language_of(text: Column, model: LanguageModel, docs: DataFrame) -> Column:
    """Column of ``lang_pred`` and ``score`` for the text column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.array([{"lang_pred": lang, "score": score} for lang, score in found], kind)

    return predict(text.cast("string"))
