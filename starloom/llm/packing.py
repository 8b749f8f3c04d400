"""Tokenise documents and pack them into fixed-length training sequences.

Pieces are packed by vector best-fit: a bin has room for tokens, documents and attention
cost, and a piece goes to the bin that it leaves fullest among those with room in every
respect. Only piece lengths are shuffled, dealt at random into groups that are large
enough to pack tightly and small enough for one task.
"""

from __future__ import annotations

import zlib
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_OF_TEXT = 0
DOCUMENTS_PER_GROUP = 20_000
CHARS_AT_ONCE = 6_000_000
CACHED_WORDS = 500_000
WORD_BEFORE_PUNCTUATION = r"([a-z0-9])([,.;:!?%*#$&])"
COMPARED_TEXTS, COMPARED_CHARS = 20, 5000


class WordTokenizer:
    """Encodes texts by encoding each distinct word once.

    That is right for tokenizers that never join characters across a space, a line break
    or the end of an ASCII word before punctuation, and ignore the case of ASCII letters.
    The first texts are encoded both ways; if they differ, whole texts are encoded from
    then on.
    """

    def __init__(self, definition: str):
        """``definition`` is the content of a tokenizer's JSON file."""
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.by_word: bool | None = None
        self._forget()

    def _forget(self) -> None:
        """Known words have a number each; ``ids[ends[n - 1] : ends[n]]`` belong to word n."""
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.array([], np.uint32), np.array([0])

    def _learn(self, words: list[str]) -> None:
        """Encode new words as one text and tell their ids apart by their places in it."""
        starts = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        places = np.array([start for start, _ in encoded.offsets], np.int64)
        lengths = np.bincount(np.searchsorted(starts, places, side="right") - 1, minlength=len(words))
        self.known.update(zip(words, range(len(self.known) + 1, len(self.known) + 1 + len(words))))
        self.ends = np.concatenate([self.ends, len(self.ids) + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, np.array(encoded.ids, np.uint32)])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        apart = pc.replace_substring_regex(pc.ascii_lower(texts), WORD_BEFORE_PUNCTUATION, r"\1 \2")
        lists = pc.split_pattern(pc.replace_substring(apart, "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self._forget()
        new = [w for w in distinct if w not in self.known]
        if new:
            self._learn(new)
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        word = number[words.indices.to_numpy()]
        lengths = self.ends[word] - self.ends[word - 1]
        ends = np.cumsum(lengths)
        places = np.repeat(self.ends[word] - ends, lengths) + np.arange(ends[-1] if len(ends) else 0)
        words_before = np.cumsum(pc.list_value_length(lists).to_numpy())
        return self.ids[places], np.concatenate(([0], ends))[words_before]

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)
        ids = [np.array(e.ids, np.uint32) for e in encoded]
        return np.concatenate([np.array([], np.uint32), *ids]), np.cumsum([len(i) for i in ids], dtype=np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text ends."""
        if self.by_word is None:
            few = pc.utf8_slice_codeunits(texts[:COMPARED_TEXTS], 0, COMPARED_CHARS)
            self.by_word = all(map(np.array_equal, self._encode_words(few), self._encode_texts(few)))
        return self._encode_words(texts) if self.by_word else self._encode_texts(texts)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordTokenizer:
    """One tokenizer, with the words that it knows, for all tasks of a Python worker."""
    return WordTokenizer(definition)


def _blocks(batch: pa.RecordBatch):
    """Slices of a batch of about ``CHARS_AT_ONCE`` bytes of text; a longer text stands alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
    cuts = np.flatnonzero(np.diff(sizes // CHARS_AT_ONCE)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
        yield batch.slice(start, end - start)


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    keep_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every whole text, end it with id 0 and cut it every ``max_tokens`` ids.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for,
    ``ids``. A null text counts as empty and gives one piece that holds the end id alone.
    The tokenizer's file is read here and sent to the executors.
    """

    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))

    def run(batches):
        encoder = _encoder(definition.value)
        for batch in (part for whole in batches for part in _blocks(whole) if len(part)):
            ids, ends = encoder.encode(pc.fill_null(batch.column("text"), ""))
            rows = []
            for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), [0, *ends], ends):
                own = np.append(ids[start:end], np.uint32(END_OF_TEXT)).astype("<u4")
                for piece, at in enumerate(range(0, len(own), max_tokens)):
                    part = own[at : at + max_tokens]
                    rows.append((doc_id, piece, at, len(part), zlib.crc32(part), part if keep_ids else None))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int64())] * keep_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * keep_ids
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, schema)


def best_fit(demands: np.ndarray, capacities: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Bin of each item; ``demands`` has a column for each capacity.

    Items are placed from large to small, each in the bin with room for it in every
    column whose remaining room has the least weighted norm; else a new bin is opened.
    """
    scale = weights / capacities
    order = np.argsort(-(demands * scale).sum(axis=1), kind="stable")
    least = demands.min(axis=0, initial=np.inf)
    room = np.empty((len(demands), demands.shape[1]))
    name = np.empty(len(demands), np.int64)
    bins, opened, used = np.empty(len(demands), np.int64), 0, 0
    for item in order:
        left = room[:opened] - demands[item]
        norm = np.square(left * scale).sum(axis=1)
        norm[(left < 0).any(axis=1)] = np.inf
        at = int(norm.argmin()) if opened else 0
        if not opened or norm[at] == np.inf:
            at, opened = opened, opened + 1
            room[at], name[at], used = capacities, used, used + 1
        room[at] -= demands[item]
        bins[item] = name[at]
        if (room[at] < least).any():  # full: the last open bin takes its place
            opened -= 1
            room[at], name[at] = room[opened], name[opened]
    return bins


def pack_pieces(
    pieces: DataFrame,
    documents: int,
    max_tokens: int = 2048,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``max_tokens`` tokens.

    A sequence holds at most ``max_tokens`` tokens, ``max_documents`` pieces and
    ``max_attention`` squared piece lengths (each without a limit if None; a piece above
    the last limit by itself is refused). ``documents`` is about the number of documents,
    which sets the number of groups. ``weights`` say how much the three count when a
    sequence is chosen.
    """
    limits = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens**2], float)
    groups = max(1, round(documents / DOCUMENTS_PER_GROUP))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        length = table.column("length").to_numpy()
        demands = np.stack([length, np.ones(len(length)), length.astype(float) ** 2], axis=1)
        if (demands > limits).any():
            raise ValueError("a piece is larger than an empty sequence")
        bins = best_fit(demands, limits, np.array(weights))
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(length[order]) - length[order]
        first = np.r_[True, np.diff(bins[order]) != 0]
        offset = np.empty(len(bins), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        group = table.column("group")[0].as_py()
        return (
            table.drop_columns("group")
            .append_column("sequence_id", pa.array(bins + (group << 32)))
            .append_column("offset", pa.array(offset))
        )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(run, f"{schema}, sequence_id long, offset long")
