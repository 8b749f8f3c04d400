"""Removal of long repeated passages with a logarithmic family of suffix arrays.

Texts are bytes, and a *window* is a string of ``span`` bytes. Every window has an anchor:
the ``ANCHOR`` bytes in it with the least hash. Equal windows have equal anchors, so

1. windows whose anchor occurs once in the corpus can't repeat and are left out;
2. the rest are grouped into fragments (all windows of one anchor in one place), and equal
   fragments are collapsed: all windows of a fragment that occurs twice repeat;
3. fragments that share an anchor but differ are indexed, sharded by anchor. A new batch
   gets suffix arrays over its windows, which are scanned against those of each existing
   level; levels of equal size are merged, so a window is rewritten a logarithmic number
   of times as batches arrive;
4. an anchor that occurs very often, as in a passage that many documents share, would fill
   its shard. The windows of its fragments are counted one by one instead, by their digest,
   which spreads them over all tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import on_spread_key, staged

ANCHOR = 128
FRAGMENTS_PER_SHARD = 256
FRAGMENTS_AT_ONCE = 256
_MIX, _STEP = np.uint64(0xBF58476D1CE4E5B9), 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(name: str, size: int) -> np.ndarray:
    """Powers of the hash step (``up``) or of its inverse modulo 2**64 (``down``)."""
    if len(_powers[name]) < size:
        steps = np.full(2 * size, _STEP if name == "up" else pow(_STEP, -1, 2**64), np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps)
    return _powers[name][:size]


def fragments(data: bytes, span: int) -> tuple[np.ndarray, ...]:
    """First window, windows, times, anchor hash and content hash of each fragment.

    ``times`` is how often the fragment follows itself at once, as in a periodic text.
    """
    size, anchor = len(data), min(ANCHOR, span)
    if size < span:
        return (np.array([], np.int64),) * 3 + (np.array([], np.uint64),) * 2
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE[np.frombuffer(data, np.uint8)] * _power("up", size), out=sums[1:])
    own = (sums[anchor:] - sums[:-anchor]) * _power("down", size - anchor + 1) * _MIX
    own ^= own >> np.uint64(29)
    own *= _MIX
    least, width, done = own, span - anchor + 1, 1
    while done < width:  # least hash among `done` neighbours, then among `width`
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    # The leftmost anchor of the next window is another one if this window starts with it.
    first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (own[: len(least) - 1] == least[:-1])])
    end = np.r_[first[1:], len(least)]
    content = (sums[end + span - 1] - sums[first]) * _power("down", size)[first]
    windows, anchors = end - first, least[first]
    new = np.r_[True, (windows[1:] != windows[:-1]) | (anchors[1:] != anchors[:-1]) | (content[1:] != content[:-1])]
    new = np.flatnonzero(new)
    return first[new], windows[new], np.diff(np.r_[new, len(first)]), anchors[new], content[new]


def _mark(span: int):
    def run(batches):
        for batch in batches:
            found = [fragments((t.as_py() or "").encode(), span) for t in batch.column("text")]
            if not found:
                continue
            counts = [len(f[0]) for f in found]
            first, windows, times, anchor, content = (np.concatenate(c) for c in zip(*found))
            owner = np.repeat(batch.column("doc_key").to_numpy(), counts)
            columns = [owner, first, windows, times, anchor.view(np.int64), content.view(np.int64)]
            names = ["doc_key", "first", "windows", "times", "anchor", "content"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return run


def _cut_fragments(span: int):
    def run(batches):
        for batch in batches:
            rows = []
            for text, marks in zip(batch.column("text"), batch.column("marks")):
                data = None
                for m in marks.as_py():
                    if m["varied"]:
                        data = (text.as_py() or "").encode() if data is None else data
                        end = m["first"] + m["windows"] + span - 1
                        rows.append((m["anchor"], m["content"], m["times"], m["crowded"], data[m["first"] : end]))
            columns = list(zip(*rows)) or [[], [], [], [], []]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "content", "times", "crowded", "bytes"]
            )

    return run


def _digest_windows(span: int):
    def run(batches):
        for batch in (whole.slice(at, FRAGMENTS_AT_ONCE) for whole in batches for at in range(0, len(whole), FRAGMENTS_AT_ONCE)):
            texts = batch.column("bytes").to_pylist()
            counts = [len(t) - span + 1 for t in texts]
            digests = [xxhash.xxh3_128_digest(t[i : i + span]) for t, n in zip(texts, counts) for i in range(n)]
            columns = [np.repeat(batch.column(c).to_numpy(), counts) for c in ("anchor", "content", "copies")]
            places = np.concatenate([np.arange(n) for n in counts])
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(places), pa.array(digests, pa.binary())],
                ["anchor", "content", "copies", "at", "window"],
            )

    return run


def repeated_windows(fragments: DataFrame, span: int) -> DataFrame:
    """Windows that occur more than once in distinct fragments (``anchor``, ``content``,
    ``bytes``, ``copies``), as runs ``f`` within their fragments.

    Windows meet by their 128-bit digest and are counted before they are shuffled, so no
    task holds all fragments of an anchor.
    """
    windows = fragments.select("anchor", "content", "copies", "bytes").mapInArrow(
        _digest_windows(span), "anchor long, content long, copies long, at long, window binary"
    )
    repeated = windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    found = on_spread_key(windows, repeated, "window").select("anchor", "content", "at").distinct()
    in_order = Window.partitionBy("anchor", "content").orderBy("at")
    runs = found.withColumn("run", F.col("at") - F.row_number().over(in_order)).groupBy("anchor", "content", "run")
    runs = runs.agg(F.min("at").alias("first"), F.count("*").alias("windows"))
    return runs.select(F.struct("anchor", "content", "first", "windows").alias("f"))


LEVEL = (
    "shard long, text binary, starts array<long>, anchors array<long>, contents array<long>, suffixes array<long>,"
    " found array<struct<anchor: long, content: long, first: long, windows: long>>"
)
_FOUND = pa.list_(pa.struct([(n, pa.int64()) for n in ("anchor", "content", "first", "windows")]))


class SuffixArrays:
    """Suffix arrays of one shard: the task side of the index."""

    def __init__(self, span: int):
        self.span = span

    def _windows(self, level: dict) -> np.ndarray:
        """The indexed windows, in order."""
        data = np.frombuffer(level["text"], np.uint8)
        if len(data) < self.span:
            return np.array([], f"S{self.span}")
        views = np.lib.stride_tricks.sliding_window_view(data, self.span)
        return np.ascontiguousarray(views[level["suffixes"]]).view(f"S{self.span}").ravel()

    def _runs(self, level: dict, repeated: np.ndarray) -> list[dict]:
        """Repeated windows as runs within their fragments."""
        at = np.sort(level["suffixes"][repeated])
        owner = np.searchsorted(level["starts"], at, "right") - 1
        new = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(owner) != 0)][: len(at)])
        ends = np.r_[new[1:], len(at)]
        own = owner[new]
        columns = (level["anchors"][own], level["contents"][own], at[new] - level["starts"][own], ends - new)
        return [dict(zip(("anchor", "content", "first", "windows"), row)) for row in zip(*(c.tolist() for c in columns))]

    def _row(self, level: dict, found: list[dict], slim: bool = False) -> pa.Table:
        arrays = {n: pa.array([[] if slim else level[n]], pa.list_(pa.int64())) for n in _ARRAYS}
        text = pa.array([b"" if slim else level["text"]], pa.binary())
        return pa.table({"shard": [level["shard"]], "text": text, **arrays, "found": pa.array([found], _FOUND)})

    def build(self, batch: pa.Table) -> pa.Table:
        parts = batch.column("bytes").to_pylist()
        sizes = np.array([len(p) for p in parts])
        starts = np.cumsum(sizes) - sizes
        windows = sizes - self.span + 1
        at = np.arange(windows.sum()) + np.repeat(starts - np.cumsum(windows) + windows, windows)
        level = {"shard": batch.column("shard")[0].as_py(), "text": b"".join(parts), "starts": starts, "suffixes": at}
        level |= {"anchors": batch.column("anchor").to_numpy(), "contents": batch.column("content").to_numpy()}
        unsorted = self._windows(level)
        order = np.argsort(unsorted, kind="stable")
        level["suffixes"], ordered = at[order], unsorted[order]
        equal = ordered[1:] == ordered[:-1]
        copied = np.repeat(batch.column("copies").to_numpy() > 1, windows)[order]
        return self._row(level, self._runs(level, copied | np.r_[equal, False] | np.r_[False, equal][: len(order)]))

    def scan(self, older: pa.Table, newer: pa.Table) -> pa.Table:
        if not (len(older) and len(newer)):
            return _NOTHING
        a, b = _level(older), _level(newer)
        in_a, in_b = self._windows(a), self._windows(b)
        found = self._runs(a, _held(in_a, in_b)) + self._runs(b, _held(in_b, in_a))
        return self._row(a, found, slim=True)

    def merge(self, older: pa.Table, newer: pa.Table) -> pa.Table:
        if not (len(older) and len(newer)):
            return older if len(older) else newer
        a, b = _level(older), _level(newer)
        shift = len(a["text"])
        place = np.searchsorted(self._windows(a), self._windows(b), "right")
        merged = {n: np.concatenate((a[n], b[n])) for n in ("anchors", "contents")}
        merged |= {"shard": a["shard"], "text": a["text"] + b["text"]}
        merged |= {"starts": np.concatenate((a["starts"], b["starts"] + shift))}
        merged |= {"suffixes": np.insert(a["suffixes"], place, b["suffixes"] + shift)}
        return self._row(merged, [])


class SuffixIndex:
    """Levels of suffix arrays over fragments, one row per shard and level.

    Each level is a stored table of ``LEVEL``; ``found`` lists the windows that repeated
    when the row was written.
    """

    def __init__(self, span: int, shards: int):
        self.arrays, self.shards = SuffixArrays(span), shards
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, batch: DataFrame) -> list[DataFrame]:
        """Index distinct fragments (``anchor``, ``content``, ``bytes``, ``copies``).

        Returns tables with the repeated windows (``found``) within the batch, and
        between it and each level, on both sides.
        """
        arrays = self.arrays
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer), (_, older) = self.levels.pop(), self.levels.pop()
            merged = older.groupBy("shard").cogroup(newer.groupBy("shard")).applyInArrow(lambda a, b: arrays.merge(a, b), LEVEL)
            self.levels.append((2 * size, staged(merged, "suffix-level")))
        sharded = batch.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(self.shards)))
        new = staged(sharded.groupBy("shard").applyInArrow(lambda new: arrays.build(new), LEVEL), "suffix-level")
        scans = [
            level.groupBy("shard").cogroup(new.groupBy("shard")).applyInArrow(lambda a, b: arrays.scan(a, b), LEVEL)
            for _, level in self.levels
        ]
        self.levels.append((1, new))
        return [new, *scans]

_ARRAYS = ("starts", "anchors", "contents", "suffixes")
_NOTHING = pa.table(
    {"shard": pa.array([], pa.int64()), "text": pa.array([], pa.binary())}
    | {n: pa.array([], pa.list_(pa.int64())) for n in _ARRAYS}
    | {"found": pa.array([], _FOUND)}
)


def _level(table: pa.Table) -> dict:
    arrays = {n: table.column(n).combine_chunks().flatten().to_numpy() for n in _ARRAYS}
    return {"shard": table.column("shard")[0].as_py(), "text": table.column("text")[0].as_py()} | arrays


def _held(needles: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which needles are in an ordered array."""
    place = np.minimum(np.searchsorted(ordered, needles), max(0, len(ordered) - 1))
    return ordered[place] == needles if len(ordered) else np.zeros(len(needles), bool)


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``data`` without the given (start, end) spans, and how many runs they form."""
    kept, at, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, data[at:]]), runs


def _remove(span: int, keep_text: bool):
    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans"))):
                data = (text.as_py() or "").encode()
                found = [(s["first"], s["first"] + s["windows"] + span - 1) for s in spans.as_py() or ()]
                kept, runs = remove_spans(data, found)
                digest = hashlib.sha256(kept).hexdigest()
                rows.append((doc_id.as_py(), len(data), len(data) - len(kept), runs, digest, kept if keep_text else None))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 6, kinds)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return run


def remove_repeats(
    docs: DataFrame,
    span: int = 400,
    batches: int = 3,
    keep_text: bool = False,
    crowd: int = FRAGMENTS_PER_SHARD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte that a string of ``span`` bytes covers which starts anywhere else.

    Matches may overlap and lie in one document, never across documents. Every input row
    gives one row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` and, with ``keep_text``, the remaining bytes as ``kept``. A null
    text counts as empty. Repeated rows repeat each other's text. ``batches`` is the number
    of parts in which the corpus is added to the index, and an anchor that occurs more than
    ``crowd`` times is left to ``repeated_windows``; the result doesn't depend on either.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("doc_key", F.xxhash64("doc_id", "text"))
    marks = rows.select("doc_key", "text").mapInArrow(
        _mark(span), "doc_key long, first long, windows long, times long, anchor long, content long"
    )
    marks = marks.withColumns({n: F.col(n).cast("int") for n in ("first", "windows", "times")})
    recurring = (
        marks.groupBy("anchor")
        .agg(F.sum("times").alias("n"), (F.min("content") != F.max("content")).alias("varied"))
        .where("n > 1")
        .select("anchor", "varied", (F.col("n") > crowd).alias("crowded"))
    )
    shared = on_spread_key(marks, recurring, "anchor")
    per_document = shared.groupBy("doc_key").agg(
        F.collect_list(F.struct("first", "windows", "times", "anchor", "content", "varied", "crowded")).alias("marks")
    )
    untouched = F.col("marks").isNull()
    texts = rows.join(per_document, "doc_key", "left").select(
        "doc_key",
        "doc_id",
        F.when(~untouched, F.col("text")).alias("text"),
        "marks",
        F.when(untouched, F.sha2(F.coalesce("text", F.lit("")), 256)).alias("sha256"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )
    texts = staged(texts, "repeat-candidates")
    candidates = texts.where("marks is not null")
    pieces = candidates.select("text", "marks").mapInArrow(
        _cut_fragments(span), "anchor long, content long, times int, crowded boolean, bytes binary"
    )
    pieces = pieces.groupBy("anchor", "content", "crowded", "bytes").agg(F.sum("times").alias("copies"))
    pieces = staged(pieces, "fragments")
    crowded, pieces = pieces.where("crowded"), pieces.where("not crowded")
    index = SuffixIndex(span, max(1, pieces.count() // FRAGMENTS_PER_SHARD))
    found = []
    for number in range(batches):
        found += index.add(pieces.where(F.pmod(F.xxhash64("content"), F.lit(batches)) == number))
    repeats = found[0].select("found")
    for table in found[1:]:
        repeats = repeats.union(table.select("found"))
    repeats = (
        repeats.select(F.explode("found").alias("f"))
        .union(repeated_windows(crowded, span))
        .groupBy("f.anchor", "f.content")
        .agg(F.collect_set(F.struct("f.first", "f.windows")).alias("runs"))
    )
    every = candidates.select("doc_key", F.explode("marks").alias("m")).select("doc_key", "m.*").distinct()
    inner = (
        every.where("varied")
        .join(repeats, ["anchor", "content"])
        .select("doc_key", "first", F.explode("runs").alias("run"))
        .select("doc_key", (F.col("first") + F.col("run.first")).alias("first"), F.col("run.windows").alias("windows"))
    )
    spans = every.where("not varied or times > 1").select(
        "doc_key", F.col("first").cast("long"), (F.col("windows") * F.col("times")).cast("long").alias("windows")
    )
    spans = spans.union(inner).groupBy("doc_key").agg(F.collect_list(F.struct("first", "windows")).alias("spans"))
    cut = candidates.select("doc_key", "doc_id", "text").join(spans, "doc_key", "left")
    cut = cut.select("doc_id", "text", "spans").mapInArrow(
        _remove(span, keep_text),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
    )
    zero = F.lit(0).cast("long")
    whole = texts.where("marks is null").select("doc_id", "n_bytes", zero, zero, "sha256", F.lit(None).cast("binary"))
    if keep_text:
        originals = rows.join(per_document, "doc_key", "left_anti")
        whole = originals.select(
            "doc_id",
            F.coalesce(F.octet_length("text"), zero).cast("long"),
            zero,
            zero,
            F.sha2(F.coalesce("text", F.lit("")), 256),
            F.coalesce("text", F.lit("")).cast("binary"),
        )
    result = cut.union(whole)
    return result if keep_text else result.drop("kept")
