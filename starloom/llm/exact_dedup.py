"""Exact deduplication of documents by content-defined chunk recipes.

A text is cut where its own bytes say so, each distinct chunk gets one identifier, and
texts are equal when their ordered identifier lists are. Only digests and identifiers
are shuffled; texts are read once and never move.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import on_spread_key, staged

MIN_CHUNK, MEAN_CHUNK, MAX_CHUNK = 1024, 4096, 32768
_MIX = np.uint64(0x9E3779B97F4A7C15)


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``; a cut depends only on the eight bytes before it
    and on the distance to the cut before."""
    if len(data) <= MIN_CHUNK:
        return [len(data)]
    words = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    candidates = np.flatnonzero((words * _MIX) >> np.uint64(40) < 2**24 // MEAN_CHUNK) + 8
    ends, last = [], 0
    for end in [*candidates.tolist(), len(data)]:
        while end - last > MAX_CHUNK:
            last += MAX_CHUNK
            ends.append(last)
        if end - last >= MIN_CHUNK or end == len(data) > last:
            ends.append(end)
            last = end
    return ends


def _recipes(batches):
    for batch in batches:
        digests, chunks = [], []
        for text in batch.column("text"):
            data = (text.as_py() or "").encode()
            ends = chunk_ends(data)
            digests.append(hashlib.sha256(data).hexdigest())
            chunks.append([hashlib.sha256(data[a:b]).digest() for a, b in zip([0, *ends], ends)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(digests, pa.string()), pa.array(chunks, pa.list_(pa.binary()))],
            ["doc_id", "text_sha256", "chunks"],
        )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents with identical texts; the largest id of a group stays.

    Texts are compared as they are; a null text counts as empty. Every input row gives
    one row: ``doc_id``, ``keep_id``, ``group_size`` (rows with that text), ``kept``,
    ``text_sha256``. Rows that repeat an id and its text share one answer; a null id is
    kept only if its text has no other id. Ids may be of any type that has an order. An empty
    table gives an empty result.

    A chunk's identifier is a row number given once to its SHA-256 digest and stored, so
    two different chunks never share one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    recipes = rows.mapInArrow(_recipes, f"doc_id {id_type}, text_sha256 string, chunks array<binary>")
    recipes = staged(recipes.withColumn("row", F.monotonically_increasing_id()), "recipes")
    chunks = recipes.select("row", F.posexplode("chunks").alias("place", "chunk"))
    distinct = chunks.select("chunk").distinct()
    identifiers = staged(distinct.withColumn("chunk_id", F.monotonically_increasing_id()), "chunks")
    ordered = (
        chunks.join(identifiers, "chunk")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("place", "chunk_id"))).alias("chunk_ids"))
        .select("row", F.col("chunk_ids.chunk_id").alias("recipe"))
    )
    documents = recipes.drop("chunks").join(ordered, "row").drop("row")
    groups = (
        documents.groupBy("recipe")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    return on_spread_key(documents, groups, "recipe", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )
