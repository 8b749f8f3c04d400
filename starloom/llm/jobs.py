"""Corpus jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds Parquet tables: ``documents`` (``doc_id``, ``text``, ``lang``),
``labels`` (``doc_id``, ``quality``, ``toxic``), ``embeddings`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.embedding_dedup import embedding_duplicates
from starloom.llm.exact_dedup import exact_duplicates
from starloom.llm.html_text import text_of
from starloom.llm.language_id import fit_language_model, language_of
from starloom.llm.line_dedup import similar_lines
from starloom.llm.mixing import document_rates
from starloom.llm.packing import pack_pieces, token_pieces
from starloom.llm.personal_data import KINDS, personal_data, span_list
from starloom.llm.simhash import simhash_duplicates
from starloom.llm.suffix_dedup import remove_repeats
from starloom.llm.toxicity import fit_toxicity_model, toxicity_of

SEQUENCE_TOKENS = 2048
QUALITY_SHARES = {"1": 0.95, "0": 0.05}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether a document falls into one of ``folds`` parts, by the checksum of its id."""
    checksum = F.crc32(F.col(id_column).cast("string").cast("binary"))
    return F.coalesce(checksum % folds == fold, F.lit(False))


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that resemble an earlier line."""
    return similar_lines(read_table(spark, source_dir, "documents"), similarity=0.8)


def embedding_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate embeddings of cosine 0.9 or more and the groups they form."""
    return embedding_duplicates(read_table(spark, source_dir, "embeddings"), min_cosine=0.9)


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", in_fold("doc_id", 5, 0))
    labels = read_table(spark, source_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity_model(docs.where("not held_out"), labels)
    judged = docs.select("doc_id", "held_out", toxicity_of(F.col("text"), model, docs).alias("found"))
    score = F.col("found.score")
    return judged.select(
        "doc_id",
        "held_out",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        F.col("found.sentences").alias("toxic_sentences"),
    )


def exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with identical texts; the one with the largest id stays."""
    return exact_duplicates(read_table(spark, source_dir, "documents"))


def simhash_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate documents by SimHash of three-word shingles within two bits."""
    return simhash_duplicates(read_table(spark, source_dir, "documents"), shingle_words=3, max_bits=2)


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", in_fold("doc_id", 4, 2))
    model = fit_language_model(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_of(F.col("text"), model, docs).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere."""
    return remove_repeats(read_table(spark, source_dir, "documents"), span=400)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visible text of every web page, with its layout."""
    pages = read_table(spark, source_dir, "pages")
    return pages.select("page_id", "url", text_of(F.col("html")).alias("text"))


def quality_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents whose quality is known; the quality is the mixing domain."""
    return read_table(spark, source_dir, "labels").select("doc_id", F.col("quality").cast("string").alias("domain"))


def mixing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often to repeat each document so that good text makes up 95% of all words."""
    docs = read_table(spark, source_dir, "documents")
    return document_rates(docs, quality_labels(spark, source_dir), QUALITY_SHARES)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    return pack_pieces(token_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS), docs.count(), SEQUENCE_TOKENS)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and places, and a digest of those in a known form."""
    found = personal_data(read_table(spark, source_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    of_kind = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    number = F.create_map(*[part for n, k in enumerate(KINDS) for part in (F.lit(k), F.lit(n))])
    every = F.array_sort(
        F.transform(F.concat("base", "added"), lambda s: F.struct(number[s["kind"]].alias("n"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    return found.select(
        "doc_id",
        *of_kind,
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(every).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )
