"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, source_dir)``, works on all documents that the stage
before it kept, and returns a DataFrame. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import jobs
from starloom.llm.exact_dedup import exact_duplicates
from starloom.llm.language_id import UNDETERMINED, any_language_model, fit_language_model, language_of
from starloom.llm.mixing import document_rates
from starloom.llm.simhash import simhash_duplicates
from starloom.llm.tables import on_spread_key, staged

ROW, COPY = "__row_key__", "__copy__"  # names that no column of the documents has


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Rows with a key each, since ids may be missing or occur more than once.

    Rows of Parquet files have one: their file and place in it. Others are stored with a number.
    """
    try:
        return docs.withColumn(ROW, F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return with_row_numbers(docs)


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """Stored rows with a number each."""
    return staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed-rows")


def one_of_each(rows: DataFrame, groups: DataFrame, chosen: Column) -> DataFrame:
    """Rows without all but the ``chosen`` one of each group; ``groups`` has ``ROW`` and ``member_of``."""
    members = staged(groups.join(rows.select(ROW, "doc_id"), ROW), "group-members")
    kept = members.groupBy("member_of").agg(chosen.alias("kept"), F.count("*").alias("n")).where("n > 1")
    dropped = on_spread_key(members, kept, "member_of").where(F.col(ROW) != F.col("kept")).select(ROW)
    return rows.join(dropped, ROW, "left_anti").drop(ROW)


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    Where no document says its language, none can be told apart, and the same texts stay.
    """
    model = fit_language_model(docs)
    model = model if model.languages else any_language_model()
    return docs.where(language_of(F.col("text"), model, docs)["lang_pred"] != UNDETERMINED)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group with identical texts: the one with the largest id."""
    rows = with_row_keys(docs)
    groups = exact_duplicates(rows, id_col=ROW).where("group_size > 1")
    groups = groups.select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("member_of"))
    return one_of_each(rows, groups, F.max_by(ROW, F.struct("doc_id", ROW)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of SimHash near-duplicates: the one with the smallest id."""
    rows = with_row_numbers(docs)
    groups = simhash_duplicates(rows, shingle_words=3, max_bits=2, id_col=ROW)
    groups = groups.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("member_of"))
    return one_of_each(rows, groups, F.min_by(ROW, F.struct(F.col("doc_id").isNull(), "doc_id", ROW)))


def mix_by_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that good text has its target share of all words."""
    rows = with_row_keys(docs)
    rates = document_rates(rows, jobs.quality_labels(spark, source_dir), jobs.QUALITY_SHARES, key_col=ROW)
    copies = rates.select(ROW, F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias(COPY))
    return rows.join(copies, ROW).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing to target weights", mix_by_quality),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = jobs.read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
