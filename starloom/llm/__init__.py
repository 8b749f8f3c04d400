"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``starloom.llm.jobs`` applies them to a
folder of Parquet tables.
"""
