"""Tables inside documents: stack every table of every page of every file into rows.

Files are read with Spark's ``binaryFile`` source, one file per row, and decoded on the
executors with ``mapInPandas`` by a caller-supplied extractor that turns the bytes of
one document into ``(page_no, pandas.DataFrame)`` pairs. Tables are aligned to the
requested columns by name (absent columns are NULL, extra ones are dropped), every cell
is text, and each row carries its document name and page number. Work scales with the
number of files; one document is decoded by one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

Extractor = Callable[[bytes], Iterable[tuple[int, "object"]]]

CARD_COLUMNS = ("card_number", "expiry_date", "card_provider", "date_payment_confirmed")


def pdf_table_extractor() -> Extractor:
    """Extractor for PDF files using ``pdfplumber`` when it is installed."""
    try:
        import pdfplumber
    except ImportError as exc:
        raise ImportError("reading PDF tables needs the pdfplumber package") from exc

    def extract(content: bytes):
        import io

        import pandas as pd

        with pdfplumber.open(io.BytesIO(content)) as pdf:
            for page_no, page in enumerate(pdf.pages, start=1):
                for table in page.extract_tables():
                    if table:
                        yield page_no, pd.DataFrame(table[1:], columns=table[0])

    return extract


def read_document_tables(
    spark: SparkSession,
    path: str,
    extractor: Extractor,
    columns: Sequence[str] = CARD_COLUMNS,
    glob: str = "*.pdf",
    document_name: Callable[[str], str] | None = None,
) -> DataFrame:
    """Rows of all tables in the documents under ``path`` (``columns``, ``source_doc``, ``page_no``)."""
    cols = list(columns)
    schema = StructType(
        [StructField(c, StringType()) for c in cols]
        + [StructField("source_doc", StringType()), StructField("page_no", IntegerType())]
    )
    name_of = document_name or (lambda p: p.rstrip("/").rsplit("/", 1)[-1])

    def decode(batches):
        import pandas as pd

        for batch in batches:
            frames = []
            for file_path, content in zip(batch["path"], batch["content"]):
                doc = name_of(file_path)
                for page_no, table in extractor(bytes(content)):
                    aligned = pd.DataFrame(
                        {
                            c: table[c].astype("string").to_numpy() if c in table.columns else None
                            for c in cols
                        },
                        index=range(len(table)),
                    )
                    aligned = aligned.astype(object).where(aligned.notna(), None)
                    aligned["source_doc"] = doc
                    aligned["page_no"] = int(page_no)
                    frames.append(aligned)
            if frames:
                yield pd.concat(frames, ignore_index=True)
            else:
                yield pd.DataFrame({f.name: [] for f in schema.fields})

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    return files.mapInPandas(decode, schema)
