"""The labelled review corpus: one document per text file of the pos and neg folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsense.functions.fields import encode_label

# /corpus/SPLIT/LABEL/NAME with NAME directly in the folder, ending .txt, not hidden.
DOCUMENT_PATH = r"^/corpus/(train|test)/(pos|neg)/([^/]+)$"


def corpus_documents(files: DataFrame) -> DataFrame:
    """``path, split, label, y, text`` for every corpus document.

    ``y`` is 0 for label 'neg' and 1 otherwise.  Empty texts are documents; a
    text stored under two paths is two documents.  Other files are ignored.
    """
    name = F.regexp_extract("path", DOCUMENT_PATH, 3)
    docs = files.where(F.col("path").rlike(DOCUMENT_PATH) & name.endswith(".txt") & ~name.startswith("."))
    label = F.regexp_extract("path", DOCUMENT_PATH, 2)
    return docs.select(
        "path",
        F.regexp_extract("path", DOCUMENT_PATH, 1).alias("split"),
        label.alias("label"),
        encode_label(label).alias("y"),
        "text",
    )


def corpus_duplicates(documents: DataFrame) -> DataFrame:
    """Texts held by two or more documents, with how many labels and splits they span."""
    return (documents.groupBy("text")
            .agg(F.count(F.lit(1)).alias("docs"),
                 F.count_distinct("label").alias("labels"),
                 F.count_distinct("split").alias("splits"))
            .where(F.col("docs") >= 2))
