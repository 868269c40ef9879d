"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame.  ``run``
writes every stage's result as Parquet in the shared checkpoint folder and
reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.decontamination import drop_contaminated
from reelframe.llm.near_duplicates import drop_near_duplicates
from reelframe.llm.packing import default_tokenizer, packed_documents
from reelframe.llm.quality_classifier import graded
from reelframe.llm.repeated_passages import remove_repeated_passages
from reelframe.llm.storage import saved
from reelframe.sources.tables import load


def carried(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with the whole row in ``document``, so that no other column can clash with an operator's."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Null and empty texts are graded like texts without words; repeated rows
    get the same grade.
    """
    return graded(carried(docs), load(spark, folder, "labels")).filter("keep").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages repeated from others; those with nothing left go.

    Null and empty texts stay as they are.  Rows that repeat both id and text
    count as one document and stay alike.
    """
    cut = remove_repeated_passages(carried(docs)).filter("removed_lines = 0 or trim(text) != ''")
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("removed_lines") == 0, F.col("document.n_chars")).otherwise(F.length("text").cast("long"))
    return cut.select(*[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group; repeated rows are one group, and rows without words all stay."""
    return drop_near_duplicates(carried(docs)).select("document.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage; null and empty texts hold none."""
    return drop_contaminated(carried(docs), load(spark, folder, "benchmark")).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' place in sequences of 1024 tokens; a null or empty text takes up one token, its end."""
    return packed_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_passages),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
