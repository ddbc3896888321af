"""From raw documents to packed training sequences.

Five stages, each over all documents that the one before it kept: texts in no known language
go; lines that an earlier document holds go; of near copies one document stays; secrets are
masked; and what is left is tokenized and packed. Each stage's result is written to shared
storage and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import language, line_dedup, near_copies, packing, secrets
from footfall.sources.staging import run_folder
from footfall.sources.tables import read_table

USED = ("doc_id", "text", "lang", "n_chars")


def changed(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`docs` after a change to columns in `USED`; the others can't clash with those that the change adds."""
    names = {c: c if c in USED else f"_{i}_of_documents" for i, c in enumerate(docs.columns)}
    return change(docs.withColumnsRenamed(names)).select(*(F.col(new).alias(old) for old, new in names.items()))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; a missing `lang` is filled in."""
    model = language.fit_languages(docs, F.col("lang"))
    return changed(docs, lambda d: language.name_languages(d, model).filter("NOT rejected")
                   .withColumn("lang", F.coalesce("lang", "language")))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines of earlier ones; those with no word left go."""
    return changed(docs, lambda d: line_dedup.dedup_lines(d).filter(r"n_dropped = 0 OR text RLIKE '[\\p{L}\\p{N}]'")
                   .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id."""
    return docs.join(near_copies.near_copy_links(docs).filter("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in them masked."""
    field = secrets.fit_field(docs)
    return changed(docs, lambda d: secrets.mask_secrets(d, field)
                   .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the training sequences, with their token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("lines", new_lines),
    ("near copies", one_of_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` below `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = run_folder(spark, "corpus_pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
