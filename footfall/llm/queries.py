"""Whole-table jobs of the training-data operators, each `job(spark, tables_folder) -> DataFrame`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    bpe, language, licenses, line_dedup, near_copies, near_vectors, packing, pieces, resampling, secrets, top_scores,
    toxicity, whitening)
from footfall.sources.tables import read_table


def repeated_line_removal(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its lines, how many repeat a document with a smaller id, and a digest of the rest."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its number of tokens, and digests of the token ids and of the text decoded from them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return bpe.round_trip(docs).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its number of SentencePiece ids, and digests of the ids and of the text decoded from them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return pieces.round_trip(docs).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: one row per piece of a document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, length=1024, with_ids=False).drop("ids")


def near_copy_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every vector with its number of near copies (cosine 0.9 or more) and the group that they form."""
    return near_vectors.near_vector_links(read_table(spark, base, "embeddings").select("vec_id", "embedding"))


def near_copy_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its number of near copies (Jaccard 0.8 or more on runs of five words) and their group."""
    return near_copies.near_copy_links(read_table(spark, base, "documents").select("doc_id", "text"))


def best_matching_vectors(spark: SparkSession, base: str) -> DataFrame:
    """For every 50th vector, the five other vectors with the highest integer inner product."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    return top_scores.top_scores(vectors, F.col("vec_id") % 50 == 0, k=5)


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels takes no part in the fit and is marked as held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scorer = toxicity.fit_scorer(docs, read_table(spark, base, "labels").filter(~held_out))
    return toxicity.score_texts(docs, scorer).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language; a quarter of the documents takes no part in the fit and is marked as held out."""
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(docs.filter(~held_out), F.col("lang"))
    return language.name_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))


def license_statements(spark: SparkSession, base: str) -> DataFrame:
    """Per document: where fixed licence phrases stand, and the labels of all licence wording found.

    The score is the largest share of a template that is in the text, 0 without any.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = licenses.find_licenses(docs, licenses.PHRASES | licenses.TEMPLATES)
    phrases = F.filter("licenses", lambda m: m["template"].isin(list(licenses.PHRASES)))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").cast("long").alias("first_word"),
        F.array_max("phrases.first").cast("long").alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.share"), F.lit(0.0)).alias("score"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many secrets of each fixed pattern it has, a digest of them, and all spans found."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit_field(docs))
    fixed = F.filter("secrets", lambda s: s["kind"] != secrets.TAGGED)

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(kind) for kind in secrets.PATTERNS),
                        F.sha2(secrets.span_list(fixed), 256).alias("base_sha256"),
                        secrets.span_list(F.col("secrets")).alias("spans"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every vector along the 16 strongest components of all different vectors, in units of their deviations."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    return whitening.whiten(vectors).withColumn("deviation", F.col("deviation").cast("long"))


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the quarter drawn by it."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return resampling.resample(docs, read_table(spark, base, "benchmark").select("text")).select(
        "doc_id", "n_features", "weight", "score", "rank")
