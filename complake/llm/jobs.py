"""The operations of this package as jobs over a folder of tables.

Each takes the session and the folder that holds ``documents.parquet`` and its
companions, and runs one operation over a whole table with production settings.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from complake.llm import (
    decontaminate, htmltext, language, linetemplates, mixing, neighbours, periodicity, quality, secretscan, simhash,
    similarity, tokens, whitening,
)
from complake.llm.storage import Workspace


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(parts: int) -> Column:
    """Which of ``parts`` equal shares a document belongs to, for holding rows out."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name one."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(5) == 0
    model = language.fit(docs.where(~held_out))
    found = language.language_of(model, F.col("text")).alias("found")
    return docs.select("doc_id", held_out.alias("held_out"), found).select(
        "doc_id", "held_out", "found.lang_pred", "found.score", "found.spans")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents in order, and read each document back."""
    path = f"{Workspace(spark, 'tokens').folder}/shards"
    tokens.write_tokens(_table(spark, folder, "documents"), tokenizer_file(), path)
    return tokens.read_documents(spark.read.schema(tokens.SHARDS).parquet(path))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that sources reach target weights."""
    return mixing.mix(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", htmltext.main_text_of(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_remainder(3) != 1).select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs.join(F.broadcast(quality.sample_labels(labels)), "doc_id"))
    scored = docs.select("doc_id", (_remainder(3) == 1).alias("held_out"), quality.quality_of(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, and all their places."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secretscan.secrets_in(secretscan.fit(docs), F.col("text")).alias("found"))
    known = F.filter("found", lambda s: s.kind != "model")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(k) for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return linetemplates.drop_recurring_lines(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_wording(docs: DataFrame) -> DataFrame:
    """The stretches of every document that repeat themselves at once: their number, the longest, and digests.

    Of equally long ones the first counts, then the one with the smaller period.
    """
    found = docs.select("doc_id", periodicity.repeats_of(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened parts of every embedding; deviations too large for a long are null."""
    found = whitening.whiten(_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of documents that share most of its wording."""
    return similarity.similar_documents(_table(spark, folder, "documents"))
