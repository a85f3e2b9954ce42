"""Prepares a training set from raw documents.

Each stage takes what its predecessor kept and returns it with the columns of
``documents``; the last one writes token ids and returns where each document lies.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complake.llm import decontaminate, language, mixing, simhash, tokens
from complake.llm.jobs import tokenizer_file
from complake.llm.storage import Workspace

#: A document is kept if one language has at least this share of its letters.
LEAST_SHARE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a recognised language, and name it where ``lang`` is null.

    Rejected are texts that are null or have no letter, and mixtures in which no language
    has half of the letters.
    """
    found = language.language_of(language.fit(docs.select("text", "lang")), F.col("row.text"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row")).select("row", found.alias("found"))
    kept = rows.where((F.col("found.lang_pred") != language.NO_LANGUAGE) & (F.col("found.score") >= LEAST_SHARE))
    return kept.select(*(F.coalesce("row.lang", "found.lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c)
                         for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest ``doc_id``.

    Among different texts with that ``doc_id`` a hash of the text decides.  Documents without
    a ``doc_id`` come last in their group, and stay if they have no near copy.
    """
    missing = F.col("doc_id").isNull()
    key = F.struct(missing.alias("missing"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("text")).alias("row_key")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), key)  # whatever other columns are called
    groups = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "row.text"), width=3, radius=3)
    keys = groups.groupBy(F.col("doc_id").alias("row_key")).agg(
        F.max(F.expr("doc_id = component_id")).alias("first"), F.count(F.lit(1)).alias("rows"))
    # Most documents are the only ones of their group and key.  The others are listed by key, so that few whole texts move.
    others = Workspace(spark, "near-copies").save(keys.where("not first or rows > 1"), "others")
    repeated = keyed.join(others.where("first"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return keyed.join(others, "row_key", "left_anti").union(repeated).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, in random order."""
    return mixing.mix(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids in the mixed order and return each document's place in them."""
    path = f"{Workspace(spark, 'corpus').folder}/tokens"
    tokens.write_tokens(docs, tokenizer_file(), path, sort=False)
    return tokens.read_documents(spark.read.schema(tokens.SHARDS).parquet(path))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
