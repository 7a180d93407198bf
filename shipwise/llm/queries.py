"""The operators applied to the tables of a folder, with results that are easy to compare.

Each function takes ``(spark, tables_dir)`` and reads ``<tables_dir>/<table>.parquet``
whole. Texts, spans and token ids stay in the operators' own results; these jobs reduce
them to digests, scores and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.llm import bpe, context_tree, hilbert, language, leaks, licenses, phrases, shards, simhash, toxicity
from shipwise.sources.tables import read_table


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out of training."""
    scores = context_tree.score_texts(read_table(spark, tables_dir, "documents"), language.learns(7, 2))
    return scores.select("doc_id", (~language.learns(7, 2)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its group at two bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or whose notice it holds."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return hilbert.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels").where(language.learns(5, 0)))
    return toxicity.tag_toxicity(docs, model).select(
        "doc_id",
        (~language.learns(5, 0)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("spans").alias("n_toxic_words"),
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of token ids and of the text."""
    decoded = bpe.decode_tokens(bpe.encode_texts(read_table(spark, tables_dir, "documents")))
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.identify_languages(docs, language.learn_languages(docs.where(language.learns(4, 2))))
    return found.select("doc_id", (~language.learns(4, 2)).alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, exactly or with up to a fifth of their words edited."""
    return leaks.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def sharded_documents(spark: SparkSession, tables_dir: str, shard_count: int = 24) -> DataFrame:
    """All documents in random order in shards whose row counts differ by one at most.

    ``size`` is the text's length in bytes and eight more for its id.
    """
    dealt = shards.deal_rows(read_table(spark, tables_dir, "documents"), shard_count)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return dealt.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def phrase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words hold together best."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
