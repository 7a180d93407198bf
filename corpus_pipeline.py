"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that the one before
it kept, and returns a DataFrame; ``run`` writes each stage's result and reads it again.
All but the last return the columns of ``documents``. Rows without a ``doc_id`` can't be
followed from stage to stage and go in the first stage that decides by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipwise.llm import bpe, language, leaks, simhash, toxicity
from shipwise.session import save
from shipwise.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no language, such as those without letters. Mixed ones stay."""
    found = language.identify_languages(docs, language.learn_languages(docs), beside="_language")
    return found.where("doc_id is not null and _language.lang_pred <> 'und'").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are more likely toxic than not."""
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.tag_toxicity(docs, model, beside="_toxicity").where("_toxicity.score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of
    equal rows."""
    groups = save(simhash.near_duplicates(docs, shingle_words=3, max_distance=2), "near_duplicates")
    kept = docs.where("doc_id is not null").join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    # Few ids occur twice, if any: only their rows are compared.
    repeated = save(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    twice = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(twice)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Up to four words stand together by chance,
    so such short items don't count."""
    found = save(leaks.find_leaks(docs, read_table(spark, tables_dir, "benchmark"), min_words=5).select("doc_id"), "benchmark_leaks")
    return docs.where("doc_id is not null").join(found, "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every remaining document, packed as 32-bit integers."""
    return bpe.encode_texts(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
