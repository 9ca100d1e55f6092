"""Clean and pack a document table for training a language model.

Every stage takes all documents that the one before it kept.  The stages between the first and the
last return documents in their original columns, so each can be left out or run by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import ngram_join, packing, quality_model, quality_rules, substring_dedup
from pitchside.llm.graphs import stored
from pitchside.llm.queries import END_ID, held_out, table, tokenizer_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on the labelled ones, rejects."""
    net = quality_model.train(docs.filter(~held_out(F.col("doc_id"), 3)), table(spark, sf_dir, "labels"))
    scored = quality_model.add_score(docs, net, "_quality_score")
    return scored.filter("_quality_score >= 0.5").select(*docs.columns)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule; short ones may stay, since packing has room for them."""
    return quality_rules.apply_policy(docs, "v1-any-length")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and all rows without an id."""
    others = ngram_join.similar_documents(docs, size=5, percent=80).filter("component_id < doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop documents left without a word.

    Documents that lose nothing keep their text as it is, white space included.
    """
    cut = substring_dedup.remove_repeats(docs, 50).filter("n_removed > 0").select("doc_id", F.col("kept").alias("_kept"))
    text = F.coalesce("_kept", "text")
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    joined = docs.join(cut, "doc_id", "left").filter(F.col("_kept").isNull() | (F.col("_kept") != ""))
    return joined.select(*[columns[c].alias(c) if c in columns else F.col(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), END_ID)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_rule_breakers),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
