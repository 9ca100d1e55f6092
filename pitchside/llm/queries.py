"""The operators applied to whole tables of a folder, with digests of their results per row."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import alignment, byte_bpe, chat, chat_repair, lattice_lm, license_scan, ngram_join, packing, quality_model, quality_rules, substring_dedup, token_files
from pitchside.llm.graphs import stored
from pitchside.session import fresh_dir

#: The id that closes a document in encoded text.
END_ID = 1


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder.  Workers on machines that see this package's folder can import it from there."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document belongs to the part that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 1, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by a network trained on the labelled documents not held out."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    net = quality_model.train(docs.filter(~held_out(F.col("doc_id"), 3)), table(spark, root, "labels"))
    scored = quality_model.add_score(docs, net)
    return scored.select("doc_id", held_out(F.col("doc_id"), 3).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to token files and list each document's place and checksum as read back."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), path, END_ID, fold=True)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def rule_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy for every document."""
    entries = quality_rules.ledger(table(spark, root, "documents"))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~quality_rules.passes(F.col("failed"), "base")).alias("base_failed"),
                          quality_rules.passes(F.col("failed"), "v1").alias("kept"), "failed")


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids, and give digests of both."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    both = byte_bpe.decode(byte_bpe.encode(table(spark, root, "documents"), ranks), ranks)
    return both.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and list the pieces with their checksums."""
    sequences = packing.pack(table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), END_ID)
    pieces = sequences.select("sequence_id", "ids", F.explode("pieces").alias("p"))
    part = F.substring("ids", F.col("p.offset") * 4 + 1, F.col("p.length") * 4)
    return pieces.select("p.doc_id", "p.start", F.col("p.length").cast("long").alias("length"), F.crc32(part).alias("ids_crc32"), "p.doc_tokens",
                         "sequence_id", F.col("p.offset").cast("long").alias("offset"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    kept = substring_dedup.remove_repeats(table(spark, root, "documents"), 50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document by a model of the documents not held out."""
    out = held_out(F.col("doc_id"), 5)
    scored = lattice_lm.score(table(spark, root, "documents"), ~out, tokenizer_path("byte_bpe_50k.tiktoken"))
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return ngram_join.similar_documents(table(spark, root, "documents"), size=4, percent=85)


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Groups and links of two tokenizers' ids in every document, rated by how many documents have each link."""
    aligned = alignment.align(table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = alignment.add_counts(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def repaired_conversations(messages: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the mended messages of every conversation."""
    found = stored(chat_repair.find_faults(messages), "message-faults")
    plans = stored(chat_repair.plan_repairs(found), "repair-plans")
    line = F.struct("seq", F.concat("role", F.lit(":"), "text").alias("line"))
    told = (chat_repair.apply_repairs(found, plans).groupBy(F.col("conv_id").alias("told_id"))
            .agg(F.sha2(F.array_join(F.array_sort(F.collect_list(line)).getField("line"), "\n"), 256).alias("sha256")))
    digest = F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    return plans.join(told, F.col("conv_id").eqNullSafe(F.col("told_id")), "left").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", digest)


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Digests of every conversation of an event log, as read back from its rendered form."""
    rendered = chat.render(chat.fold_events(events))
    turns = chat.read_turns(F.col("formatted"))
    loss = chat.read_loss_text(F.col("formatted"), F.col("loss_spans"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return rendered.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
                           F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in every document; the score is the share of words that belong to a detection."""
    found = license_scan.scan(table(spark, root, "documents"))
    starts, named = F.transform("phrases", lambda s: s["start"]), F.transform("phrases", lambda s: s["label"])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    score = F.when(F.col("n_words") > 0, license_scan.covered_words(F.col("licenses")) / F.col("n_words")).otherwise(0.0)
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
                        listed(named).alias("base_labels"), listed(F.concat(named, F.transform("licenses", lambda s: s["label"]))).alias("labels"), score.cast("double").alias("score"))
