"""Quality rules as a ledger: every rule is evaluated once and leaves one bit and its measurements.

A policy is a named set of rules.  Applying a policy, comparing two of them or finding what one
rule removes by itself needs only the stored bits, not the texts.  Everything is made of built-in
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANK = r"[\x20\x09-\x0D]+"
_BLANKS = " \t\n\x0b\x0c\r"

#: A rule's bit is its place in this list, so new rules go to the end.  Each tells when a text fails.
RULES: list[tuple[str, Callable[[Column], Column]]] = [
    ("few_words", lambda m: m.n_words < 50),
    ("repeated_windows", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    ("symbols", lambda m: 100 * m.n_symbols > 20 * m.n_words),
    ("capitals", lambda m: 100 * m.n_capitals > 50 * m.word_chars),
    ("duplicate_lines", lambda m: 100 * m.n_dup_lines > 60 * m.n_lines),
    ("no_words", lambda m: m.n_words == 0),
]

#: Policies by version; published versions stay as they are.
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_windows"],
    "v1": ["few_words", "repeated_windows", "symbols", "capitals", "duplicate_lines"],
    "v1-any-length": ["no_words", "repeated_windows", "symbols", "capitals", "duplicate_lines"],
}


def policy_mask(version: str) -> int:
    """The bits of a policy's rules."""
    bits = {name: 1 << i for i, (name, _) in enumerate(RULES)}
    return sum(bits[name] for name in POLICIES[version])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur at least twice.

    Each window becomes its 64-bit hash and its position.  Sorting them brings equal
    windows together in n log n steps, however repetitive the text is.
    """
    def count(n: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda i: _window(words, i))
        return _let(F.sort_array(windows), lambda s: covered(F.array_sort(F.transform(F.filter(s, lambda x, k: twin(s, x, k)), lambda x: x.at))))

    def twin(s: Column, x: Column, k: Column) -> Column:
        return ((k > 0) & (F.get(s, k - 1).hash == x.hash)) | F.coalesce(F.get(s, k + 1).hash == x.hash, F.lit(False))

    def covered(positions: Column) -> Column:
        none = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).cast("long").alias("last"))
        return F.aggregate(positions, none, lambda a, p: F.struct((a.words + F.least(F.lit(3).cast("long"), p - a.last)).alias("words"), p.alias("last")), lambda a: a.words)

    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(_let(F.size(words).cast("long") - 2, count))


def _window(words: Column, i: Column) -> Column:
    at = i.cast("int")
    return F.struct(F.xxhash64(F.get(words, at), F.get(words, at + 1), F.get(words, at + 2)).alias("hash"), i.alias("at"))


def measurements(text: Column) -> Column:
    """What the rules look at, as one struct; a null text has no words."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        _repeated_words(words).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    only = lambda chars: F.length(F.regexp_replace(text, F.lit(f"[^{chars}]+"), F.lit(""))).cast("long")
    words = _let(F.filter(F.split(text, _BLANK), lambda w: w != ""), of_words)
    lines = _let(F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_BLANKS)) != ""), of_lines)
    return _let(F.struct(words.alias("w"), lines.alias("l")), lambda m: F.struct(
        m.w.n_words.alias("n_words"), m.w.word_chars.alias("word_chars"), only("#*$%&|<>").alias("n_symbols"), m.l.n_lines.alias("n_lines"),
        m.l.n_dup_lines.alias("n_dup_lines"), m.w.n_repeat_words.alias("n_repeat_words"), only("A-Z").alias("n_capitals")))


def failures(measured: Column) -> Column:
    """One bit for each failed rule."""
    bits = F.lit(0).cast("long")
    for i, (_, fails) in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(fails(measured), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")))
    return bits


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed``, the bits of the failed rules, for every row."""
    measured = docs.select("doc_id", measurements(F.col("text")).alias("m"))
    return measured.select("doc_id", "m.*", failures(F.col("m")).alias("failed"))


def passes(failed: Column, version: str) -> Column:
    """Whether a document with these failures is kept under a policy."""
    return failed.bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(entries: DataFrame, version: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that fail nothing else in the policy."""
    mask = policy_mask(version)
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                                for i, (name, _) in enumerate(RULES) if mask >> i & 1]))
    counted = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).count()
    return (counted.select("failed", "count", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("fails"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("fails_alone")))


def apply_policy(docs: DataFrame, version: str) -> DataFrame:
    """The rows of ``docs`` that a policy keeps, with their columns as they were."""
    return docs.filter(passes(failures(measurements(F.col("text"))), version))
