"""Find licenses in texts by ordered signature rules.

``license_rules.txt`` holds hundreds of patterns in three ranks: sentences of license texts, names with a
version, bare names.  A pattern runs only on texts that hold its keyword, and most texts hold none.  Where
detections overlap, one that lies inside another of the same or a stronger rank is dropped, so that
"GNU General Public License, version 2" is not also a bare "General Public License".  Everything is made of
built-in functions.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache, reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names that are counted wherever they stand, whatever else is found there.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Every match of a rule contains one of these, so texts without any are not looked at further.
HINTS = ("licen", "permission", "copyright", "redistribution", "public domain", "creative commons", "spdx", "gpl", "bsd", "apache", "the mpl", "cddl", "eupl", "cecill",
         "gfdl", "wtfpl", "cc by", "cc0", "mulan", "openrail", "openssl", "postgresql", "php software", "advertising", "misrepresented", "eric young", "png reference",
         "independent jpeg", "not evil", "me a beer", "just do what", "distributing unmodified", "proprietary and", "unauthorized copying", "under the mit", "under mit", "terms of the mit",
         "endorse or promote", "unicode terms", "datenlizenz")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPAN = "array<struct<start: int, stop: int, rank: int, label: string>>"

# A match is marked where it begins and ends; words cannot hold these characters.
_OPEN, _CLOSE = "\x01", "\x02"


@lru_cache(maxsize=1)
def load_rules() -> list[dict]:
    """All rules in their order: ``rank`` (0 is strongest), ``label``, ``keyword`` and ``pattern``.

    Besides those in the file, every label has a rule for its SPDX tag, such as ``SPDX-License-Identifier: MIT``.
    """
    rules, rank = [], -1
    for line in Path(__file__).with_name("license_rules.txt").read_text().splitlines():
        if line.startswith("["):
            rank += 1
        elif line and not line.startswith("#"):
            label, keyword, pattern = line.split(" | ", 2)
            rules.append({"rank": rank, "label": label, "keyword": keyword, "pattern": pattern})
    tagged = [{"rank": 0, "label": label, "keyword": "spdx", "pattern": "spdx license identifier " + label.replace("-", " ").replace(".", " ")}
              for label in dict.fromkeys(r["label"] for r in rules)]
    return [*tagged, *rules]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def plain_words(text: Column) -> Column:
    """The words of a text with single blanks between them, A-Z in lower case; a null text has none."""
    return F.btrim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), _BETWEEN_WORDS, " "))


def _rules_column(rules: list[dict]) -> Column:
    return F.from_json(F.lit(json.dumps(rules)), "array<struct<rank: int, label: string, keyword: string, pattern: string>>")


def _spans(plain: Column, rule: Column) -> Column:
    """Where a rule matches, by the numbers of the first and last word."""
    def places(words: Column) -> Column:
        at = lambda mark: F.filter(F.transform(words, lambda w, i: F.when(F.contains(w, F.lit(mark)), i)), lambda i: i.isNotNull())
        ends = F.arrays_zip(at(_OPEN).alias("start"), at(_CLOSE).alias("stop"))
        return F.transform(ends, lambda e: F.struct(e["start"].alias("start"), e["stop"].alias("stop"), rule["rank"].alias("rank"), rule["label"].alias("label")))

    whole_words = F.concat(F.lit("(?<![^ ])(?:"), rule["pattern"], F.lit(")(?![^ ])"))
    marked = F.regexp_replace(plain, whole_words, F.lit(f"{_OPEN}$0{_CLOSE}"))
    return F.when(F.contains(marked, F.lit(_OPEN)), _let(F.split(marked, " "), places)).otherwise(F.array().cast(_SPAN))


def detect(plain: Column, rules: list[dict]) -> Column:
    """Every match of every rule in ``plain_words``, by place."""
    possible = F.filter(_rules_column(rules), lambda r: F.contains(plain, r["keyword"]))
    return F.sort_array(F.flatten(F.transform(possible, lambda r: _spans(plain, r))))


def resolve(spans: Column, ranks: int = 3) -> Column:
    """Drop spans that lie inside another one of the same or a stronger rank; of equal ones the first stays."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["stop"]).alias("last"), s["rank"].alias("rank"), s["label"].alias("label"))))
    # For each rank, how far the spans of that rank or stronger ones have reached.
    none = F.struct(F.array_repeat(F.lit(-1), ranks).alias("reach"), F.array().cast(_SPAN).alias("kept"))

    def step(state: Column, s: Column) -> Column:
        span = F.struct(s["start"].alias("start"), (-s["last"]).alias("stop"), s["rank"].alias("rank"), s["label"].alias("label"))
        reach = F.transform(state["reach"], lambda end, rank: F.when(rank >= s["rank"], F.greatest(end, -s["last"])).otherwise(end))
        inside = F.get(state["reach"], s["rank"]) >= -s["last"]
        return F.struct(reach.alias("reach"), F.when(inside, state["kept"]).otherwise(F.concat(state["kept"], F.array(span))).alias("kept"))

    return F.aggregate(order, none, step, lambda state: state["kept"])


def covered_words(spans: Column) -> Column:
    """Words inside any of the spans, which are ordered by their start."""
    none = F.struct(F.lit(0).alias("words"), F.lit(-1).alias("reach"))
    new = lambda state, s: F.greatest(F.lit(0), s["stop"] - F.greatest(state["reach"], s["start"] - 1))
    return F.aggregate(spans, none, lambda state, s: F.struct((state["words"] + new(state, s)).alias("words"), F.greatest(state["reach"], s["stop"]).alias("reach")), lambda state: state["words"])


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases`` and ``licenses`` of every row's whole text.

    ``phrases`` are all places of ``PHRASES``, ``licenses`` the detections that are left of all rules.  Both are
    arrays of ``start`` and ``stop`` (words from 0), ``rank`` and ``label``.  A null or empty text has no words.
    """
    phrases = [{"rank": 0, "label": label, "keyword": phrase, "pattern": phrase} for label, phrase in PHRASES.items()]

    plain = F.col("plain")
    n_words = F.when(plain == "", 0).otherwise(F.length(plain) - F.length(F.replace(plain, F.lit(" "))) + 1)
    hinted = reduce(Column.__or__, [F.contains(plain, F.lit(hint)) for hint in HINTS])
    if_hinted = lambda spans: F.when(F.col("hinted"), spans).otherwise(F.array().cast(_SPAN))
    return (docs.select("doc_id", plain_words(F.col("text")).alias("plain")).select("doc_id", "plain", n_words.cast("long").alias("n_words"), hinted.alias("hinted"))
            .select("doc_id", "n_words", if_hinted(detect(plain, phrases)).alias("phrases"), if_hinted(resolve(detect(plain, load_rules()))).alias("licenses")))
