"""Quality rules as a short-circuit cascade.

Each rule rejects texts by a few counted figures. A sample tells what each rule
costs and how much it rejects; the rules then run in order of rejections per cost,
and a text that one rule rejects is not looked at by the next. The order changes
the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.common import let, words

#: Words in a window; a window that occurs twice in a text marks its words as repeated.
WINDOW = 8
#: Texts in the sample that sets the order of the rules, and the longest of them in characters.
SAMPLE_ROWS = 500
SAMPLE_CHARS = 20_000


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more."""
    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(pairs: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(pairs, j)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(pairs, lambda x, j: same(x, j + 1) | ((j > 0) & same(x, F.greatest(j - 1, F.lit(0))))), lambda x: x["i"]))

        steps = lambda at: F.transform(at, lambda x, j: F.least(F.coalesce(F.get(at, j + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(let(let(ordered, twice), steps), F.lit(0).cast("long"), lambda total, step: total + step)

    counted = let(windows, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(covered(found)))
    return F.when(F.size(hashes) >= WINDOW, counted).otherwise(F.lit(0).cast("long"))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda kept: (F.size(kept) - F.size(F.array_distinct(kept))).cast("long"))


def text_figures(text: Column) -> dict[str, Column]:
    """The counts that the rules use, as columns; a null text counts as empty.

    n_words; word_chars, code points in words; n_symbols, characters of
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, words in windows of eight words found twice or more;
    n_echo_words, words equal to the word before; n_capitals, upper-case letters.
    """
    text = F.coalesce(text, F.lit(""))
    return {
        "n_words": F.size(words(text)).cast("long"),
        "word_chars": F.char_length(F.array_join(words(text), "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _repeated_lines(text),
        "n_repeat_words": let(F.transform(words(text), lambda w: F.xxhash64(w)), _repeated_words),
        "n_echo_words": let(words(text), lambda w: F.size(F.filter(w, lambda x, i: (i > 0) & (x == F.get(w, F.greatest(i - 1, F.lit(0)))))).cast("long")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
    }


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for texts that fail; it gets the figures by name."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


#: The first two are the base rules: too short, or largely repeating itself.
BASE_RULES = (
    Rule("few_words", lambda f: f["n_words"] < 20),
    Rule("repeated_passages", lambda f: 100 * f["n_repeat_words"] > 30 * f["n_words"]),
)
RULES = BASE_RULES + (
    Rule("symbols", lambda f: 10 * f["n_symbols"] > f["n_words"]),
    Rule("capitals", lambda f: 2 * f["n_capitals"] > f["word_chars"]),
    Rule("echoed_words", lambda f: 5 * f["n_echo_words"] > f["n_words"]),
    Rule("word_length", lambda f: (f["word_chars"] > 20 * f["n_words"]) | (f["word_chars"] < 2 * f["n_words"])),
)


def order_rules(docs: DataFrame, text_col: str, rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """The rules by rejections per second on a sample, highest first.

    The sample has at most ``SAMPLE_ROWS`` texts of at most ``SAMPLE_CHARS``
    characters, so it is bounded. Without any such text the given order stays.
    """
    spark = docs.sparkSession
    text = F.col(text_col)
    rows = docs.where(F.char_length(text) <= SAMPLE_CHARS).select(text.alias("text")).take(SAMPLE_ROWS)
    if not rows:
        return list(rules)
    sample = spark.createDataFrame([(r[0],) for r in rows], "text string").cache()
    figures = text_figures(F.col("text"))

    def measured(rule: Rule) -> float:
        job = sample.agg(F.avg(rule.rejects(figures).cast("int")))
        job.first()  # compiles the plan, so that the timed run only computes
        began = time.perf_counter()
        rejected = job.first()[0]
        return rejected / (time.perf_counter() - began)

    gain = {rule.name: measured(rule) for rule in rules}
    sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def first_rejection(rules: list[Rule], figures: Mapping[str, Column]) -> Column:
    """The name of the first rule that rejects a text, null if none does. Later rules are not computed."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule.rejects(figures), F.lit(rule.name))
    return verdict.otherwise(F.lit(None).cast("string"))


def apply_rules(docs: DataFrame, text_col: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``rejected_by``: the rule that rejects the text, null for texts to keep.

    An input column ``rejected_by`` is replaced. Null and empty texts have no words
    and are rejected. Repeated rows get the same verdict; an empty table stays empty.
    """
    ordered = order_rules(docs, text_col, rules)
    return docs.withColumn("rejected_by", first_rejection(ordered, text_figures(F.col(text_col))))


def accepted(docs: DataFrame, text_col: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects, with all their columns, whatever these are called."""
    ordered = order_rules(docs, text_col, rules)
    return docs.where(first_rejection(ordered, text_figures(F.col(text_col))).isNull())
