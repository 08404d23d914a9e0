"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every rule bounds one measure of a document. The measures are ratios over the whole text
(word length, symbols, stop words, repeated lines, repeated passages), computed with
built-in functions on the row itself, so the filter needs no shuffle and no user function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsettle.llm.text import repeated_rows, whole_rows, words_of

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from has he in is it its of on or that the this to was were will with "
    "auf das dem den der des die ein eine er es für im in ist mit nicht sich sie und von zu "
    "au avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "al como con de del el en es la las lo los no o para por que se su un una y"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep documents whose ``measure`` lies in [least, most]; shorter than ``from_words``
    words, the measure says too little and the rule does not apply."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


RULES = (
    Rule("mean_word_chars", least=2, most=20),
    Rule("symbols_per_word", most=0.3),
    Rule("marked_word_share", most=0.5),
    Rule("repeated_line_share", most=0.5),
    Rule("stop_word_share", least=0.02, from_words=100),
)


def _count(array: Column, keep) -> Column:
    return F.size(F.filter(array, keep)).cast("long")


def _same_window(x: Column, other: Column) -> Column:
    return F.coalesce(F.get("placed", other)["w"] == x["w"], F.lit(False))


def with_measures(rows: DataFrame, text: Column) -> DataFrame:
    """Add the counts and ratios that rules can name to ``rows``."""
    rows = rows.select("*", F.coalesce(text, F.lit("")).alias("text_"))
    rows = rows.select(
        "*",
        words_of(F.col("text_")).alias("words"),
        F.filter(F.split("text_", "\n"), lambda line: line.rlike("[^ \\t-\\r]")).alias("lines"),
    )
    n = F.size("words")
    windows = F.transform(
        F.sequence(F.lit(1), n - (WINDOW - 1)), lambda i: F.array_join(F.slice("words", i, WINDOW), " ")
    )
    rows = rows.select("*", F.when(n >= WINDOW, windows).otherwise(F.array().cast("array<string>")).alias("windows"))
    # Sorting brings equal windows together; most texts repeat none and skip the sort.
    placed = F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    rows = rows.select(
        "*",
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed).alias("placed"),
    )
    repeated = F.filter("placed", lambda x, k: _same_window(x, k - 1) | _same_window(x, k + 1))
    rows = rows.select("*", F.array_sort(F.transform(repeated, lambda x: x["i"])).alias("starts"))
    # Each repeated window adds the words up to the next repeated window, five at most.
    added = F.transform("starts", lambda s, k: F.least(F.coalesce(F.get("starts", k + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
    rows = rows.select(
        "*",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text_") - F.length(F.regexp_replace("text_", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(added, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        _count(F.col("words"), lambda w: F.lower(w).isin(STOP_WORDS)).alias("n_stop_words"),
        _count(F.col("words"), lambda w: w.rlike("[!#*$%&|<>]{2}$|^[|]$")).alias("n_marked_words"),
    )

    def per_word(count: str) -> Column:
        return F.col(count) / F.greatest("n_words", F.lit(1))

    return rows.select(
        "*",
        per_word("word_chars").alias("mean_word_chars"),
        per_word("n_symbols").alias("symbols_per_word"),
        per_word("n_marked_words").alias("marked_word_share"),
        per_word("n_stop_words").alias("stop_word_share"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("repeated_line_share"),
    )


def passes(rules: tuple[Rule, ...]) -> Column:
    """One boolean expression for a table of rules over the measures."""
    verdict = F.lit(True)
    for rule in rules:
        value, holds = F.col(rule.measure), F.lit(True)
        if rule.least is not None:
            holds = holds & (value >= rule.least)
        if rule.most is not None:
            holds = holds & (value <= rule.most)
        verdict = verdict & ((F.col("n_words") < rule.from_words) | holds)
    return verdict


def base_failed() -> Column:
    """True for documents with too few words or too many of them in repeated windows.

    The counts are compared as whole numbers, so that no rounding decides at the limit.
    """
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def assess(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and verdict per document, one row for each row of ``docs``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and the ratios. Null text counts as empty and fails; repeated rows and
    null ids are judged like any others; other columns of ``docs`` are ignored.
    """
    rows = with_measures(docs.select("doc_id", "text"), F.col("text"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & passes(rules)).alias("kept"),
        "mean_word_chars", "symbols_per_word", "marked_word_share", "stop_word_share", "repeated_line_share",
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    Null and empty texts have too few words to pass. Repeated rows stay or go together, and an
    empty table stays empty.
    """
    rows = with_measures(whole_rows(docs), F.col("row.text"))
    return repeated_rows(rows, (~base_failed() & passes(rules)).cast("int"))
