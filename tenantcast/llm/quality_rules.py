"""Quality measures of texts, and a cascade of rules that stops at the first rejection.

Everything runs as built-in column expressions. The order of the rules comes
from a sample: each rule's run time and share of rejected texts are measured
there, and the rules that reject most for their cost go first. The order changes
only how much work is done; a text is kept if no rule rejects it, in any order.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

# White space as the measures see it; words lie between.
GAPS = r"[\x20\x09-\x0D]+"
SAMPLE_ROWS = 1000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in windows that occur at least twice in the text."""
    def covered(codes: Column) -> Column:
        # Sorted by window, equal windows are neighbours; their places are then put
        # in order, and each adds the words that the place before did not cover.
        ranked = F.sort_array(F.transform(codes, lambda code, i: F.struct(code.alias("code"), i.alias("place"))))
        repeated = let(ranked, lambda r: F.filter(
            r, lambda x, i: (x["code"] == F.get(r, i - 1)["code"]) | (x["code"] == F.get(r, i + 1)["code"])))
        places = F.sort_array(F.transform(repeated, lambda x: x["place"]))
        steps = let(places, lambda p: F.transform(
            p, lambda x, i: F.coalesce(F.least(x - F.get(p, i - 1), F.lit(window)), F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    codes = F.transform(F.sequence(F.lit(0), F.size(words) - window),
                        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))
    return F.when(F.size(words) < window, 0).otherwise(
        let(codes, lambda c: F.when(F.size(F.array_distinct(c)) == F.size(c), 0).otherwise(covered(c))))


def text_measures(text: Column) -> Column:
    """Word, symbol, line and repetition counts of a text as one struct of longs. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    fields = {
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
    }
    from_words = let(F.array_remove(F.split(text, GAPS), ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    return F.struct(from_words.alias("words"), *[c.cast("long").alias(name) for name, c in fields.items()])


def default_rules(text: Column, measures: Column) -> dict[str, Column]:
    """Rejection rules by name: true where a text fails. They allow for any language."""
    words = measures["words"]["n_words"]
    letters = F.regexp_count(text, F.lit(r"\p{L}"))
    return {
        "symbols": measures["n_symbols"] > words,
        "word length": ~(measures["words"]["word_chars"] / words).between(2, 20),
        "repeated lines": measures["n_dup_lines"] * 2 > F.size(F.split(text, "\n")),
        "few letters": letters * 2 < measures["words"]["word_chars"],
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) * 2 > letters,
        "exclamations": F.regexp_count(text, F.lit(r"[!?]{2}")) * 4 > words,
    }


def order_rules(sample: DataFrame, rules: Mapping[str, Column], repeats: int = 2) -> list[str]:
    """Names of the rules, most rejections for their run time on ``sample`` first."""
    worth = {}
    for name, fails in rules.items():
        seconds = []
        for _ in range(repeats):
            start = time.perf_counter()
            rejected = sample.agg(F.count_if(fails)).first()[0]
            seconds.append(time.perf_counter() - start)
        worth[name] = rejected / min(seconds)
    return sorted(rules, key=lambda name: (-worth[name], name))


def apply_quality_rules(df: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text",
                        min_words: int = 50, max_repeated_percent: int = 50,
                        rules: Callable[[Column, Column], Mapping[str, Column]] = default_rules,
                        sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Measures and verdict of every row's whole text beside its ``keep`` columns.

    ``base_failed`` marks texts with fewer than ``min_words`` words or with more
    than ``max_repeated_percent`` of their words in repeated windows; the rules
    judge the others. The sample is the first rows found and decides only the
    order of the rules. Null texts count as empty. Other columns are left out.
    """
    measured = df.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("judged_text"),
                         text_measures(F.col(f"`{text}`")).alias("measures"))
    words = F.col("measures.words.n_words")
    base_failed = (words < min_words) | (F.col("measures.words.n_repeat_words") * 100 > words * max_repeated_percent)
    tests = rules(F.col("judged_text"), F.col("measures"))
    sample = measured.filter(~base_failed).limit(sample_rows).persist()
    order = order_rules(sample, tests)
    sample.unpersist()
    # A conditional expression evaluates its tests in order and stops at the first that holds.
    kept = F.when(base_failed, False)
    for name in order:
        kept = kept.when(tests[name], False)
    return measured.select(*[F.col(f"`{c}`") for c in keep], "measures.words.n_words", "measures.words.word_chars",
                           "measures.n_symbols", "measures.n_dup_lines", "measures.words.n_repeat_words",
                           base_failed.alias("base_failed"), kept.otherwise(True).alias("kept"))
