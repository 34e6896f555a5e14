"""Interpretable quality filtering: text statistics, two base rules and a learned decision list.

Statistics and rules are row-level built-in expressions, so they need no shuffle or Python UDF.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.columns import let, null_to_empty, with_struct_fields
from ridegrid.llm.decision_list import DecisionList, learn_decision_list
from ridegrid.llm.training import sample_labelled_docs

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MAX_TRAINING_ROWS = 20_000

_SPACE = r"\x20\x09-\x0D"


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DecisionList:
    """Learn rules to reject documents that are labelled 0 but pass the base rules.

    Training uses the statistics of up to ``max_rows`` labelled documents. Unless both classes are
    present, the decision list is empty and rejects nothing.
    """
    sample = sample_labelled_docs(docs, labels, label_col, max_rows, id_col, text_col)
    valid_docs = text_statistics(sample).filter(~_fails_base_rules())
    features = valid_docs.select("draw", "label", _rule_features().alias("m")).select(
        "draw", "label", "m.*"
    )
    rows = np.array(sorted(features.collect()), float).reshape(
        -1, len(features.columns)
    )
    return learn_decision_list(
        dict(zip(features.columns[2:], rows.T[2:])), rows[:, 1] == 0
    )


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList, text_col: str = "text"
) -> DataFrame:
    """Add the ``text_statistics`` columns and three rule result columns to ``docs``.

    * ``base_failed``: fewer than 20 words, or more than 30% of words in repeated n-grams.
    * ``kept``: the document passes the base rules and matches no learned rule.
    * ``rejected_by``: description of the first matching learned rule, or null.

    Null and empty texts have no words and therefore fail. Each input row, including duplicates,
    produces one output row. Existing columns with these names are overwritten.
    """
    matched_rule = rules.first_match(_rule_features())
    result = F.struct(
        _fails_base_rules().alias("base_failed"),
        (~_fails_base_rules() & matched_rule.isNull()).alias("kept"),
        matched_rule.alias("rejected_by"),
    )
    return with_struct_fields(text_statistics(docs, text_col), result)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts computed over the full, untruncated text. All are 0 for null or empty text.

    Words are delimited by ASCII whitespace, and blank lines are ignored.

    * ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words).
    * ``n_symbols`` (characters in ``#*$%&|<>``), ``n_capitals`` and ``n_digits``.
    * ``n_lines`` and ``n_dup_lines`` (duplicates of an earlier line).
    * ``n_repeat_words``: words covered by any 8-gram that occurs more than once.
    """
    text = null_to_empty(text_col)

    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"[{char_class}]+", ""))

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("0-9"),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    all_words = F.array_remove(F.split(text, f"[{_SPACE}]"), "")
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return with_struct_fields(
        docs,
        let(
            all_words,
            lambda words: let(all_lines, lambda lines: build_stats(words, lines)),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting finds duplicates in O(n log n) instead of O(n^2)."""
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                *(F.get(sorted_ngrams, i + step)["words"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeats(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("words"), i.alias("start"))
        )
        return F.when(F.size(F.array_distinct(ngrams)) == F.size(ngrams), 0).otherwise(
            let(
                let(F.sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )

    ngrams = F.transform(
        starts, lambda i: F.concat_ws(" ", F.slice(words, i, REPEAT_WINDOW))
    )
    return F.when(F.size(words) > REPEAT_WINDOW, let(ngrams, count_repeats)).otherwise(
        0
    )


def _fails_base_rules() -> Column:
    return F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )


def _rule_features() -> Column:
    """Build the struct of features available to rules: word count and length-normalised ratios."""
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "repeat_share": ("n_repeat_words", "n_words"),
        "distinct_word_share": ("n_distinct_words", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
    }
    ratio_cols = (
        F.expr(f"{num} / greatest({denom}, 1) AS {name}")
        for name, (num, denom) in ratios.items()
    )
    return F.struct("n_words", *ratio_cols)
