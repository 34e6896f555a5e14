import re

import numpy as np
from pyspark.sql import functions as F

from ridegrid.functions.literals import create_local_df
from ridegrid.llm.decision_list import Condition, DecisionList, learn_decision_list
from ridegrid.llm.jobs import quality_verdicts, read_table
from ridegrid.llm.quality_rules import (
    apply_quality_rules,
    fit_quality_rules,
    text_statistics,
)
from tests.llm.support import (
    assert_matches_sql,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, get_dataset_path, collect_rows


def test_statistics_match_reference_sql_without_udfs_or_shuffle(spark, corpus):
    verdicts_df = quality_verdicts(spark, corpus)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(verdicts_df))
    assert_matches_sql(verdicts_df, "text_statistics", corpus)


def test_words_in_overlapping_repeated_ngrams_are_counted_once(spark):
    ngram = "a b c d e f g h"
    texts = [
        f"{ngram} x {ngram} i y {ngram} i",
        f"{ngram} a b c d e f g",
        "a " * 9,
        "a " * 8,
    ]
    counts_df = text_statistics(make_docs_df(spark, texts)).select(
        "doc_id", "n_repeat_words"
    )
    assert sorted(collect_rows(counts_df)) == [(0, 26), (1, 0), (2, 9), (3, 0)]


def test_rules_are_accurate_on_held_out_documents(spark):
    docs_df, labels_df = (
        read_table(spark, get_dataset_path("sf0.01"), name)
        for name in ("documents", "labels")
    )
    rules = fit_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    holdout_df = apply_quality_rules(docs_df, rules).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    rows = holdout_df.filter("NOT base_failed").select("kept", "quality").collect()
    assert 1 <= len(rules.rules) <= 3
    assert np.mean([row.kept == row.quality for row in rows]) > 0.98


def test_sequential_covering_recovers_known_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    features = {name: rng.random(3000) for name in "abcd"}
    true_labels = (features["a"] > 0.8) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )
    model = learn_decision_list(features, true_labels ^ (rng.random(3000) < 0.03))
    assert [
        {condition.statistic for condition in rule} for rule in model.rules[:2]
    ] == [{"a"}, {"b", "c"}]

    features_df = create_local_df(
        spark, zip(*features.values()), "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"
    )
    predictions = features_df.select(
        model.first_match(F.struct("*")).isNotNull()
    ).collect()
    assert np.mean([row[0] for row in predictions] == true_labels) > 0.98


def test_learns_no_rules_from_single_class_or_constant_feature():
    assert (
        learn_decision_list({"a": np.arange(9.0)}, np.zeros(9, bool)) == DecisionList()
    )
    assert learn_decision_list({"a": np.ones(9)}, np.arange(9) < 4) == DecisionList()


def test_applies_first_matching_rule_to_edge_case_rows(spark):
    rules = DecisionList(
        ((Condition("symbols_per_word", True, 0.5),), (Condition("n_words", True, 50),))
    )
    texts = [
        None,
        generate_text(1, 19),
        generate_text(1, 20),
        generate_text(1, 60),
        generate_text(1, 60).replace(" ", "# "),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, texts), "n_words kept base_failed m"
    )
    verdicts_df = apply_quality_rules(docs_df.union(docs_df), rules)
    assert sorted(
        collect_rows(verdicts_df.select("doc_id", "base_failed", "kept", "rejected_by"))
    )[::2] == [
        (0, True, False, None),
        (1, True, False, None),
        (2, False, True, None),
        (3, False, False, "n_words > 50"),
        (4, False, False, "symbols_per_word > 0.5"),
    ]
