"""Tests for the toxicity and quality classifiers, including accuracy on held-out documents."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from ridegrid.functions.literals import create_local_df
from ridegrid.llm import jobs, passage_quality, toxicity
from ridegrid.llm.passage_quality import AttentionPass, Bags, train_attention
from ridegrid.llm.training import Examples, collect_examples, sample_labelled_docs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    read,
    read_texts_by_id,
    with_conflicting_columns,
)
from tests.support import get_dataset_path

# Made-up words that stand in for insults.
INSULTS = ["grobnik", "zwurt", "flemmox"]


def make_examples(texts: list[str], labels: list[int]) -> Examples:
    return Examples(pa.array(texts, pa.string()), np.array(labels, int))


@pytest.fixture(scope="module")
def toxicity_model() -> toxicity.ToxicityModel:
    rng = random.Random(1)
    labels = [i % 5 == 0 for i in range(600)]
    texts = [
        " ".join(
            f"{generate_text(3 * n + part, 40)} {rng.choice(INSULTS) * label}"
            for part in range(3)
        )
        for n, label in enumerate(labels)
    ]
    return toxicity.train_toxicity(make_examples(texts, labels))


@pytest.fixture(scope="module")
def quality_model() -> passage_quality.QualityModel:
    labels = [i % 4 > 0 for i in range(200)]
    texts = [
        generate_text(n, 190) + " BUY!! NOW!!" * 30 * (not is_good)
        for n, is_good in enumerate(labels)
    ]
    return passage_quality.train_passage_quality(make_examples(texts, labels))


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [(jobs.toxicity_scores, "toxic", 5, 0), (jobs.quality_scores, "quality", 3, 1)],
)
def test_held_out_recall_is_high_for_both_classes(spark, job, label, folds, fold):
    data_dir = get_dataset_path("sf0.1")
    scores = job(spark, data_dir).toArrow()
    assert sorted(scores["doc_id"].to_pylist()) == sorted(read_texts_by_id(data_dir))
    rows = scores.join(
        read(data_dir, "labels"), "doc_id", join_type="inner"
    ).to_pylist()
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % folds == fold)
        for row in rows
    )
    for value in (0, 1):
        predictions = [
            row["predicted"] for row in rows if row["held_out"] and row[label] == value
        ]
        assert predictions.count(value) > 0.93 * len(predictions)


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_scores_edge_case_and_empty_corpora(spark, odd_corpus, empty_corpus, job):
    rows = job(spark, odd_corpus).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert job(spark, empty_corpus).collect() == []


def test_score_toxicity_handles_edge_cases(spark, toxicity_model):
    long_text = generate_text(9000, 30_000)
    texts = [
        None,
        "",
        long_text,
        f"{long_text} «GROBNIK», zwurt! flemmox",
        "zwurt zwurt-grobnik",
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, texts + texts), "score predicted"
    )
    rows = (
        toxicity.score_toxicity(docs, toxicity_model).drop("text", "doc_id").collect()
    )
    assert [row.predicted for row in rows[:5]] == [0, 0, 0, 1, 1]
    assert rows[:5] == rows[5:]
    assert (rows[0].n_windows, rows[2].n_windows, rows[2].n_toxic_windows) == (
        0,
        938,
        0,
    )


def test_attention_peaks_on_low_quality_passage_in_long_text(spark, quality_model):
    long_text = generate_text(9000, 64 * 20)
    texts = [None, " ", long_text, long_text + " BUY!! NOW!!" * 32]
    docs = with_conflicting_columns(
        make_docs_df(spark, texts + texts), "score attention"
    )
    rows = passage_quality.score_quality(docs, quality_model).collect()
    assert [row.predicted for row in rows] == [0, 0, 1, 0] * 2
    assert (rows[0].score, rows[0].attention) == (0, [])
    assert np.argmax(rows[3].attention) == 20
    assert sum(rows[3].attention) == pytest.approx(1)


def test_models_trained_without_examples_reject_nothing():
    texts = pa.array(["some words"])
    assert toxicity.train_toxicity(make_examples([], [])).judge(texts)[1] == [0]
    assert passage_quality.train_passage_quality(make_examples([], [])).judge(texts)[
        1
    ] == [1]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    bags = Bags(rng.random((9, 3)), np.array([0, 1, 4, 9]))
    labels = np.array([1, 0, 1])
    weights = train_attention(Bags(bags.features[:0], np.array([0])), labels[:0])
    weights.output[:] = rng.normal(size=len(weights.output))

    def compute_loss() -> float:
        scores = AttentionPass(weights, bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for param, grad in zip(weights, AttentionPass(weights, bags).gradient(labels)):
        direction = rng.normal(size=param.shape)
        base_loss = compute_loss()
        param += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (grad * direction).sum(), abs=1e-4
        )


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    texts = [generate_text(seed, 30) for seed in range(60)]
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(50)),
        (3, 1),
        (None, 1),
        (55, None),
        (56, 7),
    ]
    docs = make_docs_df(spark, texts)
    labels = create_local_df(spark, label_rows, "doc_id BIGINT, mark INT")

    def sample_texts(docs, max_rows: int, max_bytes: int) -> list[str]:
        sample = sample_labelled_docs(docs, labels, "mark", max_rows, "doc_id", "text")
        return collect_examples(sample, max_bytes).texts.to_pylist()

    duplicated_docs = with_conflicting_columns(docs.union(docs), "id label")
    assert sorted(sample_texts(duplicated_docs, 99, 10**6)) == sorted(texts[:50])
    capped_sample = sample_texts(docs, 20, 2000)
    assert capped_sample == sample_texts(docs.repartition(7), 20, 2000)
    assert (
        set(capped_sample) < set(texts) and 1700 < sum(map(len, capped_sample)) <= 2000
    )
