import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from ridegrid.functions.literals import create_local_df
from ridegrid.llm import jaccard_join
from ridegrid.llm.jaccard_join import JaccardJoin
from ridegrid.llm.jobs import near_duplicate_groups
from ridegrid.llm.prefix_signatures import compute_signatures
from ridegrid.operators import joins
from tests import brute_force
from tests.llm.support import (
    assert_matches_sql,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

# Low limits, so that a small corpus has high-frequency token classes and multi-block buckets.
SMALL_LIMIT_OPTIONS = {
    "class_limits": (2, 10),
    "arities": (1, 2, 3),
    "block_tokens": 1500,
}


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.choice(
            [[], ["new"], [str(rng.random())]]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate groups above and below the threshold, a long chain, and texts sharing a passage."""
    rng = random.Random(7)
    chain_words = generate_text(50, 400).split()
    generated = [
        apply_random_edits(generate_text(n % 5, 25 + n % 5 * 30), rng.randrange(4), rng)
        for n in range(150)
    ]
    generated += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    return generated + [
        f"{generate_text(99, 60)} {generate_text(n, n % 25)}" for n in range(100, 160)
    ]


def brute_force_similar_pairs(
    texts: list[str], threshold: Fraction
) -> list[tuple[int, int, float]]:
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    scored = ((i, j, Fraction(len(a & b), len(a | b))) for (i, a), (j, b) in pairs)
    return [
        (i, j, float(similarity))
        for i, j, similarity in scored
        if similarity >= threshold
    ]


def test_groups_match_reference_sql(spark, corpus):
    assert_matches_sql(
        near_duplicate_groups(spark, corpus), "near_duplicate_groups", corpus
    )


def test_components_match_brute_force_with_zero_broadcast_threshold(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(joins, "_BUSY_KEYS", 3)
    neighbours = defaultdict(list)
    for left, right, _ in brute_force_similar_pairs(texts, Fraction(4, 5)):
        neighbours[left].append(right)
        neighbours[right].append(left)
    actual = JaccardJoin(**SMALL_LIMIT_OPTIONS, broadcast_bytes=0).components(
        make_docs_df(spark, texts)
    )
    expected = brute_force.components(range(len(texts)), neighbours.__getitem__)
    assert dict(collect_rows(actual.select("doc_id", "component_id"))) == expected


def test_each_similar_pair_of_classes_is_listed_once(spark, texts):
    pairs, members = JaccardJoin(0.7, **SMALL_LIMIT_OPTIONS).pairs(
        make_docs_df(spark, texts)
    )
    expected = brute_force_similar_pairs(texts, Fraction(7, 10))
    duplicate_of = {
        right: left for left, right, similarity in reversed(expected) if similarity == 1
    }
    assert all(
        row.class_id == duplicate_of.get(row.doc_id, row.doc_id)
        for row in members.collect()
    )
    assert_same_rows(
        collect_rows(pairs),
        [pair for pair in expected if not duplicate_of.keys() & pair[:2]],
    )


def test_work_is_linear_for_large_near_duplicate_group(spark):
    original = generate_text(1, 200)
    docs = make_docs_df(spark, [f"{original} {i}" for i in range(900)])
    with patch.object(
        jaccard_join, "compare_in_blocks", wraps=jaccard_join.compare_in_blocks
    ) as spy:
        actual = JaccardJoin(block_tokens=3000).components(docs)
    assert {row.component_id for row in actual.collect()} == {0}
    assert sum(call.args[0].count() for call in spy.call_args_list) < 3 * 900


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_similar_sets_share_a_signature_when_prefix_tokens_differ(threshold):
    rng = np.random.default_rng(8)
    for size in range(1, 300):
        tokens = np.sort(rng.integers(-(2**63), 2**63, size))
        classes = rng.choice(3, size, p=rng.dirichlet([0.3, 1, 1]))
        order = np.lexsort((tokens, classes)) if size % 2 else rng.permutation(size)
        excluded_from = np.zeros(size, int)
        differing = order[: int(size * (1 - threshold))]
        excluded_from[differing] = rng.choice(
            [1, 2], len(differing), p=rng.dirichlet([0.3, 0.3])
        )
        left, right = (
            compute_signatures(
                tokens[excluded_from != side],
                classes[excluded_from != side],
                (1, 2, 3),
                threshold,
            )
            for side in (1, 2)
        )
        assert set(left) & set(right)


def test_deduplicates_edge_case_rows_and_rejects_zero_threshold(spark):
    base_text = "a b c d e f g h"
    rows = [
        (5, base_text),
        (5, base_text),
        (-2, f"{base_text} i"),
        (None, base_text),
        (7, None),
        (8, ""),
        (9, " "),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id INT, text STRING"), "id size component_id"
    )
    deduplicated = JaccardJoin().drop_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        collect_rows(deduplicated.select("doc_id")), [(-2,), (None,), (7,), (8,), (9,)]
    )
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(0)
