"""Prefix filtering with token combinations: similar sets are guaranteed to share a signature.

Tokens are ordered by frequency class, rarest first. A similar set lacks at most ``slack`` of a
set's tokens, so a prefix of ``slack + 1`` rare tokens contains a shared token. Single frequent
tokens would generate too many candidate pairs, so they are indexed as k-combinations. A group of n
such tokens still shares a combination until n - k + 1 of them are missing. The prefix is extended
until this coverage sums to ``slack + 1`` (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016).
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations, pairwise
from math import ceil

import numpy as np


def compute_signatures(
    tokens: np.ndarray, classes: np.ndarray, arities: Sequence[int], threshold: Fraction
) -> np.ndarray:
    """Compute signatures for a sorted set, combining tokens of class c ``arities[c]`` at a time.

    To limit the number of combinations, each class is partitioned into token ranges, with more
    ranges for larger sets. Two sets match under the smaller set's partitioning, so signatures are
    generated for the partitioning of every size that a smaller similar set can have.
    """
    min_overlap = ceil(threshold * len(tokens))
    required_coverage = len(tokens) - min_overlap + 1
    tokens_by_class = [tokens[classes == class_id] for class_id in range(len(arities))]
    if arities[0] == 1 and len(tokens_by_class[0]) >= required_coverage:
        return tokens_by_class[0][:required_coverage]

    signatures: set[int] = set()
    for level in range(min_overlap.bit_length() - 1, len(tokens).bit_length()):
        # Each range uses k - 1 tokens that add no coverage, so set size limits the range count.
        num_ranges = (ceil(threshold * 2**level) - 1) // max(
            sum(arities) - len(arities), 1
        )
        remaining = required_coverage
        for arity, group in _iter_token_groups(tokens_by_class, arities, num_ranges):
            prefix = group[: remaining + arity - 1]
            signatures.update(
                sum(combo) % 2**64 for combo in combinations(prefix, arity)
            )
            remaining -= max(len(prefix) - arity + 1, 0)
            if not remaining:
                break
    return np.array(sorted(signatures), np.uint64).view(np.int64)


def _iter_token_groups(
    tokens_by_class: Sequence[np.ndarray], arities: Sequence[int], num_ranges: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield ``(arity, tokens)`` for each group of tokens to combine, in global token order."""
    for tokens, arity in zip(tokens_by_class, arities):
        values = tokens.tolist()
        if arity == 1 or not num_ranges:
            yield 1, values
            continue
        boundaries = (
            np.flatnonzero(np.diff(((tokens >> 33) + 2**30) * num_ranges >> 31)) + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), len(values)]):
            yield arity, values[start:end]
