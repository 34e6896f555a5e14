"""Exact blockwise Jaccard comparison of sets, without materialising candidate pairs.

Each block has a bounded build side, held in task memory, and an unbounded, streamed probe side
(``is_guest``). Build rows are compared with each other, and each probe row with every build row.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import chain, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridegrid.llm.words import sizes_to_offsets

_EDGE_SCHEMA = pa.schema(
    [("source", pa.int64()), ("target", pa.int64()), ("similarity", pa.float64())]
)
_EDGES_PER_BATCH = 10_000


class _BlockEntry(NamedTuple):
    block: tuple
    is_guest: bool
    id: int
    tokens: np.ndarray


def compare_in_blocks(
    seats: DataFrame, threshold: Fraction, all_links: bool
) -> DataFrame:
    """Return ``(source, target, similarity)`` edges from ``(block, is_guest, id, tokens)`` rows.

    Unless ``all_links`` is set, skip edges whose endpoints are already connected within the block.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entry_groups = groupby(
            _read_block_entries(batches),
            lambda entry: (entry.block, entry.is_guest, entry.id),
        )
        blocks = groupby(
            (next(duplicates) for _, duplicates in entry_groups),
            lambda entry: entry.block,
        )
        edges = chain.from_iterable(
            _find_block_edges(block, threshold, all_links) for _, block in blocks
        )
        while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*edge_batch)], schema=_EDGE_SCHEMA
            )

    return (
        seats.select(*_BlockEntry._fields)
        .repartition("block")
        .sortWithinPartitions("block", "is_guest", "id")
        .mapInArrow(
            compare_partition, "source BIGINT, target BIGINT, similarity DOUBLE"
        )
    )


def _read_block_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[_BlockEntry]:
    for batch in batches:
        columns = [batch[name].to_pylist() for name in ("block", "is_guest", "id")]
        yield from map(
            _BlockEntry, *columns, batch["tokens"].to_numpy(zero_copy_only=False)
        )


def _find_block_edges(
    seats: Iterable[_BlockEntry], threshold: Fraction, all_links: bool
) -> Iterator[tuple[int, int, float]]:
    build_side = None
    for is_probe, entries in groupby(seats, lambda entry: entry.is_guest):
        if not is_probe:
            build_entries = list(entries)
            build_side = _BuildSide(build_entries, threshold, all_links)
            for i in range(1, len(build_entries)):
                yield from build_side.links(build_entries[i], i)
        elif build_side:
            for probe_entry in entries:
                yield from build_side.links(probe_entry, len(build_entries))


class _BuildSide:
    def __init__(
        self, entries: list[_BlockEntry], threshold: Fraction, all_links: bool
    ):
        self._threshold = threshold
        self._all_links = all_links
        self._ids = [entry.id for entry in entries]
        self._sizes = np.array([len(entry.tokens) for entry in entries])
        self._bounds = sizes_to_offsets(self._sizes)
        tokens = np.concatenate([entry.tokens for entry in entries])
        self._vocabulary, self._token_numbers = np.unique(tokens, return_inverse=True)
        self._components = np.arange(len(entries))

    def links(self, entry: _BlockEntry, count: int) -> Iterator[tuple[int, int, float]]:
        """Yield edges from the first ``count`` build rows to the next build row or a probe row."""
        vocab_indices = np.searchsorted(self._vocabulary[:-1], entry.tokens)
        vocab_mask = np.zeros(len(self._vocabulary), np.int32)
        vocab_mask[vocab_indices[self._vocabulary[vocab_indices] == entry.tokens]] = 1
        is_shared = vocab_mask.take(self._token_numbers[: self._bounds[count]])
        overlaps = np.add.reduceat(
            is_shared, self._bounds[:count], dtype=np.int32
        ).astype(np.int64)
        union_sizes = self._sizes[:count] + len(entry.tokens) - overlaps
        matches = np.flatnonzero(
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )
        if len(matches) and not self._all_links:
            matched_components, first_indices = np.unique(
                self._components[matches], return_index=True
            )
            matches = matches[first_indices]
            if len(matched_components) > 1:
                self._components[np.isin(self._components, matched_components)] = (
                    matched_components[0]
                )
            self._components[count : count + 1] = matched_components[0]
        for i in matches.tolist():
            yield self._ids[i], entry.id, float(overlaps[i] / union_sizes[i])
