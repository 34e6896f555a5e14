"""Convert documents to sets of hashed word shingles and cheaply count their exclusive shingles.

Each shingle is represented by its 64-bit hash. Comparing two documents is inexact only on a hash
collision, which at ten thousand words each affects fewer than one in a hundred billion pairs.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from ridegrid.llm.batches import (
    prepare_workers,
    slice_by_bytes,
    sanitize_utf8,
    with_arrow_columns,
)
from ridegrid.llm.words import sizes_to_offsets, hash_words, split_words

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KEYS_PER_BUCKET = 1_000_000


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted distinct shingles per text. A text of 1 to ``width`` words is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words.vocabulary)[words.ids]
    shingle_hashes = _rolling_hash(word_hashes, width)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            shingles = np.sort(shingle_hashes[start : end - width + 1])
            shingle_sets.append(
                shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
            )
        else:
            shingle_sets.append(
                _rolling_hash(word_hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


def summarise_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Map ``(id, text)`` rows to ``(id, size, fingerprint)``. Equal sets share a fingerprint."""

    def summarise_batch(texts: pa.Array) -> tuple[list[int], list[str]]:
        shingle_sets = compute_shingle_sets(texts, width)
        return [len(s) for s in shingle_sets], [
            xxh3_128_hexdigest(s) for s in shingle_sets
        ]

    return with_arrow_columns(
        docs, "text", "size BIGINT, fingerprint STRING", summarise_batch
    ).drop("text")


def with_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Replace the ``text`` column with ``tokens``, a sorted array of shingle hashes."""

    def shingle_batch(texts: pa.Array) -> list[pa.Array]:
        return [to_list_array(compute_shingle_sets(texts, width))]

    return with_arrow_columns(docs, "text", "tokens ARRAY<BIGINT>", shingle_batch).drop(
        "text"
    )


def count_exclusive_shingles(
    docs: DataFrame, width: int, fraction: float, total_shingles: int
) -> DataFrame:
    """Return ``(id, own)``, where ``own`` is a lower bound on the shingles unique to a document.

    All documents are scanned, but only shingles in a ``fraction`` of the hash range are counted,
    using truncated keys. Both approximations can only lower the count. The number of buckets scales
    with ``total_shingles``, and a batch emits each key at most twice, so boilerplate shared by all
    documents does not skew any bucket.
    """
    prepare_workers(docs.sparkSession)
    num_buckets = int(total_shingles * fraction) // _KEYS_PER_BUCKET + 1
    cutoff = int(fraction * 2**16)

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                shingle_sets = compute_shingle_sets(batch["text"][chunk], width)
                doc_ids = (
                    batch["id"][chunk].to_numpy().repeat([len(s) for s in shingle_sets])
                )
                tokens = np.concatenate(shingle_sets).view(np.uint64)
                is_sampled = tokens >> 48 < cutoff
                keys = (tokens[is_sampled] >> 32) % num_buckets << 32 | tokens[
                    is_sampled
                ] & 0xFFFFFFFF
                yield _pack_buckets(keys, doc_ids[is_sampled])

    def find_exclusive_key_docs(bucket_rows: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(bucket_rows["keys"].to_pylist()), np.uint32)
        doc_ids, run_lengths = (
            pc.list_flatten(bucket_rows[name]).to_numpy() for name in ("owners", "runs")
        )
        key_order = np.argsort(keys)
        is_unique = np.ones(len(keys), bool)
        is_duplicate = np.diff(keys[key_order]) == 0
        is_unique[key_order[1:][is_duplicate]] = is_unique[
            key_order[:-1][is_duplicate]
        ] = False
        return pa.table({"id": doc_ids.repeat(run_lengths)[is_unique]})

    return (
        docs.select("id", sanitize_utf8("text").alias("text"))
        .mapInArrow(
            bucket_shingles,
            "bucket BIGINT, keys BINARY, owners ARRAY<BIGINT>, runs ARRAY<BIGINT>",
        )
        .groupBy("bucket")
        .applyInArrow(find_exclusive_key_docs, "id BIGINT")
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate([np.empty(0, np.int64), *arrays])
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(array) for array in arrays]), values
    )


def _rolling_hash(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` words."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ hashes >> 29) * _MULTIPLIER + word_hashes[
            offset : offset + num_windows
        ]
    return hashes.view(np.int64)


def _pack_buckets(keys: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
    """Pack keys, grouped by document, into one row per bucket (the key's upper 32 bits)."""
    key_order = np.argsort(keys)
    is_excess = np.zeros(len(keys), bool)
    is_excess[key_order[2:]] = keys[key_order[2:]] == keys[key_order[:-2]]
    bucket_order = np.sort(
        (keys >> 32 << 32 | np.arange(len(keys), dtype=np.uint64))[~is_excess]
    )
    keys = keys[bucket_order & 0xFFFFFFFF]
    doc_ids = doc_ids[bucket_order & 0xFFFFFFFF]

    buckets = (keys >> 32).astype(np.int64)
    bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
    run_starts = np.union1d(
        bucket_starts, np.flatnonzero(doc_ids[1:] != doc_ids[:-1]) + 1
    )
    list_offsets = np.searchsorted(run_starts, bucket_starts) if len(keys) else [0]
    short_keys = keys.astype(np.uint32)
    return pa.record_batch(
        {
            "bucket": buckets[bucket_starts[:-1]],
            "keys": pa.array(
                [short_keys[a:b].tobytes() for a, b in pairwise(bucket_starts)],
                pa.binary(),
            ),
            "owners": pa.ListArray.from_arrays(list_offsets, doc_ids[run_starts[:-1]]),
            "runs": pa.ListArray.from_arrays(list_offsets, np.diff(run_starts)),
        }
    )
