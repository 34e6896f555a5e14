"""Byte-pair encoding and decoding with a given vocabulary, split at forced token boundaries.

Two adjacent bytes cannot be merged unless that pair occurs in some vocabulary token. Any other pair
is a guaranteed token boundary, so the fragments between boundaries can be encoded independently and
concatenated. Merges are vectorised across a batch, with one array row per fragment.

The token ids match those of the ``tokenizers`` library.
"""

import heapq
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.batches import prepare_workers, with_arrow_columns
from ridegrid.llm.pretokens import PreTokenizer, token_bytes
from ridegrid.llm.words import sizes_to_offsets

DEFAULT_FILE = "word_bpe_49k.json"

# Longer fragments are merged individually, because the vectorised merge is quadratic in length.
_MAX_ROW_WIDTH = 32
_TOKEN_ID_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer file contents, serialised with the job so executors don't need the file."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a byte-level BPE tokenizer; by default ``word_bpe_49k.json`` in $TOKENIZER_DIR."""
        source = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = source.read_text(encoding="utf-8")
        _validate_tokenizer(json.loads(definition))
        return cls(definition)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenise ``text_col``, adding the ``token_ids`` array and its length ``n_tokens``.

    Special tokens are not inserted, but any that appear in the text are mapped to their ids. There
    is no truncation or padding. Null or empty text yields no tokens. Each input row, including
    duplicates, produces one output row. Existing columns with the same names are overwritten.
    """

    def encode_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = _get_codec(vocabulary).encode(texts)
        return ids, ids.value_lengths()

    return with_arrow_columns(
        docs, text_col, "token_ids ARRAY<INT>, n_tokens BIGINT", encode_batch
    )


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode ``ids_col`` into the text column ``decoded``, overwriting it if it exists.

    Special tokens are included in the text, and null or unknown ids are skipped. A null or empty
    array yields an empty string. If the tokenizer defines no decoder, tokens are joined by spaces.
    """
    prepare_workers(df.sparkSession)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _get_codec(vocabulary).decode(ids)

    ids = F.coalesce(F.col(ids_col), F.array())
    return df.withColumn("decoded", F.arrow_udf(decode_batch, "string")(ids))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, adding ``packed_ids``, ``n_tokens`` and ``decoded``.

    Ids are packed as little-endian unsigned 32-bit integers, the format used by training shards.
    Edge cases are handled as in ``encode_texts``.
    """

    def round_trip_batch(texts: pa.Array) -> tuple[list[bytes], pa.Array, pa.Array]:
        codec = _get_codec(vocabulary)
        ids = codec.encode(texts)
        flat_ids = ids.values.to_numpy().astype(_TOKEN_ID_DTYPE, copy=False)
        packed = [
            flat_ids[start:end].tobytes()
            for start, end in pairwise(ids.offsets.to_pylist())
        ]
        return packed, ids.value_lengths(), codec.decode(ids)

    schema = "packed_ids BINARY, n_tokens BIGINT, decoded STRING"
    return with_arrow_columns(docs, text_col, schema, round_trip_batch)


class Codec:
    """Per-worker BPE encoder and decoder with precomputed lookup tables."""

    def __init__(self, vocabulary: Vocabulary):
        definition = json.loads(vocabulary.definition)
        model = definition["model"]
        ids = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._finder = PreTokenizer(definition)
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(pairs)
        }
        self._ranked_pairs = pd.Index(
            [left << 32 | right for left, right in self._ranks]
        )
        self._merged_ids = np.array([ids[left + right] for left, right in pairs])

        # Single-byte token ids: row 0 for bytes within a word, row 1 for the last byte of a word.
        self._byte_ids = np.zeros((2, 256), np.int64)
        self._occurs_inside = np.zeros((256, 256), bool)
        for token, token_id in ids.items():
            raw_bytes = token_bytes(token.removesuffix(word_suffix))
            for pair in pairwise(raw_bytes):
                self._occurs_inside[pair] = True
            if len(token) == 1:
                self._byte_ids[:, raw_bytes[0]] = token_id, ids[token + word_suffix]

        self._joins_bytes = definition["decoder"] is not None
        to_bytes = token_bytes if self._joins_bytes else str.encode
        bytes_by_id = {token_id: to_bytes(token) for token, token_id in ids.items()}
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._spellings = pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text, encoding each distinct word once per batch."""
        text_words = pa.array(
            map(self._finder.words, texts.to_pylist()), pa.list_(pa.string())
        )
        words = text_words.values.dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_words.offsets), encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = ids.offsets.to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        valid_offsets = sizes_to_offsets(is_valid)[offsets - offsets[0]]
        tokens = pa.ListArray.from_arrays(
            valid_offsets, self._spellings.take(flat_ids[is_valid])
        )
        if not self._joins_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that no token can span."""
        return ~self._occurs_inside[data[:-1], data[1:]]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = True
        symbols = self._byte_ids[is_last.view(np.uint8), data]

        is_last[:-1] |= self.forced_cuts(data)
        ends = np.flatnonzero(is_last) + 1
        lengths = np.diff(ends, prepend=0)
        ids = self._merge_fragments(symbols, ends - lengths, lengths)

        for token, token_id in self._special.items():
            if (index := words.index(token).as_py()) >= 0:
                ids[offsets[index] : offsets[index + 1]] = -1
                ids[offsets[index]] = token_id
        return pa.ListArray.from_arrays(
            sizes_to_offsets(ids >= 0)[offsets], ids[ids >= 0]
        )

    def _merge_fragments(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each fragment's merged ids, right-padded with -1 to its original length.

        Fragments are processed longest first. Each merge shortens the rows by one, and fragments of
        the new width are then appended to the array.
        """
        ids = np.full(len(symbols), -1, _TOKEN_ID_DTYPE)
        for start, length in zip(
            starts[lengths > _MAX_ROW_WIDTH], lengths[lengths > _MAX_ROW_WIDTH]
        ):
            merged = self._merge_long(symbols[start : start + length].tolist())
            ids[start : start + len(merged)] = merged

        rows = np.empty((0, _MAX_ROW_WIDTH), np.int64)
        row_starts = np.empty((0, 1), np.int64)
        for width in range(_MAX_ROW_WIDTH, 0, -1):
            columns = np.arange(width)
            new_starts = starts[lengths == width, None]
            rows = np.vstack([rows, symbols[new_starts + columns]])
            row_starts = np.vstack([row_starts, new_starts])
            merged_rows, has_merge = self._merge_best_pairs(rows)
            ids[row_starts[~has_merge] + columns] = rows[~has_merge]
            rows = merged_rows
            row_starts = row_starts[has_merge]
        return ids

    def _merge_best_pairs(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's leftmost lowest-rank pair; return the merged rows and their mask."""
        pairs = rows[:, :-1] << 32 | rows[:, 1:]
        if not pairs.size:
            return pairs[:0], np.zeros(len(rows), bool)
        ranks = self._ranked_pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
        # Compare as unsigned so that -1 (no merge rule for the pair) sorts last.
        best = ranks.view(np.uintp).argmin(axis=1)
        best_rank = ranks[np.arange(len(rows)), best]
        has_merge = best_rank >= 0
        rows, best = rows[has_merge], best[has_merge]
        merged_rows = np.where(
            np.arange(pairs.shape[1]) < best[:, None], rows[:, :-1], rows[:, 1:]
        )
        merged_rows[np.arange(len(rows)), best] = self._merged_ids[best_rank[has_merge]]
        return merged_rows, has_merge

    def _merge_long(self, ids: list[int | None]) -> list[int]:
        """Apply BPE merges to one fragment in O(n log n) using a heap and a linked list."""
        ranks = self._ranks
        heap = [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in ranks
        ]
        heapq.heapify(heap)
        # Append a sentinel that acts as the neighbour of both ends of the list.
        ids.append(None)
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks.get((ids[pos], ids[next_pos[pos]])) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self._merged_ids[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (ids[left], ids[right]) in ranks:
                    heapq.heappush(heap, (ranks[ids[left], ids[right]], left))
        return [token_id for token_id in ids if token_id is not None]


@lru_cache(maxsize=1)
def _get_codec(vocabulary: Vocabulary) -> Codec:
    """Return the codec, cached per worker process and reused across tasks."""
    return Codec(vocabulary)


def _validate_tokenizer(definition: dict) -> None:
    model = definition["model"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain BPE tokenizers are supported")
    PreTokenizer(definition)
