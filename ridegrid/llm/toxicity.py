"""Compression-based toxicity classification using two Zstandard dictionaries.

One dictionary is trained on toxic text and one on non-toxic text. Every window of a document is
compressed with both. A window is toxic if the toxic dictionary saves a calibrated number of bytes,
and a logistic regression maps a document's toxic windows to its score.

Toxic text is mostly neutral words, so two steps improve the signal-to-noise ratio. Words are
encoded as fixed-width codes, so the compressor matches whole words rather than substrings. Each
class's training text is also filtered to the words that are overrepresented in that class.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from ridegrid.llm.batches import slice_by_bytes, with_arrow_columns
from ridegrid.llm.training import (
    Examples,
    collect_examples,
    sample_labelled_docs,
    sigmoid,
)
from ridegrid.llm.words import (
    sizes_to_offsets,
    hash_words,
    offsets_to_positions,
    split_words,
)

WINDOW_WORDS = 32
MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_BYTES = 20 * 1024 * 1024
DICTIONARY_BYTES = 112 * 1024

_CODE_BYTES = 16
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4
# Candidate G-statistic thresholds for associating a word with a class. Calibration picks one.
_SIGNIFICANCE = (40, 20, 12, 8)
_CLASS_SKEW_RATIO = 10
_BYTE_THRESHOLDS = (5, 10, 20, 40)
# Zstandard leaves a block uncompressed unless it saves several bytes. Padding ensures that it does.
_PADDING = bytes(32)
_SPACE_FOR_PUNCTUATION = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
_OTHER_PUNCTUATION = "¡«»¿–—‘’‚“”„…"


@dataclass(frozen=True)
class Dictionaries:
    toxic: bytes
    ordinary: bytes

    def savings(self, texts: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the bytes saved by the toxic dictionary on each window of each encoded text."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress
        window_bytes = WINDOW_WORDS * _CODE_BYTES
        results = []
        for codes in texts:
            data = _codes_to_bytes(codes)
            windows = (
                data[i : i + window_bytes] + _PADDING
                for i in range(0, len(data), window_bytes)
            )
            results.append(
                np.array(
                    [
                        len(compress_ordinary(w)) - len(compress_toxic(w))
                        for w in windows
                    ],
                    int,
                )
            )
        return results


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    threshold_bytes: int
    weights: np.ndarray

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the score, predicted label, window count and toxic window count of each text."""
        savings = self.dictionaries.savings(_encode_words(texts))
        window_counts, toxic_counts, features = _compute_window_features(
            savings, self.threshold_bytes
        )
        scores = sigmoid(features @ self.weights)
        return scores, (scores >= 0.5).astype(np.int32), window_counts, toxic_counts


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents and ``max_bytes`` of untruncated text.

    Unless both classes are present, the model gives every text the same score: close to the label
    if there is a single class, and below 0.5 if there are no examples.
    """
    sample_df = sample_labelled_docs(
        docs, labels, label_col, max_rows, id_col, text_col
    )
    return train_toxicity(collect_examples(sample_df, max_bytes))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted``, ``n_windows`` and ``n_toxic_windows`` columns.

    ``predicted`` is 1 if the score is at least 0.5. Texts are scored in full, regardless of length.
    A null or empty text has no windows and scores like a text with no toxic windows. Returns one
    row per input row, including duplicates. Existing columns with these names are overwritten.
    """
    schema = "score DOUBLE, predicted INT, n_windows BIGINT, n_toxic_windows BIGINT"
    return with_arrow_columns(docs, text_col, schema, model.judge)


def train_toxicity(examples: Examples) -> ToxicityModel:
    """Train the dictionaries and calibrate the model on out-of-fold compression savings."""
    texts = [
        codes
        for chunk in slice_by_bytes(examples.texts)
        for codes in _encode_words(examples.texts[chunk])
    ]
    unique_indices = _deduplicate_examples(texts, examples.labels)
    texts, labels = [texts[i] for i in unique_indices], examples.labels[unique_indices]

    folds = np.arange(len(texts)) % _NUM_FOLDS
    savings_by_significance = {significance: [] for significance in _SIGNIFICANCE}
    for fold in range(_NUM_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        trainer = _Trainer([texts[i] for i in train_indices], labels[train_indices])
        for significance, savings in savings_by_significance.items():
            savings += trainer.dictionaries(significance).savings(
                texts[fold::_NUM_FOLDS]
            )

    held_out_labels = labels[np.argsort(folds, kind="stable")]
    trials = [
        (
            *_calibrate(
                _compute_window_features(savings, threshold)[2], held_out_labels
            ),
            significance,
            threshold,
        )
        for significance, savings in savings_by_significance.items()
        for threshold in _BYTE_THRESHOLDS
    ]
    _, weights, significance, threshold = min(trials, key=lambda trial: trial[0])
    return ToxicityModel(
        _Trainer(texts, labels).dictionaries(significance), threshold, weights
    )


def _encode_words(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as an array of word hashes, ignoring case and punctuation."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    words = split_words(
        pa.array(
            [text.translate(_SPACE_FOR_PUNCTUATION) for text in encoded], pa.string()
        )
    )
    normalised = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _OTHER_PUNCTUATION))
    codes = hash_words(normalised)[words.ids]
    return [codes[start:end] for start, end in pairwise(words.bounds)]


def _hash_contexts(codes: np.ndarray) -> np.ndarray:
    """Hash each word together with its two neighbours."""
    return codes + 3 * np.roll(codes, 1) + 5 * np.roll(codes, -1)


def _deduplicate_examples(texts: Sequence[np.ndarray], labels: np.ndarray) -> list[int]:
    """Return one text index per label and minimum context hash, to avoid leakage across folds."""
    first_index_by_key: dict[tuple[int, int], int] = {}
    for i, codes in enumerate(texts):
        if len(codes):
            first_index_by_key.setdefault((labels[i], _hash_contexts(codes).min()), i)
    return list(first_index_by_key.values())


class _Trainer:
    """Trains dictionaries on distinct word contexts per class, so repeated text adds no weight."""

    def __init__(self, texts: Sequence[np.ndarray], labels: np.ndarray):
        counts_by_label = []
        for label in (0, 1):
            codes = np.concatenate(
                [np.empty(0, np.uint64), *compress(texts, labels == label)]
            )
            _, first_indices = np.unique(_hash_contexts(codes), return_index=True)
            counts_by_label.append(np.unique(codes[first_indices], return_counts=True))
        self._words = np.union1d(counts_by_label[0][0], counts_by_label[1][0])
        self._counts = np.zeros((2, len(self._words)), int)
        for label, (words, counts) in enumerate(counts_by_label):
            self._counts[label, np.searchsorted(self._words, words)] = counts

        class_priors = (self._counts.sum(axis=1, keepdims=True) + 1) / (
            self._counts.sum() + 2
        )
        self._rates = self._counts / class_priors
        log_ratios = np.log(
            np.maximum(self._counts, 1) / class_priors / self._counts.sum(axis=0)
        )
        self._g_statistic = 2 * (self._counts * log_ratios).sum(axis=0)

    def dictionaries(self, significance: float) -> Dictionaries:
        return Dictionaries(self._train(1, significance), self._train(0, significance))

    def _train(self, label: int, significance: float) -> bytes:
        is_predictive = self._rates[label] > _CLASS_SKEW_RATIO * self._rates[1 - label]
        is_predictive &= self._g_statistic >= significance
        words = self._words[is_predictive]
        corpus = np.random.default_rng(0).permutation(
            words.repeat(self._counts[label, is_predictive])
        )
        dict_size = min(512 + 3 * len(words) * _CODE_BYTES, DICTIONARY_BYTES)
        data = _codes_to_bytes(corpus)
        if len(data) <= dict_size:
            return data
        samples = [data[i : i + _CODE_BYTES] for i in range(0, len(data), _CODE_BYTES)]
        dictionary = zstandard.train_dictionary(
            dict_size, samples, k=2 * _CODE_BYTES, d=8, split_point=1.0
        )
        return dictionary.as_bytes()


def _codes_to_bytes(codes: np.ndarray) -> bytes:
    """Serialise word codes, widened so that a match saves far more than it costs to encode."""
    return np.column_stack([codes, codes * np.uint64(0x9E3779B97F4A7C15)]).tobytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a raw-content dictionary, so output sizes differ only by matches."""
    raw_dict = zstandard.ZstdCompressionDict(
        _PADDING + dictionary + _PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, dict_data=raw_dict)


def _compute_window_features(
    savings: Sequence[np.ndarray], threshold: int
) -> tuple[np.ndarray, ...]:
    """Return the window count, toxic window count and calibration features of each text."""
    window_counts = np.array([len(text_savings) for text_savings in savings], np.int64)
    text_indices, _ = offsets_to_positions(sizes_to_offsets(window_counts))
    flat_savings = np.concatenate([np.empty(0, int), *savings])
    is_toxic = flat_savings >= threshold
    toxic_counts = np.bincount(text_indices[is_toxic], minlength=len(window_counts))
    toxic_savings = (
        np.bincount(text_indices[is_toxic], flat_savings[is_toxic], len(window_counts))
        / _CODE_BYTES
    )
    features = [
        np.ones(len(window_counts)),
        np.log1p(toxic_savings),
        np.sqrt(toxic_savings / (window_counts + 1)),
    ]
    return window_counts, toxic_counts, np.column_stack(features)


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with a weak non-toxic prior and return its log loss and weights."""
    prior, reg_param = np.array([-1.0, 0, 0]), 0.1
    weights = prior
    for _ in range(25):
        scores = sigmoid(features @ weights)
        gradient = features.T @ (scores - labels) + reg_param * (weights - prior)
        hessian = (
            features.T * (scores * (1 - scores))
        ) @ features + reg_param * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(step).max() / 2)
    logits = features @ weights
    return float((np.logaddexp(0, logits) - labels * logits).sum()), weights
