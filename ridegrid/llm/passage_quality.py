"""Quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

Labels are per document, but quality problems often affect only part of a document, so each one is
modelled as a bag of passages. Passages are encoded, a gated attention layer weights the encodings,
and their weighted mean is scored. All three components are trained on document labels alone.
"""

from dataclasses import dataclass
from string import digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridegrid.llm.batches import slice_by_bytes, with_arrow_columns
from ridegrid.llm.training import (
    Examples,
    collect_examples,
    sample_labelled_docs,
    sigmoid,
)
from ridegrid.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    hash_words,
    offsets_to_positions,
    split_words,
)

PASSAGE_WORDS = 64
MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_BYTES = 20 * 1024 * 1024

_ENCODING_SIZE = 24
_ATTENTION_SIZE = 12
_TRAINING_STEPS = 800
_BATCH_SIZE = 96
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 2e-4

_PUNCTUATION_AND_DIGITS = pa.array(list(punctuation + digits))
# Cardinality of each categorical feature returned by ``_extract_word_features``.
_FEATURE_CARDINALITIES = (16, 4, len(punctuation) + 2, 2, 32, 10, 2)
_NUM_FEATURES = sum(_FEATURE_CARDINALITIES) + 1


class Bags(NamedTuple):
    """Passage features grouped into bags; bag ``i`` spans rows ``bounds[i]:bounds[i + 1]``."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        offsets = sizes_to_offsets(np.diff(self.bounds)[indices])
        bag_ids, positions = offsets_to_positions(offsets)
        return Bags(self.features[self.bounds[indices][bag_ids] + positions], offsets)


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class AttentionPass:
    """Forward pass of the network. Every bag must contain at least one passage."""

    def __init__(self, weights: Weights, bags: Bags):
        self._weights = weights
        self._features = bags.features
        self._owners = offsets_to_positions(bags.bounds)[0]
        starts = bags.bounds[:-1]
        self._encoded = np.tanh(bags.features @ weights.encoder + weights.encoder_bias)
        self._content = np.tanh(self._encoded @ weights.content)
        self._gate = sigmoid(self._encoded @ weights.gate)
        energy = (self._content * self._gate) @ weights.attention
        energy = np.exp(energy - np.maximum.reduceat(energy, starts)[self._owners])
        self.attention = energy / np.add.reduceat(energy, starts)[self._owners]
        self._pooled = np.add.reduceat(self.attention[:, None] * self._encoded, starts)
        self.scores = sigmoid(self._pooled @ weights.output + weights.output_bias)

    def gradient(self, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean log loss with respect to each weight."""
        weights, bag_ids = self._weights, self._owners
        d_logit = (self.scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, weights.output)[bag_ids]
        d_energy = self.attention * (
            (self._encoded - self._pooled[bag_ids]) * d_pooled
        ).sum(axis=1)
        d_gated = np.outer(d_energy, weights.attention)
        d_content = d_gated * self._gate * (1 - self._content**2)
        d_gate = d_gated * self._content * self._gate * (1 - self._gate)
        d_encoded = self.attention[:, None] * d_pooled
        d_encoded += d_content @ weights.content.T + d_gate @ weights.gate.T
        d_encoded *= 1 - self._encoded**2
        return Weights(
            encoder=self._features.T @ d_encoded,
            encoder_bias=d_encoded.sum(axis=0),
            content=self._encoded.T @ d_content,
            gate=self._encoded.T @ d_gate,
            attention=(self._content * self._gate).T @ d_energy,
            output=self._pooled.T @ d_logit,
            output_bias=d_logit.sum(keepdims=True),
        )


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the score, predicted label and per-passage attention weights for each text."""
        bags = extract_passage_features(texts)
        non_empty = np.flatnonzero(np.diff(bags.bounds))
        result = AttentionPass(self.weights, bags.take(non_empty))
        scores = np.zeros(len(texts))
        scores[non_empty] = result.scores
        attention = pa.ListArray.from_arrays(bags.bounds, result.attention)
        return scores, (scores >= 0.5).astype(np.int32), attention


def fit_passage_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the model on up to ``max_rows`` labelled documents and ``max_bytes`` of untruncated text.

    With no training examples, any text containing a word scores 0.5 and is classified as good.
    """
    sample = sample_labelled_docs(docs, labels, label_col, max_rows, id_col, text_col)
    return train_passage_quality(collect_examples(sample, max_bytes))


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` and per-passage ``attention`` columns to ``docs``.

    ``predicted`` is 1 when the score is at least 0.5. All passages are used regardless of text
    length. Null texts and texts with no words have no passages and score 0. Each input row,
    including duplicates, produces one output row. Existing columns with these names are overwritten.
    """
    schema = "score DOUBLE, predicted INT, attention ARRAY<DOUBLE>"
    return with_arrow_columns(docs, text_col, schema, model.judge)


def train_passage_quality(examples: Examples, seed: int = 1) -> QualityModel:
    chunks = [
        extract_passage_features(examples.texts[rows])
        for rows in slice_by_bytes(examples.texts)
    ]
    features = np.concatenate(
        [np.empty((0, _NUM_FEATURES), np.float32), *(c.features for c in chunks)]
    )
    sizes = np.concatenate([np.empty(0, int), *(np.diff(c.bounds) for c in chunks)])
    return QualityModel(
        train_attention(Bags(features, sizes_to_offsets(sizes)), examples.labels, seed)
    )


def train_attention(bags: Bags, labels: np.ndarray, seed: int = 1) -> Weights:
    """Minimise the log loss with Adam on random mini-batches of complete bags."""
    rng = np.random.default_rng(seed)
    weights = Weights(
        encoder=rng.normal(0, 0.1, (bags.features.shape[1], _ENCODING_SIZE)),
        encoder_bias=np.zeros(_ENCODING_SIZE),
        content=rng.normal(0, 0.3, (_ENCODING_SIZE, _ATTENTION_SIZE)),
        gate=rng.normal(0, 0.3, (_ENCODING_SIZE, _ATTENTION_SIZE)),
        attention=rng.normal(0, 0.3, _ATTENTION_SIZE),
        output=np.zeros(_ENCODING_SIZE),
        output_bias=np.zeros(1),
    )
    non_empty = np.flatnonzero(np.diff(bags.bounds))
    if not len(non_empty):
        return weights
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.choice(non_empty, min(_BATCH_SIZE, len(non_empty)), replace=False)
        grads = AttentionPass(weights, bags.take(batch)).gradient(labels[batch])
        lr = _LEARNING_RATE * (1 - step / (_TRAINING_STEPS + 1))
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            grad = grad + _WEIGHT_DECAY * param
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return weights


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split texts into evenly sized passages and build normalised word feature histograms."""
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    passage_counts = -(-word_counts // PASSAGE_WORDS)
    offsets = sizes_to_offsets(passage_counts)
    text_ids, positions = offsets_to_positions(words.bounds)
    passage_ids = (
        offsets[text_ids]
        + positions * passage_counts[text_ids] // word_counts[text_ids]
    )

    sizes = np.bincount(passage_ids, minlength=offsets[-1])[:, None]
    histograms = [
        np.bincount(passage_ids * bins + feature, minlength=offsets[-1] * bins).reshape(
            -1, bins
        )
        for feature, bins in zip(
            _extract_word_features(words, positions),
            _FEATURE_CARDINALITIES,
            strict=True,
        )
    ]
    normalised = np.hstack([np.hstack(histograms) / sizes, sizes / PASSAGE_WORDS])
    return Bags(np.sqrt(normalised, dtype=np.float32), offsets)


def _extract_word_features(
    words: TokenizedTexts, positions: np.ndarray
) -> list[np.ndarray]:
    """Return each word's length, case, last/first character class, hash bucket and repetition."""
    vocabulary = words.vocabulary

    def classify_char(start: int, stop: int | None) -> np.ndarray:
        """Return 0 for letters, a distinct code per punctuation mark, and one code for digits."""
        index = pc.index_in(
            pc.utf8_slice_codeunits(vocabulary, start, stop), _PUNCTUATION_AND_DIGITS
        )
        return np.minimum(index.fill_null(-1).to_numpy(), len(punctuation)) + 1

    case_masks = [
        fn(vocabulary) for fn in (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
    ]
    vocab_features = [
        np.minimum(pc.utf8_length(vocabulary).to_numpy(), 16) - 1,
        np.select(
            [mask.to_numpy(zero_copy_only=False) for mask in case_masks], [1, 2, 3]
        ),
        classify_char(-1, None),
        classify_char(0, 1) > 0,
        (hash_words(vocabulary) % 32).astype(int),
    ]
    distance = _distance_to_previous_occurrence(words.ids, positions)
    is_repeated_bigram = (distance > 0) & (distance == np.roll(distance, 1))
    distance_bucket = np.minimum(np.frexp(distance)[1], 9)
    return [
        *(feature[words.ids] for feature in vocab_features),
        distance_bucket,
        is_repeated_bigram,
    ]


def _distance_to_previous_occurrence(
    ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return each word's distance to its previous occurrence in the same text, or 0 if none."""
    keys = np.sort(ids.astype(np.int64) << 32 | np.arange(len(ids)))
    distance = np.zeros(len(ids), np.int64)
    distance[keys[1:] & 0xFFFFFFFF] = np.diff(keys)
    return np.where(distance <= positions, distance, 0)
