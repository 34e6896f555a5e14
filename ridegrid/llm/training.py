"""Bounded, deterministic sampling of labelled texts for training the classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.literals import create_local_df
from ridegrid.llm.batches import sanitize_utf8
from ridegrid.workspace import materialise


@dataclass(frozen=True)
class Examples:
    """Texts and their binary labels, in a deterministic pseudo-random order."""

    texts: pa.Array
    labels: np.ndarray


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents as ``(draw, text, label)`` rows.

    Selects the ids with the smallest hash (``draw``), so the sample is independent of partitioning.
    Null ids and labels other than 0 and 1 are ignored. Rows are deduplicated by id, keeping the
    maximum label and text.
    """
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .orderBy(F.xxhash64("id"), "label")
        .limit(max_rows)
    )
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .groupBy(F.xxhash64("id").alias("draw"))
        .agg(F.max(sanitize_utf8("text")).alias("text"), F.max("label").alias("label"))
    )


def collect_examples(sample_df: DataFrame, max_bytes: int) -> Examples:
    """Collect up to ``max_bytes`` of whole texts from ``sample_labelled_docs``, in hash order."""
    sample_df = materialise(sample_df)
    selected_keys, remaining_bytes = [], max_bytes
    for id_hash, size in sorted(
        sample_df.select("draw", F.octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            selected_keys.append((id_hash,))
            remaining_bytes -= size
    selected_df = F.broadcast(
        create_local_df(sample_df.sparkSession, selected_keys, "draw BIGINT")
    )
    table = sample_df.join(selected_df, "draw", "left_semi").toArrow().sort_by("draw")
    return Examples(table["text"].combine_chunks(), table["label"].to_numpy())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
