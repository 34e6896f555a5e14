"""Detect and redact credentials, scanning for all rules in a single pass over the bytes.

The rules are compiled into one minimal DFA, so adding a rule does not add a pass. The DFA scans the
texts backwards to mark every offset where a match of any rule starts. Only the matches themselves
are rescanned, forwards, to find their end offsets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.automaton import SEPARATOR, compile_patterns
from ridegrid.llm.batches import with_arrow_columns
from ridegrid.llm.columns import temp_column_name
from ridegrid.llm.words import sizes_to_offsets


@dataclass(frozen=True)
class SecretRule:
    """A rule matching ``lead`` followed by a ``value`` of at least ``min_length`` bytes.

    Prefer ``min_length`` to counted repetition in the patterns, which multiplies the DFA states.
    """

    kind: str
    value: str
    min_length: int = 1
    lead: str = ""


BASE_RULES = (
    SecretRule(
        "assign",
        lead=r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        value=r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of widely used tokens, plus credentials embedded in common protocols.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"(gh[oprsu]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", 24),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 30),
    SecretRule(
        "bearer", r"[\w.~+/=-]+", 16, lead=r"(?i)authorization: *(basic|bearer) +"
    ),
    SecretRule("url_password", r"[\w.~%!$&*+=-]+@", 4, lead=r"://[\w.%-]+:"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(\s+[A-Za-z0-9+/=]+)+\s+-----END [A-Z ]*KEY-----",
    ),
)


class Secret(NamedTuple):
    """A detected secret. Offsets are zero-based code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    value_start: int


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Add ``secrets``, an array of ``Secret`` structs sorted by start offset, then rule order.

    Each rule finds its non-overlapping leftmost-longest matches and then drops those that are too
    short. Spans of different rules may overlap. Texts are scanned in full, and null or empty texts
    have no secrets. Returns one row per input row, including duplicates. An existing ``secrets``
    column is overwritten.
    """
    scanner = SecretScanner(rules)
    schema = "secrets ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT, value_start BIGINT>>"
    return with_arrow_columns(
        docs, text_col, schema, lambda texts: [scanner.scan(texts)]
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    text_col: str = "text",
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret value in the text with ``placeholder`` and add ``n_secrets``.

    Overlapping values are merged into one placeholder. Texts without secrets, including nulls, are
    unchanged and are not serialised back from Python. Otherwise behaves like ``find_secrets``.
    """
    scanner = SecretScanner(rules)
    redacted_col = temp_column_name()

    def redact_batch(texts: pa.Array) -> tuple[list[str | None], list[int]]:
        secrets_per_text = scanner.scan(texts)
        redacted = [
            (
                placeholder.join(_iter_non_secret_segments(text.as_py(), secrets))
                if secrets
                else None
            )
            for text, secrets in zip(texts, secrets_per_text)
        ]
        return redacted, [len(secrets) for secrets in secrets_per_text]

    docs = with_arrow_columns(
        docs, text_col, f"{redacted_col} STRING, n_secrets BIGINT", redact_batch
    )
    return docs.withColumn(text_col, F.coalesce(redacted_col, text_col)).drop(
        redacted_col
    )


class SecretScanner:
    """Scans batches of texts for secrets using precompiled rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [f"{rule.lead}(?:{rule.value})" for rule in rules]
        self._rules = rules
        self._starts = compile_patterns(patterns, search_backwards=True)
        self._wholes = [compile_patterns([pattern]) for pattern in patterns]
        self._leads = [compile_patterns([rule.lead]) for rule in rules]

    def scan(self, texts: pa.Array) -> list[list[Secret]]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = bytes([SEPARATOR]).join(encoded)
        matches = np.array(sorted(self._matches(data)), np.int64).reshape(-1, 4)

        text_starts = sizes_to_offsets([len(text) + 1 for text in encoded])
        text_indices = np.searchsorted(text_starts, matches[:, 0], "right") - 1
        byte_offsets = np.column_stack(
            [text_starts[text_indices], matches[:, [0, 2, 3]]]
        )
        continuation_bytes = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
        char_offsets = byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

        secrets_per_text: list[list[Secret]] = [[] for _ in encoded]
        for text_idx, rule_idx, span in zip(
            text_indices, matches[:, 1], char_offsets[:, 1:] - char_offsets[:, :1]
        ):
            secrets_per_text[text_idx].append(
                Secret(self._rules[rule_idx].kind, *span.tolist())
            )
        return secrets_per_text

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, rule_idx, end, value_start)`` for each match, using byte offsets."""
        states = self._starts.run(np.frombuffer(data, np.uint8)[::-1])[::-1]
        starts = np.flatnonzero((self._starts.accepts > 0).take(states))
        rule_masks = self._starts.accepts[states[starts]]
        for rule_idx, rule in enumerate(self._rules):
            end = 0
            for start in starts[rule_masks >> rule_idx & 1 == 1].tolist():
                if start >= end:
                    end = self._wholes[rule_idx].longest_match(data, start)
                    value_start = self._leads[rule_idx].longest_match(data, start)
                    if end - value_start >= rule.min_length:
                        yield start, rule_idx, end, value_start


def _iter_non_secret_segments(text: str, secrets: Sequence[Secret]) -> Iterator[str]:
    """Yield the text segments before, between and after the secret values."""
    position = 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= position:
            yield text[position:start]
        position = max(position, end)
    yield text[position:]
