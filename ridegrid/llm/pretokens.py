"""Pre-tokenization: split text into words according to a tokenizer config, before BPE merges."""

import json
import re
import unicodedata
from functools import cache

import regex
from tokenizers import Tokenizer

# Default word pattern for byte-level tokenizers, used unless the config overrides it.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)


def token_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary token to its raw bytes."""
    return token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")


class PreTokenizer:
    """Normalises and splits text exactly as the ``tokenizers`` library does.

    Python's Unicode tables are much faster but use a different Unicode version, so text with
    characters added after Unicode 3.2 falls back to the library.
    """

    def __init__(self, config: dict):
        overrides = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(config | overrides))
        self._pattern = regex.compile(_get_word_pattern(config["pre_tokenizer"] or {}))

        normaliser = config["normalizer"] or {"normalizers": []}
        steps = normaliser.get("normalizers", [normaliser])
        keeps_space = bool(self._pattern.search(" "))
        step_types = [
            step["type"] for step in steps if keeps_space or step != _COLLAPSE_SPACE
        ]
        if step_types not in ([], ["NFC"], ["Lowercase"], ["NFC", "Lowercase"]):
            raise ValueError(f"the normaliser {step_types} isn't supported")
        self._composes = "NFC" in step_types
        self._lowers = "Lowercase" in step_types

        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens[::-1])) or '(?!)'})"
        )

    def words(self, text: str) -> list[str]:
        """Split text into words in order, treating each special token as a separate word."""
        words = []
        for i, part in enumerate(self._special.split(text)):
            words += [part] if i % 2 else self._plain_words(part)
        return words

    def _plain_words(self, text: str) -> list[str]:
        if _newer_unicode_pattern().search(text):
            normaliser = self._library.normalizer
            pre_tokenizer = self._library.pre_tokenizer
            words = pre_tokenizer.pre_tokenize_str(
                normaliser.normalize_str(text) if normaliser else text
            )
            return [token_bytes(word).decode() for word, _ in words]
        if self._composes:
            text = unicodedata.normalize("NFC", text)
        if self._lowers:
            # The library lowercases each character independently, so it never emits a final sigma.
            text = text.replace("Σ", "σ").lower()
        return self._pattern.findall(text, concurrent=False)


def _get_word_pattern(pre_tokenizer: dict) -> str:
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        "only byte-level pre-tokenizers with one word pattern are supported"
    )


@cache
def _newer_unicode_pattern() -> re.Pattern:
    assigned = bytes(
        unicodedata.ucd_3_2_0.category(chr(code)) != "Cn" for code in range(0x10000)
    )
    ranges = (
        rf"\u{run.start():04x}-\u{run.end() - 1:04x}"
        for run in re.finditer(b"\x01+", assigned)
    )
    return re.compile(f"[^{''.join(ranges)}]")
