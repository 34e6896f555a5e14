"""Classify URLs using host and path rules and a block list of any size.

Few pages are on a block list, so shuffling all pages for the join would be wasteful. A blocked
Bloom filter of bounded size rules out most of them during the scan. Only the remaining candidates
go through an exact hash join, which removes the false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.columns import (
    lower_ascii,
    null_to_empty,
    temp_column_name,
    with_struct_fields,
)
from ridegrid.operators.joins import lookup_join
from ridegrid.workspace import materialise

BITS_PER_KEY = 12
# Caps the filter at 32 MB. A longer list causes more false positives, which the join still removes.
MAX_BLOCKS = 2**19

_WORDS_PER_BLOCK = 8
_TRACKING_PARAMETER = r"^((utm_[^=]*|fbclid|gclid|ref)(=|$)|$)"


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a host and its subdomains, with a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter where a key sets one bit per word of a 512-bit block: one lookup per probe."""

    blocks: DataFrame
    size: int

    @classmethod
    def build(
        cls, keys: DataFrame, max_blocks: int = MAX_BLOCKS
    ) -> "BlockedBloomFilter":
        """Build a filter from the ``key`` column. Bits are merged map-side before the shuffle."""
        num_blocks = min(
            keys.count() * BITS_PER_KEY // (64 * _WORDS_PER_BLOCK) + 1, max_blocks
        )
        key_hash = F.xxhash64("key")
        words = F.array(*(F.bit_or(bit) for bit in _bloom_filter_bits(key_hash))).alias(
            "words"
        )
        return cls(
            materialise(
                keys.groupBy(F.pmod(key_hash, num_blocks).alias("block")).agg(words)
            ),
            num_blocks,
        )

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false only if the key is definitely absent."""
        block_col = temp_column_name()
        words_col = temp_column_name()
        key_hash = F.xxhash64(key_col)
        blocks = F.broadcast(self.blocks.toDF(block_col, words_col))
        bit_checks = (
            F.col(words_col)[i].bitwiseAND(bit) != 0
            for i, bit in enumerate(_bloom_filter_bits(key_hash))
        )
        return (
            df.join(blocks, F.pmod(key_hash, self.size) == F.col(block_col), "left")
            .withColumn(output_col, F.coalesce(reduce(and_, bit_checks), F.lit(False)))
            .drop(block_col, words_col)
        )


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` columns to ``pages``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    ``rule`` is the longest matching rule, with ties broken by rule order, and sets the verdict.
    If no rule matches, a page is blocked when it is ``listed``, meaning that its ``canonical_url``
    equals that of a ``url`` in ``block_list``.

    A null URL or one without ``://`` has an empty host and path and is allowed. Such block list
    entries are ignored, as are duplicates, and an empty list blocks nothing. Returns one row per
    input row, including duplicates. Existing columns with the output names are overwritten.
    """
    listed_urls = (
        block_list.select(canonical_url("url").alias("key")).dropna().distinct()
    )
    listed_urls = materialise(listed_urls)
    key_col = temp_column_name()
    candidate_col = temp_column_name()
    count_col = temp_column_name()
    keyed_df = with_struct_fields(
        pages, F.struct(canonical_url(url_col).alias(key_col))
    )
    probed_df = BlockedBloomFilter.build(listed_urls, max_blocks).probe(
        keyed_df, key_col, candidate_col
    )

    # Pre-aggregate to avoid skew: even a URL on a third of the pages enters the join as one row.
    candidates = probed_df.filter(F.col(candidate_col))
    matched_keys = (
        candidates.groupBy(key_col)
        .agg(F.count("*").alias(count_col))
        .join(listed_urls.toDF(key_col).hint("shuffle_hash"), key_col, "left_semi")
    )
    joined_df = lookup_join(candidates, matched_keys, [key_col], row_counts=count_col)
    unlisted_df = probed_df.filter(~F.col(candidate_col)).withColumn(
        count_col, F.lit(None).cast("long")
    )
    verdict = _build_verdict(url_col, rules, F.col(count_col).isNotNull())
    results = (
        with_struct_fields(df, verdict).drop(key_col, candidate_col, count_col)
        for df in (joined_df, unlisted_df)
    )
    return reduce(DataFrame.union, results)


def canonical_url(url_col: str) -> Column:
    """Return the canonical form of a URL, or null if it has no ``://``.

    Strips the scheme, user info, ``www.``, default port, trailing dot of the host, duplicate and
    trailing slashes, tracking parameters and fragment. Lowercases the host and sorts parameters.
    """
    host = F.regexp_replace(
        _extract_host(url_col), r"^([^@]*@)?(www\.)?|\.?(:(80|443))?\z", ""
    )
    path = F.regexp_replace(_extract_url_part(url_col, 2), r"/(?=/|\z)", "")
    parameters = F.filter(
        F.split(_extract_url_part(url_col, 3), "&"),
        lambda p: ~p.rlike(_TRACKING_PARAMETER),
    )
    query = F.nullif(F.concat_ws("&", F.sort_array(parameters)), F.lit(""))
    return F.when(
        F.col(url_col).contains("://"), F.concat_ws("?", F.concat(host, path), query)
    )


def _build_verdict(url_col: str, rules: Sequence[UrlRule], is_listed: Column) -> Column:
    host = _extract_host(url_col)
    path = _extract_url_part(url_col, 2)
    rule_name = verdict = F.when(F.lit(False), "")
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        rule_name = rule_name.when(rule.fits(host, path), str(rule))
        verdict = verdict.when(rule.fits(host, path), rule.verdict)
    return F.struct(
        host.alias("host"),
        path.alias("path"),
        rule_name.alias("rule"),
        verdict.when(is_listed, "block").otherwise("allow").alias("verdict"),
        is_listed.alias("listed"),
    )


def _extract_host(url_col: str) -> Column:
    return lower_ascii(_extract_url_part(url_col, 1))


def _extract_url_part(url_col: str, group_idx: int) -> Column:
    """Extract the raw host (group 1), path (group 2) or query (group 3)."""
    return F.regexp_extract(
        null_to_empty(url_col), r"://([^/?#]*)([^?#]*)\??([^#]*)", group_idx
    )


def _bloom_filter_bits(key_hash: Column) -> list[Column]:
    """Return the key's bit mask for each block word, using six bits of a second hash per word."""
    second_hash = F.xxhash64(key_hash)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(second_hash, 6 * i).bitwiseAND(63) for i in range(_WORDS_PER_BLOCK)
    )
    return [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
