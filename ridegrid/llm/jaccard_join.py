"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Group documents with identical sets into equivalence classes and keep one representative each.
2. Prune sets that have too many exclusive shingles to reach the threshold with any other set.
3. Bucket shingles into frequency classes and index the sets with ``prefix_signatures``.
4. Verify candidate pairs, the sets that share a signature, exactly with ``set_blocks``.

A large cluster of near duplicates shares many signatures and must not be compared once per
signature. Each set is therefore assigned only to its largest signature bucket (its primary bucket,
the ``home`` column) and grouped by that bucket's anchor. Anchor groups are split into blocks of
bounded size, and probe the blocks that they share a signature with.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.prefix_signatures import compute_signatures
from ridegrid.llm.set_blocks import compare_in_blocks
from ridegrid.llm.shingles import (
    count_exclusive_shingles,
    to_list_array,
    with_shingle_sets,
    summarise_shingle_sets,
)
from ridegrid.operators.graphs import connected_components
from ridegrid.operators.joins import lookup_join, size_aware_join
from ridegrid.workspace import materialise, stored

# Keep the broadcast threshold low: a hash table of tokens takes several times its measured size.
BROADCAST_BYTES = 4 * 1024 * 1024

# Fixed per-set overhead, in tokens, added to a set's size when sizing blocks.
_SET_WEIGHT = 100


@dataclass(frozen=True)
class JaccardJoin:
    """Links two documents if their shingle sets have a similarity of at least ``threshold``.

    Texts are read in full and split on ASCII whitespace, with only A to Z lowercased. A text with
    fewer than ``shingle_words`` words is one shingle. A text that is null or has no words has an
    empty set and no links. Ids must be integers. Rows with a null id are dropped, and rows with the
    same id must have the same text and count as one document. Other input columns are ignored, and
    empty input gives an empty result.

    The remaining settings affect performance only. A shingle's frequency class is the number of
    ``class_limits`` that its frequency exceeds, and ``arities`` sets how many shingles of each
    class are combined into a signature.
    """

    threshold: Fraction = Fraction(4, 5)
    shingle_words: int = 5
    id_col: str = "doc_id"
    text_col: str = "text"
    class_limits: Sequence[int] = (8, 128, 8192)
    arities: Sequence[int] = (1, 2, 2, 3)
    block_tokens: int = 100_000
    broadcast_bytes: int = BROADCAST_BYTES

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if (
            not 0 < self.threshold <= 1
            or len(self.arities) != len(self.class_limits) + 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1], and each class needs its arity"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's id, ``n_shingles`` and ``component_id``.

        ``component_id`` is the minimum id in the document's connected component. Only the links
        needed to connect each component are generated.
        """
        membership, links = self._join(docs, all_links=False)
        labels = connected_components(materialise(links), local_links=0)
        min_ids = labels.groupBy("component").agg(
            F.expr("min(node) least"), F.expr("count(*) nodes")
        )
        labels = self._lookup(labels, min_ids, "component", "inner", "nodes")
        labels = labels.selectExpr("node AS class_id", "least")
        return self._lookup(membership, labels, "class_id", "left", None).select(
            F.col("id").alias(self.id_col),
            F.col("size").alias("n_shingles"),
            F.coalesce("least", "class_id").alias("component_id"),
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all ``(left_id, right_id, similarity)`` links between classes, and the membership.

        The membership table has each document's id, ``n_shingles`` and ``class_id``, the minimum id
        with an identical shingle set. Links refer to classes by that id, with the smaller id first.
        """
        membership, links = self._join(docs, all_links=True)
        links = links.selectExpr(
            "least(source, target) AS left_id",
            "greatest(source, target) AS right_id",
            "similarity",
        )
        return links, membership.toDF(self.id_col, "n_shingles", "class_id")

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the minimum id per component and rows with a null id."""
        duplicates = self.components(docs).filter(
            F.col(self.id_col) != F.col("component_id")
        )
        key = [self.id_col]
        return size_aware_join(
            docs, duplicates.select(key), key, "left_anti", self.broadcast_bytes
        )

    def _join(self, docs: DataFrame, all_links: bool) -> tuple[DataFrame, DataFrame]:
        docs = docs.select(F.col(self.id_col).cast("long"), self.text_col).toDF(
            "id", "text"
        )
        docs = docs.filter("id IS NOT NULL")
        summaries = stored(
            summarise_shingle_sets(docs, self.shingle_words).distinct(), "set-summaries"
        )
        classes = materialise(
            summaries.filter("size > 0")
            .groupBy("fingerprint", "size")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )
        duplicates = classes.filter("copies > 1").selectExpr(
            "fingerprint", "id AS class_id", "copies"
        )
        membership = self._lookup(
            summaries, duplicates, "fingerprint", "left", "copies"
        )
        membership = membership.selectExpr(
            "id", "size", "nvl(class_id, id) AS class_id"
        )

        sets = stored(
            with_shingle_sets(
                self._may_have_partner(docs, classes), self.shingle_words
            ),
            "sets",
        )
        entries, primary_buckets = self._index(sets)
        if all_links:
            assignments = self._seats(
                entries, primary_buckets.withColumn("anchored", F.lit(False))
            )
            return membership, self._verify(sets, assignments, all_links)

        anchor_links = materialise(
            self._verify(
                sets, _assign_anchor_blocks(primary_buckets), all_links, few=True
            )
        )
        anchored = anchor_links.selectExpr("target AS id", "true AS anchored")
        primary_buckets = materialise(
            primary_buckets.join(anchored, "id", "left").fillna({"anchored": False})
        )
        links = self._verify(sets, self._seats(entries, primary_buckets), all_links)
        return membership, links.union(anchor_links).filter("source != target")

    def _may_have_partner(self, docs: DataFrame, classes: DataFrame) -> DataFrame:
        """Return the representatives with few enough exclusive shingles to reach the threshold."""
        n_shingles = classes.agg(F.sum("size")).first()[0] or 0
        fraction = min(1.5 * (1 - self.threshold) + 0.01, 1)
        numerator, denominator = self.threshold.as_integer_ratio()
        candidate_ids = (
            classes.join(
                count_exclusive_shingles(
                    docs, self.shingle_words, fraction, n_shingles
                ),
                "id",
                "left",
            )
            .filter(f"(size - nvl(own, 0)) * {denominator} >= size * {numerator}")
            .select("id")
        )
        return size_aware_join(
            docs, candidate_ids, ["id"], "left_semi", self.broadcast_bytes
        )

    def _index(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``(signature, id)`` entries for shared signatures, and each id's primary bucket."""
        index = stored(self._sign(sets), "signatures")
        # The anchor is the set with the fewest rare tokens, likely the original of its duplicates.
        # Packing that count and the id tie-breaker into one integer keeps the aggregation fast.
        anchor_sort_key = f"shiftleft(rare_tokens, 40) + pmod(id, {2**40})"
        buckets = (
            index.groupBy("signature")
            .agg(
                F.count("*").alias("crowd"),
                self._blocks(),
                F.expr(f"min_by(id, {anchor_sort_key}) AS anchor"),
            )
            .filter("crowd > 1")
        )
        # There are nearly as many buckets as entries, so only hot keys are ever broadcast.
        entries = lookup_join(
            index.drop("rare_tokens"), buckets, ["signature"], "inner", "crowd", 0
        )
        entries = stored(entries, "entries")
        primary_bucket = F.expr("max(struct(crowd, signature, blocks, anchor)) AS home")
        return entries, materialise(entries.groupBy("id", "size").agg(primary_bucket))

    def _sign(self, sets: DataFrame) -> DataFrame:
        """Return one ``(id, size, rare_tokens, signature)`` row per signature of each set."""
        postings = sets.select("id", F.explode("tokens").alias("token"))
        rank_sql = " + ".join(f"int(count > {limit})" for limit in self.class_limits)
        frequent = (
            postings.groupBy("token")
            .count()
            .filter(F.col("count") > self.class_limits[0])
        )
        ranked_tokens = (
            self._lookup(postings, frequent, "token", "inner", "count")
            .groupBy("id")
            .agg(F.expr(f"collect_list(struct(token, {rank_sql} AS rank)) AS frequent"))
        )
        arities, threshold = self.arities, self.threshold

        def compute_batch_signatures(*columns: pa.Array) -> pa.Array:
            batch_signatures = []
            for tokens, frequent_tokens, ranks in zip(
                *(c.to_numpy(zero_copy_only=False) for c in columns)
            ):
                classes = np.zeros(len(tokens), np.int8)
                if frequent_tokens is not None:
                    classes[np.searchsorted(tokens[:-1], frequent_tokens)] = ranks
                batch_signatures.append(
                    compute_signatures(tokens, classes, arities, threshold)
                )
            return to_list_array(batch_signatures)

        signatures = F.arrow_udf(compute_batch_signatures, "ARRAY<BIGINT>")(
            "tokens", "frequent.token", "frequent.rank"
        )
        return sets.join(ranked_tokens, "id", "left").select(
            "id",
            F.expr("bigint(size(tokens)) AS size"),
            F.expr(
                "bigint(size(tokens) - nvl(array_size(frequent), 0)) AS rare_tokens"
            ),
            F.explode(signatures).alias("signature"),
        )

    def _seats(self, entries: DataFrame, primary_buckets: DataFrame) -> DataFrame:
        """Return ``(id, is_guest, block)`` assignments that compare each candidate pair once.

        An anchor group (``party``) holds the sets with the same anchor and ``anchored`` flag, which
        marks those linked to the anchor. Sets in an anchored group are already connected and aren't
        compared with each other, so the work for a huge cluster of near duplicates stays linear in
        its size. Smaller groups probe the blocks of larger ones.
        """
        members = primary_buckets.selectExpr(
            "id", "size", "struct(home.anchor, anchored) AS tie"
        )
        anchor_groups = members.groupBy("tie").agg(
            F.count("*").alias("sets"), self._blocks()
        )
        members = self._lookup(
            members, anchor_groups, "tie", "inner", "sets"
        ).selectExpr(
            "id", "struct(sets, tie.*) AS party", "pmod(xxhash64(id), blocks) AS part"
        )
        signature_blocks = (
            entries.select("id", "signature").join(members, "id").drop("id").distinct()
        )
        probe_blocks = (
            signature_blocks.selectExpr("signature", "party AS visitors")
            .join(signature_blocks, "signature")
            .filter(
                "visitors < party OR visitors = party AND part > 0 AND NOT party.anchored"
            )
            .groupBy("visitors")
            .agg(F.expr("collect_set(struct(party, part))"))
            .toDF("party", "blocks")
        )
        probes = (
            self._lookup(members, probe_blocks, "party", "inner", None)
            .selectExpr("id", "struct(party, part) AS own", "explode(blocks) AS block")
            .filter("own < block")
        )
        return members.selectExpr(
            "id", "false AS is_guest", "struct(party, part) AS block"
        ).union(probes.selectExpr("id", "true", "block"))

    def _blocks(self) -> Column:
        """Return an aggregate expression for the number of blocks that a group of sets needs."""
        return F.expr(
            f"ceil(sum(size + {_SET_WEIGHT}) / {self.block_tokens}) AS blocks"
        )

    def _verify(
        self,
        sets: DataFrame,
        assignments: DataFrame,
        all_links: bool,
        few: bool = False,
    ) -> DataFrame:
        """Join the sets to their block assignments and compare them within each block.

        Assignments may be broadcast only if ``few`` is true, meaning that few sets have any.
        """
        blocks_by_id = assignments.groupBy("id").agg(
            F.expr("collect_list(struct(block, is_guest)) AS seats")
        )
        assigned = size_aware_join(
            sets, blocks_by_id, ["id"], "inner", self.broadcast_bytes if few else 0
        )
        return compare_in_blocks(
            assigned.selectExpr("*", "inline(seats)"), self.threshold, all_links
        )

    def _lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key: str,
        how: str,
        count_col: str | None,
    ) -> DataFrame:
        return lookup_join(df, lookup_df, [key], how, count_col, self.broadcast_bytes)


def _assign_anchor_blocks(primary_buckets: DataFrame) -> DataFrame:
    """Assign blocks so that each set in a multi-block primary bucket is compared with its anchor."""
    block = "struct(home.anchor, pmod(xxhash64(id), home.blocks) AS part)"
    probes = primary_buckets.filter("home.blocks > 1").selectExpr(
        "id", "true AS is_guest", f"{block} block"
    )
    return probes.union(probes.selectExpr("block.anchor", "false", "block").distinct())
