"""Positional inverted index and phrase search, using only built-in Spark operations.

A phrase matches at a position if each term has a posting at that position plus the term's offset.
The shortest posting lists are intersected first, so the long lists of common words are read only
for the few remaining documents. Postings are shuffled by document and position, never by term,
which avoids skew even when one word makes up a third of the corpus.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.columns import lower_ascii, null_to_empty
from ridegrid.operators.joins import BROADCAST_BYTES, lookup_join
from ridegrid.workspace import materialise, stored

# Listed individually: Java regex uses a lookup table for characters but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# End-of-document sentinel whose position records the length. Real words are never empty.
_END_TERM = ""
_END_TERM_ID = -1
# Candidates are joined to postings in blocks of this many positions, regardless of document length.
_BLOCK_WORDS = 64


def terms(text_col: str) -> Column:
    """Split text into runs of digits, letters and non-ASCII characters, lowercasing only A-Z."""
    return F.transform(_words(text_col), _normalize_term)


def _words(text_col: str) -> Column:
    return F.array_remove(F.split(null_to_empty(text_col), f"[{_SEPARATORS}]+"), "")


def _normalize_term(word: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but is only safe for pure ASCII words."""
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(lower_ascii(word))


@dataclass(frozen=True)
class PhraseIndex:
    """Index of persisted ``(term, doc_id, position)`` postings with zero-based positions.

    If ``numbers``, a ``(term, number)`` mapping, is set, postings hold term ids instead of strings,
    which makes them cheaper to store, scan and look up.

    DataFrames joined to the postings are broadcast only if their measured size is at most
    ``broadcast_bytes``.
    """

    postings: DataFrame
    broadcast_bytes: int = BROADCAST_BYTES
    numbers: DataFrame | None = None

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        vocabulary: DataFrame | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> "PhraseIndex":
        """Index the full text of each document and write the postings to the shared directory.

        If the queries are known in advance, pass their ``term`` values as ``vocabulary`` to store
        only those posting lists, with terms encoded as ids. Null texts have no terms. Rows with a
        null id are dropped, and rows with the same id are treated as one document.
        """
        words = F.concat(_words(text_col), F.array(F.lit(_END_TERM)))
        postings = (
            docs.filter(F.col(id_col).isNotNull())
            .select(
                F.col(id_col).alias("doc_id"),
                F.posexplode(words).alias("position", "word"),
            )
            .withColumn("term", _normalize_term(F.col("word")))
        )
        term_ids = None
        if vocabulary is not None:
            term_ids = _assign_term_ids(vocabulary)
            postings = _encode_terms(postings, term_ids, broadcast_bytes)
        postings = stored(postings.select("term", "doc_id", "position"), "postings")
        return cls(postings, broadcast_bytes, term_ids)

    def lengths(self) -> DataFrame:
        """Return ``(doc_id, n_words)`` for each document."""
        ends = self.postings.filter(
            F.col("term") == (_END_TERM if self.numbers is None else _END_TERM_ID)
        )
        return ends.groupBy("doc_id").agg(
            F.max("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``(phrase_id, doc_id, start, end, exact)`` for each matching start position.

        ``phrases`` must have a unique ``phrase_id`` and a ``terms`` array. A match contains the
        terms in order with at most ``slop`` intervening words in total, and is ``exact`` if there
        are none. ``end`` is the exclusive end of the shortest match. Empty phrases never match.
        """
        plans = self._plan(phrases)
        candidates = materialise(self._intersect_rarest(plans, slop))
        doc_postings = self._lookup(
            self.postings,
            candidates.select("doc_id").distinct(),
            "doc_id",
            how="left_semi",
        )
        with_terms = self._lookup(
            candidates, plans.select("phrase_id", "terms"), "phrase_id"
        )
        term_matches = (
            _join_postings_in_range(
                with_terms.withColumn("length", F.size("terms")), doc_postings, slop
            )
            .withColumn(
                "offset", _explode_slop_positions(F.expr("position - origin"), slop)
            )
            .filter("get(terms, offset) = term")
            .groupBy("phrase_id", "doc_id", "origin", "length")
            .agg(F.expr("sort_array(collect_set(struct(offset, position))) AS places"))
            .filter("size(places) >= length")
        )
        return _match_terms_in_order(term_matches, slop)

    def _plan(self, phrases: DataFrame) -> DataFrame:
        """Find the two rarest terms and their distance for each phrase with all terms indexed."""
        term_counts = self.postings.groupBy("term").agg(F.count("*").alias("frequency"))
        phrase_terms = phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        if self.numbers is not None:
            phrase_terms = _encode_terms(
                phrase_terms, self.numbers, self.broadcast_bytes
            )
        return materialise(
            self._lookup(phrase_terms, term_counts, "term")
            .groupBy("phrase_id", "length")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(frequency, offset, term))) AS ranked"
                )
            )
            .filter("size(ranked) = length")
            .withColumn("second", F.expr("nvl(get(ranked, 1), ranked[0])"))
            .selectExpr(
                "phrase_id",
                "array_sort(ranked, (a, b) -> a.offset - b.offset).term AS terms",
                "ranked[0].term AS rarest",
                "ranked[0].offset AS offset",
                "second.term AS term",
                "second.offset - ranked[0].offset AS distance",
            )
        )

    def _intersect_rarest(self, plans: DataFrame, slop: int) -> DataFrame:
        """Find candidate starts ``(phrase_id, doc_id, origin)`` using the two rarest terms.

        Overlapping phrases often have the same term pair and distance, so share one intersection.
        """
        pair_keys = ["rarest", "term", "distance"]
        term_pairs = plans.groupBy("rarest").agg(
            F.expr("collect_set(struct(term, distance)) AS next")
        )
        probes = (
            self._lookup(
                self.postings.toDF("rarest", "doc_id", "anchor"), term_pairs, "rarest"
            )
            .selectExpr("doc_id", "anchor", "rarest", "inline(next)")
            .withColumn("drift", F.explode(F.sequence(F.lit(0), F.lit(slop))))
            .withColumn(
                "position", F.expr("anchor + distance + int(sign(distance)) * drift")
            )
        )
        second_postings = self._lookup(
            self.postings, plans.select("term").distinct(), "term", how="left_semi"
        )
        phrases_by_pair = plans.groupBy(pair_keys).agg(
            F.expr("collect_list(struct(phrase_id, offset)) AS users")
        )
        pair_matches = materialise(
            probes.join(second_postings, ["doc_id", "position", "term"], "left_semi")
        )
        return (
            self._lookup(pair_matches, phrases_by_pair, *pair_keys)
            .selectExpr("doc_id", "anchor", "inline(users)")
            .selectExpr("phrase_id", "doc_id", "anchor - offset AS origin")
        )

    def _lookup(
        self, df: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
    ) -> DataFrame:
        return lookup_join(df, lookup, keys, how, broadcast_bytes=self.broadcast_bytes)


def _assign_term_ids(vocabulary: DataFrame) -> DataFrame:
    """Build a ``(term, number)`` mapping of distinct terms and the end-of-document sentinel."""
    distinct_terms = (
        vocabulary.select("term").filter(F.col("term") != _END_TERM).distinct()
    )
    sentinel = vocabulary.sparkSession.range(1).select(
        F.lit(_END_TERM), F.lit(_END_TERM_ID)
    )
    # The ids depend on row order, so materialise them to keep them stable when reused.
    return materialise(
        distinct_terms.withColumn("number", F.monotonically_increasing_id()).union(
            sentinel
        )
    )


def _encode_terms(
    df: DataFrame, term_ids: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Replace ``term`` with its id, dropping rows with out-of-vocabulary terms."""
    matched = lookup_join(
        df, term_ids, ["term"], "inner", broadcast_bytes=broadcast_bytes
    )
    return matched.drop("term").withColumnRenamed("number", "term")


def _join_postings_in_range(
    candidates: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Range-join postings to each ``(doc_id, origin, length)`` span, padded by ``slop``."""

    def get_block_id(position: str) -> Column:
        return F.expr(f"({position}) DIV {_BLOCK_WORDS}")

    first = f"origin - {slop}"
    last = f"origin + length - 1 + {slop}"
    candidates = candidates.withColumn(
        "block", F.explode(F.sequence(get_block_id(first), get_block_id(last)))
    )
    postings = postings.withColumn("block", get_block_id("position"))
    # These rows compress well, so coalescing partitions by shuffle size would cause large sorts.
    num_partitions = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["doc_id", "block"]
    return (
        candidates.repartition(num_partitions, *join_keys)
        .join(postings.repartition(num_partitions, *join_keys), join_keys)
        .filter(f"position BETWEEN {first} AND {last}")
    )


def _explode_slop_positions(position: Column, slop: int) -> Column:
    return F.explode(F.sequence(position - slop, position + slop))


def _match_terms_in_order(term_matches: DataFrame, slop: int) -> DataFrame:
    """Greedily match a phrase's terms in order, starting from each posting of its first term."""
    last_match_expr = """aggregate(
        places,
        struct(0 AS offset, start AS position),
        (reached, place) -> if(
            place.offset = reached.offset + 1 AND place.position > reached.position, place, reached
        )
    )"""
    return (
        term_matches.withColumn(
            "start", F.expr("explode(filter(places, p -> p.offset = 0).position)")
        )
        .withColumn("last", F.expr(last_match_expr))
        .filter(f"last.offset = length - 1 AND last.position - start < length + {slop}")
        .groupBy("phrase_id", "doc_id", "start", "length")
        .agg(F.expr("min(last.position) + 1 AS end"))
        .selectExpr(
            "phrase_id", "doc_id", "start", "end", "end - start = length AS exact"
        )
    )
