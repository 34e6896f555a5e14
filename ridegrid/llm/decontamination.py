"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.columns import let
from ridegrid.llm.phrase_index import PhraseIndex, terms
from ridegrid.operators.joins import BROADCAST_BYTES, lookup_join, size_aware_join
from ridegrid.workspace import materialise

WINDOW_WORDS = 10
SLOP = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per document with its n-gram overlap with the ``(item_id, text)`` benchmark.

    An n-gram is ``window_words`` consecutive words of an item, or all the words of a shorter item.

    * ``n_words`` and ``n_hit``: the total word count and the count within exact n-gram matches.
    * ``item_ids`` and ``n_items``: the sorted ids and the count of items with an exact match.
    * ``contaminated``: whether the document has any exact match.
    * ``n_near_hit``: like ``n_hit``, but allowing up to ``slop`` extra words within a match.

    Texts are searched in full, and null or empty texts have no words. Rows with the same id count
    as one document, and rows with a null id are dropped. Items with a null id count towards hits
    but aren't listed. An empty benchmark produces no hits. Other input columns are ignored.
    """
    ngrams = _build_ngrams(benchmark, window_words)
    vocabulary = ngrams.select(F.explode("terms").alias("term"))
    index = PhraseIndex.build(docs, vocabulary, id_col, text_col, broadcast_bytes)

    item_lookup = ngrams.select("phrase_id", "item_ids")
    matches = index.search(ngrams, slop).withColumn(
        "words", F.expr("sequence(start, end - 1)")
    )
    hit_stats = (
        lookup_join(
            matches,
            item_lookup,
            ["phrase_id"],
            "inner",
            broadcast_bytes=broadcast_bytes,
        )
        .selectExpr(
            "doc_id", "exact", "inline(arrays_zip(words, item_ids)) AS (word, item_id)"
        )
        .groupBy("doc_id")
        .agg(
            F.expr("size(collect_set(if(exact, word, NULL))) AS n_hit"),
            F.expr("size(collect_set(word)) AS n_near_hit"),
            F.expr("sort_array(collect_set(if(exact, item_id, NULL))) AS item_ids"),
        )
    )
    return (
        index.lengths()
        .join(hit_stats, "doc_id", "left")
        .withColumn("item_ids", F.coalesce("item_ids", F.array()))
        .selectExpr(
            f"doc_id AS `{id_col}`",
            "n_words",
            "bigint(nvl(n_hit, 0)) AS n_hit",
            "bigint(size(item_ids)) AS n_items",
            "item_ids",
            "nvl(n_hit, 0) > 0 AS contaminated",
            "bigint(nvl(n_near_hit, 0)) AS n_near_hit",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``. Rows with a null id are kept."""
    report = find_contamination(docs, benchmark, window_words, 0, id_col, text_col)
    return size_aware_join(
        docs, report.filter("contaminated").select(id_col), [id_col], "left_anti"
    )


def _build_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``(terms, item_ids, phrase_id)`` for each distinct benchmark n-gram."""

    def to_ngrams(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(words, start, window_words))

    return materialise(
        benchmark.select(
            "item_id", F.explode(let(terms("text"), to_ngrams)).alias("terms")
        )
        .filter("size(terms) > 0")
        .groupBy("terms")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("phrase_id", F.unhex(F.md5(F.concat_ws(" ", "terms"))))
    )
