"""Detect each file's licence from its own text, or inherit it from an ancestor directory.

Notices are matched to templates by the cosine similarity of sparse TF-IDF vectors, computed as a
join on shared terms. Inheritance joins each distinct directory's ancestors to the directories that
contain a licence file. Texts are scanned once, and only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions.literals import nested_literal
from ridegrid.llm.columns import let, null_to_empty
from ridegrid.llm.licence_templates import TEMPLATES
from ridegrid.operators.joins import BROADCAST_BYTES, lookup_join
from ridegrid.workspace import stored

MIN_SIMILARITY = 0.6
UNRECOGNISED = "NOASSERTION"

_LICENCE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying)([-_][^.]*)?(\.(md|rst|txt))?$"
# Nearly every sentence in a legal notice contains one of these stems.
_LEGAL_STEMS = (
    "licen",
    "rights",
    "permission",
    "warrant",
    "distribut",
    "public domain",
    "the software",
)


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each file's id, ``path``, ``licence``, ``origin``, ``similarity`` and ``found_in``.

    Licence files, such as LICENSE or COPYING, are matched on their full text. Other files are
    matched on the sentences that contain legal terms, wherever they appear. The most similar
    ``(licence, text)`` template is accepted if it reaches ``min_similarity``, with ties broken by
    licence name. An unmatched licence file is NOASSERTION and overrides those in its ancestors.

    ``origin`` is ``own``, or ``inherited`` from the nearest directory with a licence file. If that
    directory has several, the one with the highest similarity is used. ``found_in`` is the path of
    the file that declares the licence. All four columns are null where no licence applies.

    A null or empty text has no notice, and a file with a null path inherits nothing. Each input row
    produces one output row, regardless of duplicates or its id. Other input columns are ignored.
    """
    path_parts = F.array_remove(F.split(F.col(path_col), "/"), "")
    is_licence_file = F.coalesce(
        F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENCE_FILE_PATTERN),
        F.lit(False),
    )
    text = F.lower(null_to_empty(text_col))
    notices = files.select(
        F.col(id_col).alias("id"),
        F.col(path_col).alias("path"),
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "folder"
        ),
        is_licence_file.alias("is_licence_file"),
        F.when(is_licence_file, text)
        .otherwise(let(text, _extract_licence_notice))
        .alias("notice"),
    )
    notices = stored(notices, "notices").withColumn("wording", F.sha2("notice", 256))

    distinct_notices = (
        notices.filter("notice IS NOT NULL").select("wording", "notice").distinct()
    )
    matches = _match_templates(distinct_notices, templates).filter(
        F.col("similarity") >= min_similarity
    )
    declared = lookup_join(
        notices.drop("notice"), matches, ["wording"], "left", None, broadcast_bytes
    )
    declared = declared.selectExpr(
        "id",
        "path",
        "folder",
        "is_licence_file",
        f"""if(
            is_licence_file OR licence IS NOT NULL,
            struct(nvl(licence, '{UNRECOGNISED}') AS licence, similarity, path AS found_in),
            NULL
        ) AS own""",
    )
    inherited = _resolve_inherited_licences(declared, broadcast_bytes)
    return (
        lookup_join(declared, inherited, ["folder"], "left", None, broadcast_bytes)
        .withColumn("applies", F.coalesce("own", "inherited"))
        .selectExpr(
            f"id AS `{id_col}`",
            "path",
            "applies.licence",
            "nvl2(own, 'own', nvl2(inherited, 'inherited', NULL)) AS origin",
            "applies.similarity",
            "applies.found_in",
        )
    )


def _extract_licence_notice(text: Column) -> Column:
    """Concatenate the distinct sentences that contain legal terms, or return null if none do."""

    def has_legal_terms(segment: Column) -> Column:
        return F.exists(F.lit(list(_LEGAL_STEMS)), lambda stem: segment.contains(stem))

    sentences = F.split(text, r"\n|(?<=[^ ]{2}[.!?]) ")
    return F.when(
        has_legal_terms(text),
        F.concat_ws(" ", F.array_distinct(F.filter(sentences, has_legal_terms))),
    )


def _compute_term_weights(df: DataFrame, *key_cols: str) -> DataFrame:
    """Compute log-scaled term frequencies for the unigrams and bigrams of each ``notice``."""

    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    words = F.regexp_extract_all(
        F.lower("notice"), F.lit(r"\p{L}+|[0-9]+(\.[0-9]+)?"), 0
    )
    return (
        df.select(*key_cols, F.explode(let(words, append_bigrams)).alias("term"))
        .groupBy(*key_cols, "term")
        .agg(F.expr("1 + ln(count(*)) AS tf"))
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of each template term's ``idf`` and L2-normalised ``postings``."""
    exploded = F.posexplode(nested_literal(list(templates), "ARRAY<ARRAY<STRING>>"))
    templates_df = spark.range(1).coalesce(1).select(exploded.alias("template", "pair"))
    templates_df = templates_df.selectExpr(
        "template", "pair[0] AS licence", "pair[1] AS notice"
    )
    doc_frequency = F.count("*").over(Window.partitionBy("term"))
    norm = F.sqrt(
        F.sum(F.expr("pow(tf * idf, 2)")).over(Window.partitionBy("template"))
    )
    return (
        _compute_term_weights(templates_df, "template", "licence")
        .withColumn("idf", F.log1p(len(templates) / doc_frequency))
        .withColumn("weight", F.expr("tf * idf") / norm)
        .groupBy("term", "idf")
        .agg(F.expr("collect_list(struct(template, licence, weight)) AS postings"))
    )


def _match_templates(
    notices: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the best ``(wording, licence, similarity)`` for each notice with any template term."""
    index = _build_template_index(notices.sparkSession, templates)
    # Out-of-vocabulary terms, like a copyright holder's name, add to the norm with a mid-range IDF.
    vectors = lookup_join(
        _compute_term_weights(notices, "wording"), index, ["term"]
    ).selectExpr(
        "wording", f"tf * nvl(idf, ln(1 + {len(templates)}) / 2) AS value", "postings"
    )
    norms = vectors.groupBy("wording").agg(F.expr("sqrt(sum(value * value)) AS norm"))
    return (
        vectors.selectExpr("wording", "value", "inline(postings)")
        .groupBy("wording", "template", "licence")
        .agg(F.expr("round(sum(value * weight), 9) AS product"))
        .groupBy("wording")
        .agg(F.expr("min(struct(-product AS distance, licence)) AS best"))
        .join(norms, "wording")
        .selectExpr(
            "wording", "best.licence", "round(-best.distance / norm, 6) AS similarity"
        )
    )


def _resolve_inherited_licences(files: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Return ``(folder, inherited)`` for each directory with a licence file in it or an ancestor."""
    directory_licences = (
        files.filter("is_licence_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.expr("min_by(own, struct(-nvl(own.similarity, 0), own)) AS granted"))
    )
    ancestors = (
        files.select("folder")
        .distinct()
        .selectExpr("folder", "explode(sequence(0, size(folder))) AS depth")
        .withColumn("ancestor", F.expr("slice(folder, 1, depth)"))
    )
    return (
        lookup_join(
            ancestors, directory_licences, ["ancestor"], "inner", None, broadcast_bytes
        )
        .groupBy("folder")
        .agg(F.expr("max_by(granted, depth) AS inherited"))
    )
