import random
import re
from unittest.mock import patch

from ridegrid.functions.literals import create_local_df
from ridegrid.llm import phrase_index
from ridegrid.llm.decontamination import drop_contaminated, find_contamination
from ridegrid.llm.jobs import benchmark_overlap, read_table
from ridegrid.llm.phrase_index import PhraseIndex, terms
from ridegrid.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    session_settings,
)


def test_overlap_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        benchmark_overlap(spark, corpus), "exact_benchmark_overlap", corpus
    )


def test_tokenization_splits_on_and_lowercases_only_ascii(spark):
    # Synthetic inputs: every ASCII character, non-ASCII uppercase letters, and invalid UTF-8.
    synthetic_texts = [
        *(f"{c}A{c}{c}b{c}" for c in map(chr, range(128))),
        "ÉCOLE \u212aB İI Σ A\xa0B",
    ]
    texts = [(text or "").encode() for text in [*EDGE_CASE_TEXTS, *synthetic_texts]] + [
        b"A\xffB C\x80 D"
    ]
    expected = [
        re.findall("[0-9a-z\x80-\U0010ffff]+", text.lower().decode(errors="replace"))
        for text in texts
    ]
    docs = spark.createDataFrame(
        enumerate(texts), "doc_id BIGINT, text BINARY"
    ).selectExpr("doc_id", "string(text) AS text")
    assert sorted(collect_rows(docs.select("doc_id", terms("text")))) == list(
        enumerate(expected)
    )
    assert sorted(collect_rows(PhraseIndex.build(docs).postings)) == sorted(
        (term, doc_id, position)
        for doc_id, words in enumerate(expected)
        for position, term in enumerate([*words, ""])
    )


def test_indexing_lowercases_once_per_word_instead_of_full_text(spark, odd_corpus):
    vocabulary = create_local_df(
        spark, [("alpha",), ("alpha",), (None,)], "term STRING"
    )
    with patch.object(phrase_index, "stored", wraps=phrase_index.stored) as spy:
        index = PhraseIndex.build(
            read_table(spark, odd_corpus, "documents"), vocabulary
        )
    plan = get_executed_plan(spy.call_args.args[0])
    assert re.findall(r"translate\((\w+)", plan) == ["word"]
    assert "regexp_extract_all" not in plan
    alpha_id = index.numbers.filter("term = 'alpha'").first().number
    assert index.postings.filter(f"term = {alpha_id}").count() == 2


def test_vocabulary_is_dictionary_encoded_and_searchable_by_term(spark):
    texts = [(1, "b A x c"), (1, "b A x c"), (2, "a b"), (3, None), (None, "b a c")]
    docs = create_local_df(spark, texts, "doc_id BIGINT, text STRING")
    vocabulary = create_local_df(
        spark, zip([*"abcca", "unseen", "", None]), "term STRING"
    )
    index = PhraseIndex.build(docs, vocabulary, broadcast_bytes=0)
    assert dict(index.postings.dtypes)["term"] == "bigint"
    assert sorted(collect_rows(index.lengths())) == [(1, 4), (2, 2), (3, 0)]

    phrases = [[*"bac"], [*"ab"], [*"ax"], ["a", "unseen"], ["a", None], [], None]
    phrases_df = create_local_df(
        spark, enumerate(phrases), "phrase_id INT, terms ARRAY<STRING>"
    )
    assert sorted(collect_rows(index.search(phrases_df, 1))) == [
        (0, 1, 0, 4, False),
        (1, 2, 0, 2, True),
    ]


def test_phrases_sharing_a_term_avoid_sort_merge_join(spark):
    index = PhraseIndex.build(make_docs_df(spark, ["the cat", "the dog", None]))
    phrases = [(1, ["the", "cat"]), (2, ["the", "dog"])]
    phrases_df = create_local_df(spark, phrases, "phrase_id INT, terms ARRAY<STRING>")
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.object(
            phrase_index, "materialise", wraps=phrase_index.materialise
        ) as spy,
    ):
        index.search(phrases_df)
    assert "SortMergeJoin" not in get_executed_plan(spy.call_args_list[0].args[0])


def find_earliest_match_end(
    words: list[str], start: int, phrase: list[str]
) -> int | None:
    remaining = iter(enumerate(words[start:], start + 1))
    ends = [
        next((end for end, word in remaining if word == term), None) for term in phrase
    ]
    return ends[-1] if ends[:1] == [start + 1] else None


def test_proximity_search_matches_brute_force_with_zero_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_BUSY_KEYS", 2)
    rng, slop = random.Random(6), 2
    texts = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randrange(40)) for _ in range(30)
    ]
    phrases = [rng.choices("abcdef", k=i % 6) for i in range(40)]
    expected = [
        (phrase_id, doc_id, start, end, end - start == len(phrase))
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for start in range(len(words))
        if (end := find_earliest_match_end(words, start, phrase))
        and end - start <= len(phrase) + slop
    ]
    index = PhraseIndex.build(
        make_docs_df(spark, map(" ".join, texts)), broadcast_bytes=0
    )
    phrases_df = create_local_df(
        spark, enumerate(phrases), "phrase_id INT, terms ARRAY<STRING>"
    )
    assert_same_rows(collect_rows(index.search(phrases_df, slop)), expected)


def test_candidates_are_verified_by_block_and_match_across_block_boundaries(spark):
    slop = 2
    phrases = [[*"aabc"], [*"cbaa"], [f"w{n}" for n in range(150)]]
    passage = [*"axaxbcbxaxaxxabc", *phrases[2][:70], "x", *phrases[2][70:]]
    texts = [["a"] * offset + passage for offset in range(70)]
    expected = [
        (phrase_id, doc_id, start, end, end - start == len(phrase))
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for start in range(len(words))
        if (end := find_earliest_match_end(words, start, phrase))
        and end - start <= len(phrase) + slop
    ]
    docs = make_docs_df(spark, [*map(" ".join, texts), None, ""])
    phrases_df = create_local_df(
        spark, enumerate(phrases), "phrase_id INT, terms ARRAY<STRING>"
    )
    matches = PhraseIndex.build(docs.union(docs)).search(phrases_df, slop)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            r"hashpartitioning\(.*position", get_executed_plan(matches)
        )
        assert_same_rows(collect_rows(matches), expected)


def test_handles_nulls_and_duplicates_in_docs_and_benchmark(spark):
    texts = [
        (1, "A b, c d"),
        (1, "A b, c d"),
        (2, "a x b c"),
        (3, None),
        (None, "a b c"),
        (4, "q r"),
    ]
    items = [
        ("k", "a b c d"),
        ("k", "a b c d"),
        ("j", "b c d"),
        (None, "q"),
        ("m", None),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, texts, "doc_id BIGINT, text STRING"),
        "term n_hit position",
    )
    benchmark = with_conflicting_columns(
        create_local_df(spark, items, "item_id STRING, text STRING"), "terms"
    )
    assert sorted(
        collect_rows(find_contamination(docs, benchmark, window_words=3))
    ) == [
        (1, 4, 4, 2, ["j", "k"], True, 4),
        (2, 4, 0, 0, [], False, 4),
        (3, 0, 0, 0, [], False, 0),
        (4, 2, 1, 0, [], True, 1),
    ]
    clean_docs = drop_contaminated(docs, benchmark, window_words=3)
    assert clean_docs.columns == docs.columns
    assert {row.doc_id for row in clean_docs.collect()} == {2, 3, None}
