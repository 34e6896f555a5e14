import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from ridegrid.functions.literals import create_local_df
from ridegrid.llm.licence_templates import TEMPLATES
from ridegrid.llm.licences import scan_licences
from ridegrid.operators import joins
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

FILES_SCHEMA = "doc_id BIGINT, path STRING, text STRING"
MIT = f"MIT License\n\nCopyright (c) 2020 Made-up Holder\n\n{dict(TEMPLATES)['MIT']}"
APACHE_HEADER = "# " + dict(TEMPLATES)["Apache-2.0"].replace("\n       ", "\n#")


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6], ids=["shuffled", "broadcast"])
def test_uses_own_notice_or_inherits_nearest_licence_file(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "_BUSY_KEYS", 1)
    gpl = "This work is licensed under the GNU General Public License, version 3."
    cases = [
        ("a/LICENSE.txt", MIT, "MIT", "own", "a/LICENSE.txt"),
        ("a/LICENSE-old", "Ask us first.", "NOASSERTION", "own", "a/LICENSE-old"),
        (
            "a/license.py",
            "def check_license(): pass",
            "MIT",
            "inherited",
            "a/LICENSE.txt",
        ),
        ("/a//b/c/deep.txt", None, "MIT", "inherited", "a/LICENSE.txt"),
        (
            "a/b/main.py",
            f"{APACHE_HEADER}\n{generate_text(1, 300)}",
            "Apache-2.0",
            "own",
            "a/b/main.py",
        ),
        ("a/gpl/COPYING", gpl, "GPL-3.0", "own", "a/gpl/COPYING"),
        ("a/gpl/x/y.c", "", "GPL-3.0", "inherited", "a/gpl/COPYING"),
        ("a/gpl/x/y.c", "", "GPL-3.0", "inherited", "a/gpl/COPYING"),
        ("a/odd/licence", None, "NOASSERTION", "own", "a/odd/licence"),
        ("a/odd/z", "text", "NOASSERTION", "inherited", "a/odd/licence"),
        ("ab/z", "text", None, None, None),
        (
            "end",
            f"{generate_text(2, 50_000)}. Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "own",
            "end",
        ),
        (None, "Released under the MIT License.", "MIT", "own", None),
        (None, None, None, None, None),
        ("", "", None, None, None),
    ]
    files = create_local_df(spark, [(None, *case[:2]) for case in cases], FILES_SCHEMA)
    files = with_conflicting_columns(files, "licence folder notice id")
    actual = scan_licences(files, broadcast_bytes=broadcast_bytes).drop(
        "doc_id", "similarity"
    )
    assert_same_rows(
        collect_rows(actual), [(path, *expected) for path, _, *expected in cases]
    )


def test_similarity_matches_reference_tfidf_cosine(spark):
    def count_terms(text: str) -> Counter:
        words = re.findall(r"[a-z]+|\d+(?:\.\d+)?", text.lower())
        return Counter([*words, *pairwise(words)])

    doc_freq = Counter(
        term for _, template in TEMPLATES for term in count_terms(template)
    )

    def vectorise(text: str) -> dict:
        weights = {
            term: (1 + math.log(count))
            * math.log1p(len(TEMPLATES) / max(doc_freq[term], 1))
            / (1 if doc_freq[term] else 2)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(text: str, template: str) -> float:
        template_vector = vectorise(template)
        return sum(
            weight * template_vector.get(term, 0)
            for term, weight in vectorise(text).items()
        )

    texts = [f"Copyright 2021 Somebody. {template}" for _, template in TEMPLATES]
    files = create_local_df(
        spark, [(n, f"{n}/LICENSE", text) for n, text in enumerate(texts)], FILES_SCHEMA
    )
    rows = sorted(scan_licences(files).collect())
    for row, text, (licence, template) in zip(rows, texts, TEMPLATES, strict=True):
        assert row.licence == licence
        assert row.similarity == pytest.approx(cosine_similarity(text, template), 1e-5)


def test_breaks_ties_alphabetically_and_handles_empty_input(spark):
    tied_templates = [("Zeta", "Licensed to all."), ("Alpha", "Licensed to all.")]
    files = create_local_df(spark, [(1, "x", "Licensed to all.")], FILES_SCHEMA)
    assert scan_licences(files, tied_templates).first().licence == "Alpha"
    assert scan_licences(files.limit(0)).collect() == []
