"""All credentials in these tests are fake."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from ridegrid.llm.automaton import compile_patterns
from ridegrid.llm.jobs import secret_findings
from ridegrid.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import make_docs_df, read_texts_by_id, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

# Secret kind -> (regex, minimum length of its last capture group).
BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
TEXT_FRAGMENTS = [
    *"token Passwd API_KEY apikey secret AKIA = = : \" '".split(),
    *"abc 0123456789ab QRSTUVWX é 😀 . ſecret".split(),
    " ",
    "\n",
]


def base_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner() -> SecretScanner:
    return SecretScanner(RULES)


def test_findings_match_reference_regexes(spark, corpus):
    expected = []
    for doc_id, text in read_texts_by_id(corpus).items():
        spans = base_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS]
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert_same_rows(collect_rows(secret_findings(spark, corpus)), expected)


def test_random_near_misses_and_overlaps(scanner):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(120))) for _ in range(3000)
    ]
    texts += [
        "token=token: abcdefgh",
        "password=" + "x" * 20_000,
        "f" * 5000 + " " + "f" * 23,
    ]
    actual = [
        [s[:3] for s in spans if s.kind in BASE_PATTERNS]
        for spans in scanner.scan(pa.array(texts))
    ]
    assert actual == [base_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(BASE_PATTERNS)


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", "ghp_" + "X" * 36),
        ("google", "AIza" + "X" * 35),
        ("slack", "xoxb-" + "0000-" * 4),
        ("stripe", "sk_test_" + "X" * 20),
        ("jwt", "eyJXXXXXXXXX.eyJXXXXXXXXX.XXXXXXXX"),
        ("bearer", "Authorization: Bearer " + "X" * 16),
        ("url_password", "://nobody:madeup@"),
        (
            "private_key",
            "-----BEGIN EC PRIVATE KEY-----\nXXXX\nXX==\n-----END EC PRIVATE KEY-----",
        ),
    ],
)
def test_detects_additional_secret_kinds(scanner, kind, secret):
    full_spans, truncated_spans = scanner.scan(pa.array([f"é {secret} é", secret[:12]]))
    assert ([span[:3] for span in full_spans], truncated_spans) == (
        [(kind, 2, 2 + len(secret))],
        [],
    )


@pytest.mark.parametrize(
    "pattern", ["(a|bc)*c", "a{2,3}(b?c){2,}", "(?i)[^A]+b|", r"(?:a*b*)*\x63.{2}"]
)
def test_automaton_agrees_with_python_regex(pattern):
    forward_dfa = compile_patterns([pattern])
    reverse_dfa = compile_patterns([pattern], True)
    rng = random.Random(4)
    fullmatch = re.compile(pattern.encode()).fullmatch
    for _ in range(200):
        data = bytes(rng.choices(b"abc", k=9))
        ends = [
            max([start, *(end for end in range(10) if fullmatch(data, start, end))])
            for start in range(9)
        ]
        assert [forward_dfa.longest_match(data, start) for start in range(9)] == ends
        states = reverse_dfa.run(np.frombuffer(data[::-1], np.uint8))[::-1]
        assert reverse_dfa.accepts[states].tolist() == [
            end > start for start, end in enumerate(ends)
        ]


def test_compiler_minimizes_automata_and_rejects_unsupported_patterns():
    assert len(compile_patterns(["(a|b)*abb"]).transitions) == 5
    assert len(compile_patterns(["ax|bx|cx"]).transitions) == 4
    for pattern in ("^a", r"(a)\1", "a+?", "(?=a)b"):
        with pytest.raises(ValueError, match="deterministic"):
            compile_patterns([pattern])
    with pytest.raises(ValueError, match="states"):
        compile_patterns(["[ab]*a[ab]{12}"], max_states=100)


def test_finds_and_redacts_secrets_in_edge_case_rows(spark):
    secret_text = f'😀 token = "{"ab12" * 8}" and AKIA{"X" * 16}.'
    long_text = "word " * 200_000
    texts = [None, "", "clean", secret_text, secret_text, f"{long_text}secret:madeup"]
    docs_df = with_conflicting_columns(make_docs_df(spark, texts), "secrets n_secrets")
    findings = find_secrets(docs_df, BASE_RULES).collect()
    assert [len(row.secrets) for row in findings] == [0, 0, 0, 3, 3, 1]

    redacted_df = redact_secrets(docs_df, BASE_RULES)
    redacted_text = '😀 token = "[SECRET]" and [SECRET].'
    expected = [
        None,
        "",
        "clean",
        redacted_text,
        redacted_text,
        f"{long_text}secret:[SECRET]",
    ]
    assert [row.text for row in redacted_df.collect()] == expected
    assert not any(map(base_spans, expected[1:]))
