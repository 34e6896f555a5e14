import json
import os
import random
from hashlib import sha256
from struct import pack

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridegrid.functions.literals import create_local_df
from ridegrid.llm.bpe import Codec, Vocabulary, decode_tokens, encode_texts
from ridegrid.llm.jobs import token_digests
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    read_texts_by_id,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

TEXT_FRAGMENTS = [
    *"the ing Qzx aaa 's 'LL 12 !! … ΟΔΟΣ İ ß 中文 😀 ́ <|endoftext|> <|startoftext|> </w>".split(),
    *" \n\t\x00\x1c\x85  ",
]


def vocabulary(name: str) -> Vocabulary:
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_digests_match_tokenizers_library(spark, corpus):
    tokenizer = Tokenizer.from_str(Vocabulary.load().definition)
    expected = []
    for doc_id, text in read_texts_by_id(corpus).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = (
            pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(output).hexdigest() for output in outputs))
        )
    assert_same_rows(collect_rows(token_digests(spark, corpus)), expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_codec_matches_reference_on_mixed_scripts_whitespace_and_special_tokens(name):
    rng, vocab = random.Random(5), vocabulary(name)
    codec = Codec(vocab)
    tokenizer = Tokenizer.from_str(vocab.definition)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(1500)
    ]
    texts += ["".join(rng.choices("aeinrst", k=length)) for length in range(1, 200)]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    decoded = tokenizer.decode_batch(expected, skip_special_tokens=False)
    assert codec.decode(ids).to_pylist() == decoded


def test_encoding_matches_reference_across_basic_multilingual_plane():
    vocab = Vocabulary.load()
    characters = (chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000)
    texts = [f"a{char}̣!{char}" for char in characters]
    expected = Tokenizer.from_str(vocab.definition).encode_batch(
        texts, add_special_tokens=False
    )
    actual = Codec(vocab).encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids, encoding in zip(texts, actual, expected)
        if ids != encoding.ids
    ] == []


def test_forced_cuts_occur_only_where_no_token_spans_the_byte_pair():
    cuts = Codec(Vocabulary.load()).forced_cuts(np.frombuffer(b"the$%ing", np.uint8))
    assert cuts.tolist() == [False, False, True, True, True, False, False]


def test_edge_case_rows_round_trip_losslessly(spark):
    lossless_vocab = vocabulary("byte_bpe_50k.json")
    docs = with_conflicting_columns(
        make_docs_df(spark, EDGE_CASE_TEXTS), "token_ids n_tokens decoded"
    ).coalesce(1)
    rows = decode_tokens(encode_texts(docs, lossless_vocab), lossless_vocab).collect()
    assert [row.decoded for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]
    assert all(row.n_tokens == len(row.token_ids) for row in rows)

    edge_case_ids = create_local_df(
        spark, [(None,), ([],), ([64, None, -1, 10**6, 65],)], "ids ARRAY<INT>"
    )
    decoded = decode_tokens(edge_case_ids.coalesce(1), lossless_vocab, "ids")
    assert [row.decoded for row in decoded.collect()] == ["", "", "ab"]


def test_rejects_unsupported_tokenizer(tmp_path):
    definition = json.loads(Vocabulary.load().definition) | {
        "normalizer": {"type": "NFKD"}
    }
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="supported"):
        Vocabulary.load(str(tmp_path / "other.json"))
