import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from ridegrid.llm.bpe import Vocabulary
from ridegrid.llm.jobs import read_table
from ridegrid.workspace import stored
from tests.llm.support import generate_text, with_conflicting_columns, write_corpus


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = [generate_text(n, 60 + n) for n in range(40)]
    benchmark_text = generate_text(500, 30)
    low_quality_texts = [
        generate_text(n, 80).replace(" ", "$$$ ") for n in range(100, 112)
    ]
    # The credential is fake.
    secret_text = (
        f'{generate_text(200, 90)} token = "madeup123" {generate_text(201, 9)}'
    )
    long_text = generate_text(202, 30_000)
    edge_cases = [
        None,
        "",
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{generate_text(203, 50)} {benchmark_text}",
        secret_text,
        long_text,
    ]
    data_dir = write_corpus(
        tmp_path, clean_texts + low_quality_texts + edge_cases, [(1, benchmark_text)]
    )
    labels = pa.table({"doc_id": range(50), "quality": [1] * 40 + [0] * 10})
    pq.write_table(labels, tmp_path / "labels.parquet")

    docs = read_table(spark, data_dir, "documents")
    docs = docs.union(docs.filter("doc_id = 3"))
    expected_ids = set(range(59))
    outputs = []
    dropped_ids_by_stage = [range(40, 54), (54, 55), [56], [], []]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = stored(
            stage(
                spark,
                with_conflicting_columns(docs, "score predicted n_tokens id"),
                data_dir,
            ),
            name,
        )
        rows, expected_ids = docs.collect(), expected_ids - set(dropped_ids)
        assert sorted(row.doc_id for row in rows) == sorted([*expected_ids, 3])
        outputs.append({row.doc_id: row.asDict() for row in rows})

    assert all(list(output[0]) == corpus_pipeline.COLUMNS for output in outputs[:-1])
    masked = secret_text.replace("madeup123", "[SECRET]")
    assert outputs[3].pop(57) == outputs[2].pop(57) | {
        "text": masked,
        "n_chars": len(masked),
    }
    assert outputs[3] == outputs[2]
    token_ids = Tokenizer.from_str(Vocabulary.load().definition).encode(masked).ids
    assert list(memoryview(outputs[4][57]["packed_ids"]).cast("I")) == token_ids


def test_empty_corpus_returns_empty_result(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
