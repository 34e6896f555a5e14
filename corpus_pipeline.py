"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Results are materialised as Parquet in the shared directory, so no stage is recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.bpe import Vocabulary, round_trip
from ridegrid.llm.decontamination import drop_contaminated
from ridegrid.llm.jaccard_join import JaccardJoin
from ridegrid.llm.jobs import read_table
from ridegrid.llm.passage_quality import fit_passage_quality, score_quality
from ridegrid.llm.secret_scan import redact_secrets
from ridegrid.workspace import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a classifier trained on ``labels``."""
    model = fit_passage_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).filter("predicted = 1").select(COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the rows with the lowest id in each group."""
    return JaccardJoin().drop_duplicates(docs.select(COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. No documents are dropped."""
    n_chars = F.expr("if(n_secrets > 0, length(text), n_chars)")
    return redact_secrets(docs).withColumn("n_chars", n_chars).select(COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids and the SHA-256 digest of their decoded text."""
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    tokens_df = round_trip(docs, Vocabulary.load())
    return tokens_df.select(
        "doc_id", "lang", "source", "n_tokens", "packed_ids", digest
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("bpe_tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. An empty table gives an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
