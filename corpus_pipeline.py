"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm import bpe, jobs
from fleetmart.llm.decontamination import decontaminate
from fleetmart.llm.line_dedup import drop_repeated_lines
from fleetmart.llm.near_duplicates import drop_near_duplicates
from fleetmart.llm.toxicity import drop_toxic
from fleetmart.sources.scratch import RollingCheckpoint


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on `docs` and the labels in `sf_dir`."""
    return drop_toxic(docs, jobs.train_toxicity_with_holdout(docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated line sequences, and drop documents that contain nothing else."""
    return _recompute_n_chars(drop_repeated_lines(docs))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by the `sf_dir` benchmark, and strip its text from the rest."""
    return _recompute_n_chars(
        decontaminate(docs, jobs.read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count, and round-trip decoding check result."""
    encoded = bpe.encode_documents(docs, jobs.load_vocabulary(), verify=True)
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "round_trip")


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("decontamination", remove_benchmark),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in `sf_dir`, checkpointing after each stage.

    Null and empty texts pass through every stage and produce no tokens. Rows with the same id and
    text are kept or dropped together. An empty input table produces an empty result.
    """
    docs = jobs.read_table(spark, sf_dir)
    checkpoint = RollingCheckpoint(spark)
    for _, stage in STAGES:
        docs = checkpoint.store_result(stage, spark, docs, sf_dir)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
