"""Jobs that run each corpus operator on the full tables in a data directory.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark` (item_id,
text) and `embeddings` (vec_id, embedding). Large outputs are reported as SHA-256 digests so that
runs are cheap to compare; call the operators directly to get the texts, spans and ids.
"""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.errors import ConfigError
from fleetmart.llm import bpe
from fleetmart.llm.columns import apply_text_udf
from fleetmart.llm.decontamination import find_contamination
from fleetmart.llm.language_id import identify_languages, train_dictionaries
from fleetmart.llm.language_model import score_documents
from fleetmart.llm.line_dedup import remove_repeated_lines
from fleetmart.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from fleetmart.llm.pii import find_pii
from fleetmart.llm.substring_dedup import remove_repeated_passages
from fleetmart.llm.top_k import quantize, top_k
from fleetmart.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from fleetmart.sources.zones import Zone

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

_BASE_KINDS = ("email", "ip", "card", "phone")


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named table from `data_dir`."""
    return Zone(spark, data_dir).read_as_stored(name)


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids held out from all training for model evaluation."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return bucket.eqNullSafe(2)


def load_vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual byte-level BPE ranks from a local directory or `$TOKENIZER_DIR`."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ConfigError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}."
        )
    return bpe.read_ranks(os.path.join(vocab_dir, VOCABULARY_FILE))


def train_toxicity_with_holdout(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `documents` and the labels in `data_dir`, excluding the holdout."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity_model(
        documents.filter(~is_held_out()), labels.filter(~is_held_out())
    )


def detect_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_pii(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.array_max(F.col("spans.score")).alias("top_score"),
    )


def compute_backoff_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Score each document using the n-gram counts of all other documents (leave-one-out)."""
    return score_documents(read_table(spark, data_dir), order=order)


def run_token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""

    def hash_token_ids(batch: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in batch)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    ranks = load_vocabulary(tokenizer_dir)
    encoded_df = bpe.encode_documents(read_table(spark, data_dir), ranks)
    return bpe.decode_documents(encoded_df, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return find_near_duplicates(
        read_table(spark, data_dir), SimilarityConfig(shingle_words)
    )


def deduplicate_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    deduplicated_df = remove_repeated_lines(read_table(spark, data_dir))
    return deduplicated_df.select("doc_id", "text", "n_chunks_removed")


def compute_toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the holdout."""
    documents = read_table(spark, data_dir)
    return score_toxicity(
        documents, train_toxicity_with_holdout(documents, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the top `k` matches among all vectors for each one whose id is a multiple of `every`."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(F.col("vec_id") % every == 0), vectors, k)


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging low-margin predictions as `rejected`."""
    documents = read_table(spark, data_dir)
    dictionaries = train_dictionaries(documents.filter(~is_held_out()))
    return identify_languages(documents, dictionaries).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("closest_language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        (F.col("language") != F.col("closest_language")).alias("rejected"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and flag contaminated documents."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Count the words each document repeats from earlier ones, and hash the remaining words."""

    def hash_text(text: bytes) -> str:
        return hashlib.sha256(b" ".join(text.split())).hexdigest()

    return remove_repeated_passages(read_table(spark, data_dir), window).select(
        "doc_id",
        "n_words",
        "n_removed",
        apply_text_udf(lambda: hash_text, "string", "text").alias("kept_sha256"),
    )
