"""Compression-based language identification using one dictionary per language.

A zstandard raw-content dictionary is plain sample text that the compressor can back-reference. Text
in the same language has more and longer matches against it, and therefore compresses better.
"""

from collections.abc import Mapping

import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.columns import apply_text_udf, with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_SNIPPET_CHARACTERS = 128
_HASH_RANGE = 1 << 62

# Compress in segments, because a long text would otherwise act as its own dictionary.
_SEGMENT_BYTES = 1024
# Below level 5, zstandard's dictionary search is too shallow to distinguish languages.
_COMPRESSION_LEVEL = 7


def train_dictionaries(
    documents: DataFrame, max_snippets: int = 768
) -> dict[str, bytes]:
    """Build a compression dictionary for each `lang`, ordered by total text length descending.

    Each contains up to `max_snippets` distinct 128-character snippets, sampled by hash from all of
    the language's text, so the result is independent of row order and partitioning. Rows with a
    null language or no letters are ignored.
    """
    labeled_df = documents.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sizes_df = labeled_df.groupBy("lang").agg(F.sum(F.length("text")).alias("size"))
    sizes = dict(sizes_df.orderBy(F.desc("size"), "lang").take(MAX_LANGUAGES + 1))
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not sizes:
        return {}

    sample_size = 2 * max_snippets
    fractions = [
        min(1.0, sample_size * _SNIPPET_CHARACTERS / size) for size in sizes.values()
    ]
    fraction = F.map_from_arrays(F.lit(list(sizes)), F.lit(fractions))[F.col("lang")]
    snippet_array = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{_SNIPPET_CHARACTERS}}}"), 0
    )
    sample_df = (
        labeled_df.select("lang", F.explode(snippet_array).alias("snippet"))
        .withColumn(
            "draw",
            F.pmod(F.xxhash64("snippet"), F.lit(_HASH_RANGE)) / _HASH_RANGE / fraction,
        )
        .filter(F.col("draw") <= 1)
        .distinct()
        .orderBy("draw", "lang", "snippet")
    )
    snippets_by_lang = {language: [] for language in sizes}
    for row in sample_df.take(2 * sample_size * len(sizes)):
        snippets_by_lang[row.lang].append(row.snippet)
    return {
        language: _normalise_text(" ".join(snippets[:max_snippets]))
        for language, snippets in snippets_by_lang.items()
    }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin_bytes: int = 2,
    min_margin_ratio: float = 0.01,
) -> DataFrame:
    """Add `closest_language`, `language` and `confidence` for each full text, without a shuffle.

    The closest language has the smallest compressed size; ties go to the one listed first. It is
    accepted as `language` if its margin over the runner-up is at least `min_margin_bytes` and at
    least `min_margin_ratio` of its own size; otherwise `language` is `und`. Confidence increases
    from 0 to 1 with the margin and is 0.5 at the threshold. With only one language, the margin is
    measured against compression without a dictionary.

    Rows are classified independently, including duplicates. If the text is null or has no letters,
    or there are no dictionaries, both language columns are `und` and confidence is 0.
    """
    dictionaries_bc = documents.sparkSession.sparkContext.broadcast(dict(dictionaries))

    def init_classifier():
        languages = list(dictionaries_bc.value)
        letter_pattern = regex.compile(r"\p{L}")
        compressors = [
            _build_compressor(content) for content in dictionaries_bc.value.values()
        ]
        baseline_compressor = _build_compressor(b"")

        def identify(data: bytes) -> tuple[str, str, float]:
            text = data.decode(errors="replace")
            if not languages or not letter_pattern.search(text):
                return UNDETERMINED, UNDETERMINED, 0.0
            data = _normalise_text(text)
            sizes = [_compressed_size(compressor, data) for compressor in compressors]
            best_size, *other_sizes = sorted(sizes)
            closest = languages[sizes.index(best_size)]
            margin = max(
                0,
                (
                    other_sizes[0]
                    if other_sizes
                    else _compressed_size(baseline_compressor, data)
                )
                - best_size,
            )
            threshold = max(min_margin_bytes, min_margin_ratio * best_size)
            confidence = margin / (margin + threshold) if margin else 0.0
            return closest, closest if margin >= threshold else UNDETERMINED, confidence

        return identify

    schema = "closest_language string, language string, confidence double"
    return with_struct_fields(
        documents, apply_text_udf(init_classifier, schema, "text")
    )


def _normalise_text(text: str) -> bytes:
    return f" {text.lower()} ".encode()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, dict_data=dictionary)


def _compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    starts = range(0, len(data), _SEGMENT_BYTES)
    return sum(
        len(compressor.compress(data[start : start + _SEGMENT_BYTES]))
        for start in starts
    )
