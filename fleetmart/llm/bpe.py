"""Byte-level BPE implemented as a tree reduction over text ranges.

A regex pre-tokenizes the text into pieces, and merges never cross piece boundaries. The encodings
of adjacent ranges form a monoid: a range is encoded by encoding its halves and joining them. If the
midpoint falls inside a piece, the join re-encodes a window of tokens around it, doubling the window
until the token at each end is either unchanged or at the piece boundary.

This guarantees that tokens outside the window are stable. A token sequence is the encoding of its
bytes if and only if every adjacent pair is the encoding of its own bytes (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023), and every adjacent pair after a join was already
adjacent in the left half, the window or the right half.

Pieces fully contained in a leaf are encoded by tiktoken's native code. Pieces that span leaves,
including all long ones, are merged and joined in this module.
"""

import base64
import heapq
from array import array
from collections.abc import Iterable, Mapping
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.columns import apply_text_udf, with_struct_fields

# Pre-tokenizer of the public byte-level vocabularies: contractions, words, numbers, symbols, space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# With SPLIT_PATTERN, a piece always ends where whitespace follows non-whitespace. A whitespace
# character that ends a piece right before non-whitespace is always a single-character piece.
_LAST_SAFE_BOUNDARY_PATTERN = regex.compile(r"(?r)\S(?=\s)")
_SINGLE_SPACE_PATTERN = regex.compile(r"\s\S")

DEFAULT_LEAF_SIZE = 1024

_SINGLE_BYTE_RANKS = {bytes([code]): code for code in range(256)}
_CACHED_MERGES, _CACHED_BYTES = 100_000, 16

Span = tuple[int, int]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-id mapping from a local file with one base64 token and rank per line."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def encode_documents(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    leaf: int = DEFAULT_LEAF_SIZE,
    verify: bool = False,
) -> DataFrame:
    """Encode each full text into a `token_ids` column, with no special tokens and no shuffle.

    Ranges of at most `leaf` characters are not split further; this does not affect the ids. Rows
    are encoded independently, including duplicates. Null or empty text yields no tokens, and
    invalid UTF-8 is encoded as the replacement character.

    If `verify` is set, the ids are decoded in the same task and `round_trip` records whether the
    result matches the text. This uses half as many Python workers as chaining `decode_documents`.
    """
    if any(byte not in ranks for byte in _SINGLE_BYTE_RANKS):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    ranks_bc = documents.sparkSession.sparkContext.broadcast(dict(ranks))

    def init_encoder():
        encoder = TreeEncoder(ranks_bc.value, leaf)
        tokens = _tokens_by_id(ranks_bc.value)

        def encode(text: bytes) -> tuple:
            ids = np.asarray(encoder.encode(text.decode(errors="replace")))
            return (
                (ids, tree_decode(pa.array(ids), tokens, leaf) == text)
                if verify
                else (ids,)
            )

        return encode

    schema = (
        "token_ids array<int>, round_trip boolean" if verify else "token_ids array<int>"
    )
    return with_struct_fields(documents, apply_text_udf(init_encoder, schema, "text"))


def decode_documents(
    documents: DataFrame, ranks: Mapping[bytes, int], leaf: int = DEFAULT_LEAF_SIZE
) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, without a shuffle.

    The result is null if `token_ids` is null or contains a null or out-of-vocabulary id.
    """
    tokens_bc = documents.sparkSession.sparkContext.broadcast(_tokens_by_id(ranks))

    def decode_row(ids: pa.ListScalar) -> bytes | None:
        try:
            return tree_decode(ids.values, tokens_bc.value, leaf)
        except IndexError:
            return None

    def decode(batch: pa.Array) -> pa.Array:
        return pa.array(
            (decode_row(ids) if ids.is_valid else None for ids in batch), pa.binary()
        )

    return documents.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def tree_decode(
    ids: pa.Array, tokens: pa.BinaryArray, leaf: int = DEFAULT_LEAF_SIZE
) -> bytes:
    """Decode token ids to bytes by recursively decoding each half and concatenating the results."""
    if len(ids) > leaf:
        middle = len(ids) // 2
        return tree_decode(ids[:middle], tokens, leaf) + tree_decode(
            ids[middle:], tokens, leaf
        )
    decoded = tokens.take(ids)
    if decoded.null_count:
        raise IndexError("an id stands for no token")
    return decoded.buffers()[-1].slice(0, decoded.total_values_length).to_pybytes()


class TreeEncoder:
    """BPE encoder that encodes one text at a time by tree reduction."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = DEFAULT_LEAF_SIZE):
        self._ranks = ranks
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._leaf = leaf
        self._whole_pieces = tiktoken.Encoding(
            "leaves", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self._cached_merge = lru_cache(_CACHED_MERGES)(
            lambda data: _apply_bpe_merges(data, ranks)
        )

    def encode(self, text: str) -> array:
        """Return the token ids for `text`."""
        return self._encode_range(text, 0, len(text), (0, 0), (len(text), len(text)))

    def _encode_range(
        self, text: str, start: int, end: int, first: Span, last: Span
    ) -> array:
        """Encode a range whose boundaries split the (possibly empty) pieces `first` and `last`."""
        if end - start <= self._leaf:
            return self._encode_leaf(text, start, end, first[1], last[0])
        middle = (start + end) // 2
        piece = _find_piece_at(text, middle, first, last)
        left = self._encode_range(text, start, middle, first, piece)
        right = self._encode_range(text, middle, end, piece, last)
        if piece[0] == piece[1]:
            return left + right
        prefix = text[max(start, piece[0]) : middle]
        suffix = text[middle : min(end, piece[1])]
        is_whole = start <= piece[0] and piece[1] <= end
        return self._join(left, right, prefix.encode(), suffix.encode(), is_whole)

    def _encode_leaf(
        self, text: str, start: int, end: int, inner_start: int, inner_end: int
    ) -> array:
        """Encode a leaf range whose complete pieces span `inner_start` to `inner_end`."""
        if inner_start > inner_end:
            return self._fragment(text[start:end].encode())
        split_at = (
            inner_end - 1
            if inner_start < inner_end
            and _SINGLE_SPACE_PATTERN.match(text, inner_end - 1)
            else inner_end
        )
        inner_ids = array("i", self._whole_pieces(text[inner_start:split_at]))
        inner_ids.extend(self._whole_pieces(text[split_at:inner_end]))
        head = text[start:inner_start].encode()
        tail = text[inner_end:end].encode()
        return self._fragment(head) + inner_ids + self._fragment(tail)

    def _join(
        self, left: array, right: array, prefix: bytes, suffix: bytes, is_whole: bool
    ) -> array:
        """Join two encoded halves whose boundary splits a piece into `prefix` and `suffix`.

        `is_whole` means that the two cover the entire piece. A whole piece that is in the
        vocabulary becomes a single token, even if no sequence of merges produces it.
        """
        token_id = self._ranks.get(prefix + suffix) if is_whole else None
        width = 2 if token_id is None else len(prefix) + len(suffix)
        while True:
            left_count, left_bytes = self._reach(reversed(left), width, len(prefix))
            right_count, right_bytes = self._reach(right, width, len(suffix))
            data = prefix[-left_bytes:] + suffix[:right_bytes]
            window = (
                self._fragment(data) if token_id is None else array("i", [token_id])
            )
            left_is_stable = left_bytes == len(prefix) or window[0] == left[-left_count]
            right_is_stable = (
                right_bytes == len(suffix) or window[-1] == right[right_count - 1]
            )
            if left_is_stable and right_is_stable:
                return left[:-left_count] + window + right[right_count:]
            width *= 2

    def _reach(
        self, ids: Iterable[int], max_tokens: int, max_bytes: int
    ) -> tuple[int, int]:
        """Return the count and total byte length of the leading tokens within both limits."""
        n_tokens = n_bytes = 0
        for token_id in ids:
            n_tokens = n_tokens + 1
            n_bytes = n_bytes + self._sizes[token_id]
            if n_tokens == max_tokens or n_bytes == max_bytes:
                break
        return n_tokens, n_bytes

    def _fragment(self, data: bytes) -> array:
        return (
            self._cached_merge(data)
            if len(data) <= _CACHED_BYTES
            else _apply_bpe_merges(data, self._ranks)
        )


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.BinaryArray:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())


def _find_piece_at(text: str, position: int, first: Span, last: Span) -> Span:
    """Return the span of the piece containing `position`, or an empty span if one starts there.

    `first` and `last` are the pieces split by the boundaries of the enclosing range.
    """
    for start, end in (first, last):
        if start < position < end:
            return start, end
    boundary = _LAST_SAFE_BOUNDARY_PATTERN.search(text, first[1], position + 1)
    pieces = _compile_split_pattern().finditer(
        text, boundary.end() if boundary else first[1]
    )
    start, end = next(piece.span() for piece in pieces if piece.end() > position)
    return (start, end) if start < position else (start, start)


@cache
def _compile_split_pattern() -> regex.Pattern:
    """Compile the split pattern using tiktoken's letter and number character classes.

    tiktoken and `regex` may be built against different Unicode versions.
    """
    pattern = SPLIT_PATTERN
    for category in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(category, _expand_unicode_category(category))
    return regex.compile(pattern, regex.VERSION1)


def _expand_unicode_category(category: str) -> str:
    """Build a character class of the code points that tiktoken assigns to a Unicode category.

    This relies on tiktoken skipping any text that its pattern does not match.
    """
    category_filter = tiktoken.Encoding(
        "sieve", pat_str=category, mergeable_ranks=_SINGLE_BYTE_RANKS, special_tokens={}
    )
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    matched_chars = category_filter.decode(category_filter.encode_ordinary(all_chars))
    code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


def _apply_bpe_merges(data: bytes, ranks: Mapping[bytes, int]) -> array:
    """Apply standard BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
    size, get_rank = len(data), ranks.get
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pairs = [
        (get_rank(data[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    ]
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = token_ends[start]
        if not 0 < middle < size or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        if start > 0 and (rank := get_rank(data[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(data[start : token_ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, token_ends[end]))
    return array(
        "i", [get_rank(data[start:end]) for start, end in enumerate(token_ends) if end]
    )
