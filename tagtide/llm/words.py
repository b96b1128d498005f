"""Vectorized tokenization of a batch of texts into one array of 64-bit hashes, with no Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagtide.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    counts_to_offsets,
    combine_hashes,
    expand_ranges,
    mix64,
    hash_windows,
)

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_NOT_PUNCTUATION = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_CHUNK_BYTES = 8


@dataclass(frozen=True)
class TokenizedTexts:
    """Per-word ``hashes``, byte ``lengths`` and ``rows`` in input order, with per-text word offsets in ``bounds``."""

    hashes: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start indices of all ``width``-word windows that lie within a single text."""
        end_rows = self.rows[width - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of every ``width``-word shingle in each text."""
        starts = self.window_starts(width)
        return self.rows[starts], hash_windows(self.hashes, width)[starts]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace without normalization. Null text yields no words."""
    return _tokenize(texts, _NOT_SPACE)


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase alphanumeric words, ignoring differences in case, punctuation and whitespace."""
    lowercased = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return _tokenize(
        pc.replace_substring_regex(lowercased, r"[^\x00-\x7f\pL\pM\pN]", " "),
        _NOT_PUNCTUATION,
    )


def join_words(texts: pa.Array, keep_mask: np.ndarray) -> pa.Array:
    """Rebuild each text from the ``split_words`` tokens selected by ``keep_mask``, joined by single spaces."""
    data, word_offsets, bounds = _find_word_offsets(texts, _NOT_SPACE)
    offsets = pa.py_buffer(np.append(word_offsets, len(data)).astype(np.int32))
    segments = pa.StringArray.from_buffers(
        len(word_offsets), offsets, pa.py_buffer(data)
    )
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return pc.binary_join(
        to_list_array(
            rows[keep_mask], segments.take(2 * np.flatnonzero(keep_mask)), len(texts)
        ),
        " ",
    )


def _tokenize(texts: pa.Array, is_word_byte: bytes) -> TokenizedTexts:
    data, word_offsets, bounds = _find_word_offsets(texts, is_word_byte)
    starts = word_offsets[::2]
    lengths = word_offsets[1::2] - word_offsets[::2]
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return TokenizedTexts(_hash_spans(data, starts, lengths), lengths, rows, bounds)


def _find_word_offsets(
    texts: pa.Array, is_word_byte: bytes
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the concatenated bytes, alternating word start and end offsets, and each text's first word index."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    data = b" ".join([*encoded, b" " * _CHUNK_BYTES])
    word_offsets = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(is_word_byte), bool), prepend=False)
    )
    text_starts = counts_to_offsets(
        np.array([len(text) + 1 for text in encoded], np.int64)
    )
    return data, word_offsets, np.searchsorted(word_offsets, text_starts) // 2


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span eight bytes at a time. Most words need only their first chunk."""
    chunk_view = np.ndarray(len(data) - _CHUNK_BYTES + 1, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(_CHUNK_BYTES - remaining, 0)).view(np.uint64)
        return mix64(
            (chunk_view[offsets] << excess_bits)
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > _CHUNK_BYTES)
    tail_counts = (lengths[long_spans] - 1) // _CHUNK_BYTES
    range_indices, chunk_indices = expand_ranges(1, tail_counts)
    spans = long_spans[range_indices]
    chunk_offsets = _CHUNK_BYTES * chunk_indices
    tails = hash_chunks(starts[spans] + chunk_offsets, lengths[spans] - chunk_offsets)
    hashes[long_spans] = combine_hashes(
        hashes[long_spans], np.add.reduceat(tails, counts_to_offsets(tail_counts)[:-1])
    )
    return hashes
