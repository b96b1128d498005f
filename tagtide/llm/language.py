"""Language identification with one Bloom filter of character n-grams per language, stored bit-sliced.

Slot i of the table holds bit i of every language's filter, so ANDing an n-gram's slots gives a bitmask of the
languages that contain it, with each lookup covering eight languages. Hits are counted per language and
corrected for expected false positives, and the language with the most hits is predicted.

Training counts the n-grams of every labelled text. Prediction is a single pass without a shuffle.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tagtide.llm.arrays import mark_run_starts, combine_hashes
from tagtide.llm.batches import to_struct_array, apply_text_udf, iter_text_chunks
from tagtide.sources.scratch import materialize, temporary_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_NUM_PROBES = 2
# Minimum relative frequency of an n-gram within a language. This caps each filter at a million n-grams.
_MIN_RATE = 1e-6
# The frequency must also be at least a third of the n-gram's highest in any language, to exclude foreign quotations.
_MIN_RELATIVE_RATE = 1 / 3
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for the sorted ``languages``.

    ``masks`` has one row per eight languages, and ``false_positive_rates`` has one entry per language.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), 8 * len(self.masks)))
        totals = np.zeros(len(texts))
        for rows, ngrams in _iter_ngram_hashes(texts):
            totals += np.diff(np.searchsorted(rows, np.arange(len(texts) + 1)))
            probe1, probe2 = _compute_probe_slots(ngrams, self.masks.shape[1])
            for i, masks in enumerate(self.masks):
                mask_counts = np.bincount(
                    256 * rows + (masks.take(probe1) & masks.take(probe2)),
                    None,
                    256 * len(texts),
                )
                hits[:, 8 * i : 8 * i + 8] += (
                    mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
                )
        hit_rates = hits[:, : len(self.languages)] / np.maximum(totals, 1)[:, None]
        return (hit_rates - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )


def train_language_filters(docs: DataFrame, slot_bits: int = 21) -> LanguageFilters:
    """Train one Bloom filter per language on rows with non-null ``text`` and ``lang``. Rows are not deduplicated.

    Each filter has ``2 ** slot_bits`` bits, so the default table takes 2 MB per eight languages.
    """
    n_slots = 1 << slot_bits

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(n_slots, bool)
        bits[
            np.concatenate(
                _compute_probe_slots(
                    ngrams["ngram"].to_numpy().view(np.uint64), n_slots
                )
            )
        ] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    with temporary_tables(docs.sparkSession):
        language_ngrams = _select_language_ngrams(docs.select("lang", "text").dropna())
        filters = sorted(
            language_ngrams.groupBy("lang")
            .applyInArrow(build_bloom_filter, "lang string, bits binary")
            .collect()
        )
    masks = np.zeros(((len(filters) + 7) // 8, n_slots), np.uint8)
    fill_ratios = np.zeros(len(filters))
    for i, (_, packed_bits) in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8))
        masks[i // 8] |= bits << i % 8
        fill_ratios[i] = bits.mean()
    return LanguageFilters(
        tuple(language for language, _ in filters), masks, fill_ratios**_NUM_PROBES
    )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the fraction of n-grams in ``text`` that belong to that language.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if ``filters`` has no
    languages. Ties go to the first language in code point order. Rows are classified independently, using only
    their text. Existing ``lang_pred`` and ``score`` columns are replaced, and other columns pass through.
    """
    labels = pa.array([*filters.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> pa.Array:
        has_no_letters = (
            ~pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        label_scores = np.column_stack(
            [filters.shares(texts), np.where(has_no_letters, np.inf, -np.inf)]
        )
        scores = np.where(has_no_letters, 0, label_scores.max(axis=1).clip(0, 1))
        return to_struct_array(
            lang_pred=labels.take(label_scores.argmax(axis=1)), score=scores
        )

    prediction = apply_text_udf(predict_batch, "lang_pred string, score double")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _select_language_ngrams(labelled_docs: DataFrame) -> DataFrame:
    partial_counts = labelled_docs.mapInArrow(
        _count_ngrams, "lang string, ngram long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")),
        "ngram-counts",
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    if totals.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    rate = col("n") / col("total")
    return (
        counts.join(broadcast(totals), "lang")
        .filter(rate >= _MIN_RATE)
        .withColumn("top_rate", F.max(rate).over(Window.partitionBy("ngram")))
        .filter(rate >= _MIN_RELATIVE_RATE * col("top_rate"))
        .select("lang", "ngram")
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_text_chunks(texts):
                for _, hashes in _iter_ngram_hashes(texts[chunk]):
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "ngram": ngrams,
                            "n": counts,
                        }
                    )


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all character n-grams, one n-gram length at a time."""
    rows, code_points = _extract_letters(texts)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = combine_hashes(hashes[:-1], code_points[offset:])
        is_valid = rows[: len(hashes)] == rows[offset:] if offset else code_points > 0
        yield rows[offset:][is_valid], hashes[is_valid]


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and code points of lowercased letters and marks, with one 0 on either side of each word."""
    padded_texts = [f" {text or ''} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer(
        "".join(padded_texts).encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    letter_lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(letter_lookup):
        letter_lookup[code_point] = (
            code_point if unicodedata.category(chr(code_point))[0] in "LM" else 0
        )
    code_points = letter_lookup.take(code_points)
    rows = np.repeat(np.arange(len(texts)), [len(text) for text in padded_texts])
    keep_mask = (code_points > 0) | mark_run_starts(rows, code_points)
    return rows[keep_mask], code_points[keep_mask].view(np.uint64)


def _compute_probe_slots(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    return [
        (ngrams.view(np.int64) >> 32 * probe) & (n_slots - 1)
        for probe in range(_NUM_PROBES)
    ]
