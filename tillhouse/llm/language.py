"""Language identification by multinomial naive Bayes over hashed character n-grams.

Feature hashing makes the model size independent of the corpus size: one log-probability per language and bucket.
Tasks compute partial counts, Spark aggregates them, and the matrix is broadcast to score batches of sparse counts.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    bounded_slices,
    estimate_row_bytes,
    run_start_mask,
    to_struct_array,
    text_udf,
)
from tillhouse.llm.frames import sanitize_text

UNDETERMINED = "und"
MODEL_LIMIT_BYTES = 256 * 1024 * 1024
_SLICE_BYTES = 64 * 1024
# A task flushes its partial counts once it has buffered this many languages.
_LANGUAGES_PER_TASK = 32
_SPACE = ord(" ")
# 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class NgramHasher:
    """Counts character 1- to ``max_n``-grams in 2 ** ``bits`` buckets. Folds case and treats non-letters as spaces."""

    def __init__(self, max_n: int = 4, bits: int = 18):
        self.longest, self.bits = max_n, bits
        letters = [
            letter for letter in map(chr, range(sys.maxunicode + 1)) if letter.isalpha()
        ]
        self._folded = np.full(ord(letters[-1]) + 2, _SPACE, np.uint32)
        self._folded[list(map(ord, letters))] = [
            ord(letter.lower()[0]) for letter in letters
        ]

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse count matrix as (row, bucket, count), sorted by row. N-grams with no letter are skipped."""
        padding = " " * (self.longest - 1)
        padded = [padding + text for text in texts.to_pylist()]
        code_points = np.frombuffer(
            ("".join(padded) + padding).encode("utf-32-le"), np.uint32
        )
        code_points = self._folded.take(code_points, mode="clip")
        key_dtype = np.min_scalar_type(len(texts) << self.bits | 1 << 16)
        row_prefixes = np.repeat(
            np.arange(len(texts), dtype=key_dtype) << self.bits, list(map(len, padded))
        )
        hashes = np.zeros(len(row_prefixes), np.uint32)
        has_letter = np.zeros(len(row_prefixes), bool)
        keys = []
        for offset in range(self.longest):
            next_chars = code_points[offset : offset + len(row_prefixes)]
            hashes = ((hashes ^ (hashes >> 15)) + next_chars) * _HASH_MULTIPLIER
            has_letter |= next_chars != _SPACE
            keys.append((row_prefixes | (hashes >> (32 - self.bits)))[has_letter])
        keys = np.sort(np.concatenate(keys))
        run_starts = np.flatnonzero(run_start_mask(keys))
        unique_keys = keys[run_starts].astype(np.int64)
        return (
            unique_keys >> self.bits,
            unique_keys & ((1 << self.bits) - 1),
            np.diff(run_starts, append=len(keys)),
        )


@dataclass(frozen=True)
class LanguageModel:
    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    hasher: NgramHasher | None = None,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train on the full text of every row that contains a letter and has a non-null language, including duplicates.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over all buckets, so the
    penalty for an unseen n-gram does not depend on how much training text a language has. Raises ``ValueError``
    before counting any n-grams if the model would exceed ``MODEL_LIMIT_BYTES``.
    """
    hasher = hasher or NgramHasher()
    num_buckets = 1 << hasher.bits
    labelled = docs.select(
        F.col(language_column).cast("string"), sanitize_text(text_column)
    ).toDF("language", "text")
    labelled = labelled.filter("language IS NOT NULL")
    max_languages = MODEL_LIMIT_BYTES // (num_buckets * np.float32().itemsize)
    doc_counts = dict(labelled.groupBy("language").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need a hasher with fewer than {hasher.bits} bits"
        )

    partial_counts = labelled.mapInArrow(
        lambda batches: _count_ngrams(batches, hasher),
        "language string, bucket long, count long",
    )
    totals = partial_counts.groupBy("language", "bucket").agg(
        F.sum("count").alias("count")
    )

    def compute_log_probs(counts: pa.Table) -> pa.Table:
        dense_counts = np.bincount(counts["bucket"], counts["count"], num_buckets)
        log_probs = np.log(
            (1 - smoothing) * dense_counts / dense_counts.sum()
            + smoothing / num_buckets
        ).astype(np.float32)
        return pa.table(
            {"language": counts["language"][:1], "logs": [log_probs.tobytes()]}
        )

    rows = sorted(
        totals.groupBy("language")
        .applyInArrow(compute_log_probs, "language string, logs binary")
        .collect()
    )
    languages = [row.language for row in rows]
    log_prob_matrix = np.array([np.frombuffer(row.logs, np.float32) for row in rows])
    priors = np.array([doc_counts[language] for language in languages], float)
    return LanguageModel(
        hasher, languages, np.log(priors / priors.sum()), log_prob_matrix
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its posterior probability as ``score``.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Every row is scored, including duplicates, and empty input returns an
    empty result. Existing columns with the same names are overwritten.
    """
    hasher = model.hasher
    log_priors = model.log_priors
    labels = pa.array([*model.languages, UNDETERMINED])
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def predict(texts: pa.Array) -> pa.Array:
        rows, buckets, counts = hasher.counts(texts)
        label_indices = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        if len(rows) and len(log_priors):
            row_starts = np.flatnonzero(run_start_mask(rows))
            log_likelihoods = [
                np.add.reduceat(log_probs[buckets] * counts, row_starts)
                for log_probs in broadcast_matrix.value
            ]
            log_joint = np.column_stack(log_likelihoods) + log_priors
            label_indices[rows[row_starts]] = log_joint.argmax(axis=1)
            scores[rows[row_starts]] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return to_struct_array(language=labels.take(label_indices), score=scores)

    prediction = text_udf(predict, "language string, score double", _SLICE_BYTES)(
        sanitize_text(text_column)
    )
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], hasher: NgramHasher
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial n-gram counts per language and bucket."""
    totals = defaultdict(lambda: np.zeros(1 << hasher.bits, np.int64))

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "count": counts[buckets],
                }
            )

    for batch in batches:
        languages = batch["language"].dictionary_encode()
        for language_index, language in enumerate(languages.dictionary.to_pylist()):
            texts = batch["text"].filter(languages.indices.to_numpy() == language_index)
            for row_slice in bounded_slices(estimate_row_bytes(texts), _SLICE_BYTES):
                _, bucket, count = hasher.counts(texts[row_slice])
                np.add.at(totals[language], bucket, count)
            if len(totals) >= _LANGUAGES_PER_TASK:
                yield from flush_counts()
    yield from flush_counts()
