"""Text scoring with a distributed n-gram model trained on the corpus itself. The model need not fit on one machine.

1. Texts are encoded as token ids and materialized in *blocks* of a few megabytes.
2. Each block sends its distinct n-grams and their training counts to *shards*, each of which owns a hash range.
   A shard receives an n-gram at most once per block, regardless of its frequency.
3. Each shard sums the counts and responds to each block with the totals for its n-grams. Nothing is pruned.
4. Each block uses the responses to build and traverse the part of the backoff automaton reachable from its texts.

Words and n-grams are identified by 64-bit hashes. They are shuffled as compressed arrays, one row per block and shard,
because one row per n-gram would be several times larger than the text. When there are so many shards that these
arrays would become short, intermediate *relays* each merge the requests of many blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm.automaton import END_TOKEN, BackoffAutomaton, Ngrams, extract_ngrams
from tillhouse.llm.batches import (
    bounded_slices,
    to_list_array,
    sizes_to_offsets,
    estimate_row_bytes,
    run_start_mask,
    split_words,
)
from tillhouse.llm.frames import choose_group_count, materialize, sanitize_text
from tillhouse.operators.combine import union_all

_KEYS_PER_SHARD = 1 << 20
_BLOCK_SCHEMA = "block long, ids array<{}>, held_out array<boolean>, sizes array<long>, tokens binary, words binary"
_REQUEST_SCHEMA = "shard long, block long, keys binary, counts binary"
_RESPONSE_SCHEMA = "shard long, block long, counts binary, n_seen long"


@dataclass(frozen=True)
class NgramModel:
    """Settings for a model of n-grams up to ``order`` words. Unigrams use additive smoothing with ``pseudo_count``.

    Higher orders use Witten-Bell smoothing: a context backs off to the next shorter one in proportion to the
    number of distinct words that follow it. That number is estimated with Heaps' law as
    ``variety * count ** growth``, which avoids a second shuffle of all n-grams.

    Each block or relay has a fan-out of at most 2 ** ``fan_bits``. This and ``block_bytes`` affect only performance.
    """

    order: int = 2
    pseudo_count: float = 0.1
    variety: float = 6.0
    growth: float = 0.75
    block_bytes: int = 8 * 1024 * 1024
    fan_bits: int = 10


def score_texts(
    docs: DataFrame,
    held_out: Column,
    model: NgramModel = NgramModel(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows.

    Tokens are the ASCII-lowercased words plus one end token. Returns the id, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, the text's log10 probability as ``score``, and its unigram log10
    probability as ``base_score``. All out-of-vocabulary words are treated as a single unknown token.

    A null or blank text has only the end token. Rows with a null ``held_out`` are used for training. Every row is
    counted and returned regardless of its id, including duplicates. With no training data, every token is unknown
    and scores 0. Empty input returns an empty result, and extra columns are ignored.
    """
    inputs = docs.select(
        id_column, F.coalesce(held_out, F.lit(False)), sanitize_text(text_column)
    )
    id_type = inputs.schema[0].dataType.simpleString()
    block_schema = _BLOCK_SCHEMA.format(id_type)
    blocks = materialize(
        inputs.toDF("id", "held_out", "text").mapInArrow(
            lambda batches: _build_blocks(batches, model), block_schema
        )
    )

    text_sizes = blocks.select(F.inline(F.arrays_zip("sizes", "held_out")))
    totals = text_sizes.agg(
        F.sum("sizes"), F.sum(F.when(~F.col("held_out"), F.col("sizes")))
    ).first()
    total_tokens, train_tokens = (total or 0 for total in totals)
    shard_bits = (
        choose_group_count(docs, total_tokens // _KEYS_PER_SHARD) - 1
    ).bit_length()
    counts = [
        _compute_corpus_counts(blocks, order, shard_bits, model.fan_bits)
        for order in range(1, model.order + 1)
    ]
    unigram_counts = materialize(counts[0])
    vocab_size = unigram_counts.agg(F.sum("n_seen")).first()[0] or 0

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _score_block(
            block, answers, model, train_tokens + model.pseudo_count * (vocab_size + 1)
        )

    cogrouped = blocks.groupBy("block").cogroup(
        union_all([unigram_counts, *counts[1:]]).groupBy("block")
    )
    scored = cogrouped.applyInArrow(
        score,
        f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double",
    )
    train_tokens_col = F.lit(train_tokens).cast("bigint").alias("train_tokens")
    return scored.select(
        F.col("id").alias(id_column),
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens_col,
        "base_score",
        "score",
    )


def _compute_corpus_counts(
    blocks: DataFrame, order: int, shard_bits: int, fan_bits: int
) -> DataFrame:
    """Return the corpus-wide training ``counts`` of n-grams of one ``order``, per block and shard, sorted by key."""
    stage_bits = [*range(fan_bits, shard_bits, fan_bits), shard_bits]
    requests = blocks.drop("ids").mapInArrow(
        lambda batches: _build_block_requests(batches, order, stage_bits[0]),
        _REQUEST_SCHEMA,
    )
    return _resolve_requests(requests, stage_bits).withColumn("length", F.lit(order))


def _resolve_requests(requests: DataFrame, stage_bits: list[int]) -> DataFrame:
    """Resolve requests partitioned by a key prefix of ``stage_bits[0]`` bits. Shards use ``stage_bits[-1]`` bits.

    While a key range spans multiple shards, its senders are hash-partitioned across relays. Each relay merges its
    requests, repartitions them by a longer prefix, and then distributes the responses back to the senders.
    """
    prefix_bits, *next_stage_bits = stage_bits
    if not next_stage_bits:
        return requests.groupBy("shard").applyInArrow(
            _build_shard_responses, _RESPONSE_SCHEMA
        )

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        keys, counts, _ = _merge_requests(relay_requests)
        return _partition_requests(
            relay_requests["relay"][0], keys, counts, next_stage_bits[0]
        )

    relay_id = F.pmod(
        F.xxhash64(F.lit(prefix_bits), "block"),
        F.lit(1 << (stage_bits[-1] - prefix_bits)),
    ).alias("relay")
    relays = materialize(requests.select("*", relay_id)).groupBy("relay", "shard")
    responses = _resolve_requests(
        relays.applyInArrow(forward_requests, _REQUEST_SCHEMA), next_stage_bits
    )
    responses = materialize(
        responses.withColumn(
            "range", F.shiftright("shard", next_stage_bits[0] - prefix_bits)
        )
    )
    return relays.cogroup(responses.groupBy("block", "range")).applyInArrow(
        _build_relay_responses, _RESPONSE_SCHEMA
    )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], model: NgramModel
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with the token count of each text, all token ids, and the word hash for each id."""
    block_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for row_slice in bounded_slices(
            estimate_row_bytes(batch["text"]), model.block_bytes
        ):
            words, word_counts = split_words(pc.ascii_lower(batch["text"][row_slice]))
            words = words.dictionary_encode()
            tokens = np.insert(
                words.indices.to_numpy() + 1, sizes_to_offsets(word_counts), END_TOKEN
            )
            # Words are never empty, so the empty string can represent the end token.
            vocabulary = [
                b"",
                *words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
            ]
            per_text = {
                "ids": batch["id"][row_slice],
                "held_out": batch["held_out"][row_slice],
                "sizes": word_counts + 1,
            }
            yield pa.record_batch(
                {
                    "block": [block_id],
                    **{
                        name: to_list_array(values, np.array([len(values)]))
                        for name, values in per_text.items()
                    },
                    "tokens": [_pack(tokens)],
                    "words": [
                        _pack(
                            np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
                        )
                    ],
                }
            )
            block_id += 1


def _build_block_requests(
    batches: Iterator[pa.RecordBatch], order: int, prefix_bits: int
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        keys, key_indices = _extract_block_ngrams(block, order)[-1]
        train_mask = np.repeat(
            ~_get_per_text_values(block, "held_out"),
            _get_per_text_values(block, "sizes"),
        )
        counts = np.bincount(
            key_indices[1:][train_mask & (key_indices[1:] >= 0)], minlength=len(keys)
        )
        yield from _partition_requests(
            block["block"][0], keys, counts, prefix_bits
        ).to_batches()


def _partition_requests(
    sender_id: pa.Scalar, keys: np.ndarray, counts: np.ndarray, prefix_bits: int
) -> pa.Table:
    """Partition sorted keys and their counts by the top ``prefix_bits`` bits, returning one row per prefix."""
    shard_ids = (keys >> (64 - prefix_bits)).astype(np.int64)
    starts = np.flatnonzero(run_start_mask(shard_ids))
    parts = [slice(start, end) for start, end in pairwise([*starts, len(keys)])]
    return pa.table(
        {
            "shard": shard_ids[starts],
            "block": pa.repeat(sender_id, len(parts)),
            "keys": pa.array(
                [_pack(np.diff(keys[part], prepend=np.uint64(0))) for part in parts],
                pa.binary(),
            ),
            "counts": pa.array([_pack(counts[part]) for part in parts], pa.binary()),
        }
    )


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys of all requests, their summed counts, and each request's indices into those keys."""
    request_keys = [np.cumsum(_unpack(packed)) for packed in requests["keys"]]
    keys, inverse = np.unique(np.concatenate(request_keys), return_inverse=True)
    return (
        keys,
        np.bincount(inverse, _unpack_counts(requests)),
        np.split(inverse, np.cumsum(list(map(len, request_keys)))[:-1]),
    )


def _build_shard_responses(requests: pa.Table) -> pa.Table:
    _, totals, key_indices = _merge_requests(requests)
    return _build_responses(
        requests, [totals[indices] for indices in key_indices], np.count_nonzero(totals)
    )


def _build_relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    totals, (*_, key_indices) = _unpack_counts(
        answers.sort_by("shard")
    ), _merge_requests(requests)
    return _build_responses(
        requests,
        [totals[indices] for indices in key_indices],
        pc.sum(answers["n_seen"]).as_py(),
    )


def _build_responses(
    requests: pa.Table, totals: list[np.ndarray], num_distinct: int
) -> pa.Table:
    """Build one row of totals per request. Only the first row carries the number of distinct training n-grams."""
    counts = list(map(_pack, totals))
    n_seen = num_distinct * (np.arange(len(totals)) == 0)
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "counts": counts,
            "n_seen": n_seen,
        }
    )


def _unpack_counts(table: pa.Table) -> np.ndarray:
    return np.concatenate([_unpack(packed) for packed in table["counts"]], dtype=float)


def _score_block(
    block: pa.Table, answers: pa.Table, model: NgramModel, smoothed_total: float
) -> pa.Table:
    ngrams_by_order = _extract_block_ngrams(block, model.order)
    answers = answers.sort_by([("length", "ascending"), ("shard", "ascending")])
    counts = np.split(
        _unpack_counts(answers),
        np.cumsum([len(ngrams.keys) for ngrams in ngrams_by_order])[:-1],
    )
    unigram_probs = (counts[0] + model.pseudo_count) / smoothed_total
    automaton = BackoffAutomaton(
        ngrams_by_order,
        counts,
        unigram_probs,
        lambda count: model.variety * count**model.growth,
    )

    token_ids = ngrams_by_order[0].at
    sizes = _get_per_text_values(block, "sizes")
    starts = sizes_to_offsets(sizes)[:-1] + 1
    return pa.table(
        {
            "id": block["ids"][0].values,
            "held_out": _get_per_text_values(block, "held_out"),
            "n_tokens": sizes,
            "n_known": np.add.reduceat(
                (counts[0] > 0)[token_ids], starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(np.log10(unigram_probs)[token_ids], starts),
            "score": np.add.reduceat(automaton.read(token_ids), starts),
        }
    )


def _extract_block_ngrams(block: pa.Table | pa.RecordBatch, order: int) -> list[Ngrams]:
    return extract_ngrams(
        _unpack(block["tokens"][0]).astype(np.int32), _unpack(block["words"][0]), order
    )


def _get_per_text_values(block: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return block[column][0].values.to_numpy(zero_copy_only=False)


def _pack(numbers: np.ndarray) -> bytes:
    """Compress unsigned integers with zstd, splitting them into byte planes so that small values compress well."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(8 * len(numbers))
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.copy()
    chunks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*chunks, compressor.flush()])


def _unpack(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return planes.T.copy().view("<u8").ravel()
