"""Encode and decode text with a pretrained BPE vocabulary that uses an end-of-word suffix.

Merging each word pair by pair is slow, so candidate tokens are generated for a whole batch by greedy longest match.
A token sequence is the correct encoding if and only if every adjacent pair encodes to itself (Berglund and van der
Merwe, NCMA 2023). This check is also vectorised, and only words that fail it fall back to pairwise merging.
Rows are processed independently, so no shuffle is needed.
"""

import heapq
import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    concat_text_bytes,
    to_list_array,
    run_start_mask,
    split_words,
    to_struct_array,
    text_udf,
)
from tillhouse.llm.frames import sanitize_text

TOKEN_TYPE = np.dtype("<u4")
# Each distinct word is encoded once per slice, so larger slices save work. Memory use is about 20x the slice size.
_SLICE_BYTES = 3 * 1024 * 1024
# Words over this byte length are merged individually with a heap, as they would add iterations for the whole batch.
_LONG_WORD_THRESHOLD = 128
_NO_MERGE_RANK = np.iinfo(np.int32).max


def encode(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add ``tokens`` (the full text's token IDs as little-endian unsigned 32-bit integers) and ``n_tokens``.

    Special tokens are not added, but any that appear literally in the text map to their IDs. Null, empty or blank
    text has no tokens. Duplicate rows are kept, and empty input produces empty output. Existing columns with the same
    names are overwritten. The tokenizer file is read only by the process that builds the plan.
    """
    tokens = text_udf(WordTokenizer(tokenizer_file).encode, "binary", _SLICE_BYTES)(
        sanitize_text(text_column)
    )
    return _with_token_count(docs.withColumn("tokens", tokens))


def decode(
    df: DataFrame, tokenizer_file: str, tokens_column: str = "tokens"
) -> DataFrame:
    """Add ``decoded``, the token strings joined by spaces. Null is treated as empty, and unknown IDs are skipped."""
    decode_udf = text_udf(WordTokenizer(tokenizer_file).decode, "string")
    return df.withColumn("decoded", decode_udf(F.coalesce(tokens_column, F.lit(b""))))


def round_trip(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single Python UDF pass."""
    tokenizer = WordTokenizer(tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        tokens = tokenizer.encode(texts)
        return to_struct_array(tokens=tokens, decoded=tokenizer.decode(tokens))

    result = text_udf(encode_and_decode, "tokens binary, decoded string", _SLICE_BYTES)(
        sanitize_text(text_column)
    )
    return _with_token_count(
        docs.withColumns({"tokens": result["tokens"], "decoded": result["decoded"]})
    )


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "n_tokens", (F.octet_length("tokens") / TOKEN_TYPE.itemsize).cast("bigint")
    )


class WordTokenizer:
    """A byte-level BPE tokenizer that lowercases text, drops whitespace and marks the last byte of each word."""

    def __init__(self, tokenizer_file: str):
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(config_json)
        model = config["model"]
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        if not model.get("end_of_word_suffix") or [step["type"] for step in steps] != [
            "Split",
            "ByteLevel",
        ]:
            raise ValueError(f"{tokenizer_file} is not a byte-level BPE with word ends")
        pretrained = Tokenizer.from_str(config_json)
        self._normalizer = pretrained.normalizer
        self._splitter = pretrained.pre_tokenizer[0]
        self._word_pattern = steps[0]["pattern"]["Regex"]
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or r"\b\B") + ")"
        )
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special_ids).items()
        }
        self._spellings = pa.array(
            [id_to_token[token_id] for token_id in range(len(id_to_token))]
        )
        self.merges = MergeTable(
            model["vocab"], model["merges"], model["end_of_word_suffix"]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        def encode_chunks(chunks: pa.Array) -> pa.ListArray:
            return _encode_distinct(self._words(chunks), self._encode_words)

        ids = _encode_distinct(pc.ascii_split_whitespace(texts), encode_chunks)
        buffers = [
            ids.offsets.to_numpy() * TOKEN_TYPE.itemsize,
            ids.values.to_numpy().astype(TOKEN_TYPE),
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
        )

    def decode(self, tokens: pa.Array) -> pa.Array:
        data, offsets = concat_text_bytes(tokens)
        ids = data.view(TOKEN_TYPE)
        offsets = offsets // TOKEN_TYPE.itemsize
        unknown_idx = np.flatnonzero(ids >= len(self._spellings))
        sizes = np.diff(offsets - np.searchsorted(unknown_idx, offsets))
        return pc.binary_join(
            to_list_array(self._spellings.take(np.delete(ids, unknown_idx)), sizes), " "
        )

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        """Split strings that contain no ASCII whitespace into words and special tokens.

        Printable Latin-1 takes a fast path: it is already composed and has the same character classes in every Unicode
        version. Everything else uses the tokenizer's own normaliser and splitter, whose Unicode tables may be older
        or newer than Python's.
        """
        is_latin1 = pc.match_substring_regex(chunks, "^[!-~¡-ÿ]*$")
        needs_fallback = pc.or_(
            pc.invert(is_latin1),
            pc.match_substring_regex(chunks, self._special.pattern),
        )
        spaced = pc.replace_substring_regex(
            pc.utf8_lower(chunks), self._word_pattern, r"\0 "
        )
        fallback = [
            " ".join(self._any_words(chunk))
            for chunk in chunks.filter(needs_fallback).to_pylist()
        ]
        return to_list_array(
            *split_words(
                pc.replace_with_mask(
                    spaced, needs_fallback, pa.array(fallback, spaced.type)
                )
            )
        )

    def _any_words(self, chunk: str) -> list[str]:
        words = []
        for part in self._special.split(chunk):
            if part in self._special_ids:
                words.append(part)
            else:
                words += [
                    word
                    for word, _ in self._splitter.pre_tokenize_str(
                        self._normalizer.normalize_str(part)
                    )
                ]
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids = self.merges.encode(words)
        special_ids = pa.array(
            [[token_id] for token_id in self._special_ids.values()], ids.type
        )
        special_idx = (
            pc.index_in(words, pa.array(list(self._special_ids), pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        indices = np.where(
            special_idx < 0, np.arange(len(words)), len(words) + special_idx
        )
        return pa.concat_arrays([ids, special_ids]).take(indices)


class MergeTable:
    """Ranked BPE merge rules. Words are represented as parallel flat arrays of token IDs and word indices."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str]],
        end_of_word_suffix: str,
    ):
        alphabet = _byte_level_alphabet()
        self._byte_ids = np.array(
            [
                [vocabulary[char + suffix] for char in alphabet]
                for suffix in ("", end_of_word_suffix)
            ]
        )
        self._size = max(vocabulary.values()) + 1
        rules = np.array(
            [
                [vocabulary[left], vocabulary[right], vocabulary[left + right]]
                for left, right in merges
            ]
        )
        self._left, self._right, self._made = rules.T.copy()
        self._pairs = pd.Index(self._left * self._size + self._right)
        ranks = np.arange(len(merges))
        self._made_at = np.full(self._size, -1)
        self._made_at[self._made] = ranks
        if (self._made_at[self._made] != ranks).any() or (
            self._made_at[rules[:, :2]].max(axis=1) >= ranks
        ).any():
            raise ValueError(
                "Each token must come from one merge, of tokens that were made before it"
            )
        self._branches, self._token_at = self._trie()

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word. Words must be non-empty."""
        data, offsets = concat_text_bytes(words)
        sizes = np.diff(offsets)
        symbols = self._byte_ids[0][data]
        word_idx = np.repeat(np.arange(len(words)), sizes)
        symbols[offsets[1:] - 1] = self._byte_ids[1][data[offsets[1:] - 1]]

        candidates, token_to_word = self._propose(symbols, offsets)
        pair_idx = np.flatnonzero(token_to_word[:-1] == token_to_word[1:])
        failed = np.zeros(len(words), bool)
        failed[
            token_to_word[
                pair_idx[
                    ~self.compatible(candidates[pair_idx], candidates[pair_idx + 1])
                ]
            ]
        ] = True

        short_mask = (failed & (sizes <= _LONG_WORD_THRESHOLD))[word_idx]
        parts = [
            (candidates[~failed[token_to_word]], token_to_word[~failed[token_to_word]]),
            *self._merge_together(symbols[short_mask], word_idx[short_mask]),
        ]
        for long_idx in np.flatnonzero(failed & (sizes > _LONG_WORD_THRESHOLD)):
            merged = self._merge_alone(
                symbols[offsets[long_idx] : offsets[long_idx + 1]].tolist()
            )
            parts.append((np.array(merged), np.full(len(merged), long_idx)))
        ids, token_to_word = map(np.concatenate, zip(*parts))
        ordered_ids = ids[np.argsort(token_to_word, kind="stable")].astype(np.int32)
        return to_list_array(
            ordered_ids, np.bincount(token_to_word, minlength=len(words))
        )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE-encoding the bytes of each token pair reproduces that pair.

        The merges on both sides of the token boundary are undone in reverse order. A pair is incompatible if the
        newly adjacent tokens have a merge that would apply earlier. For equal ranks, the leftmost merge applies first.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE_RANK)
        while len(pair_idx):
            crosses_boundary = self._rank(left, right) < rank_limit
            is_compatible[pair_idx[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(self._made_at[left], self._made_at[right]) >= 0
            )
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            left_is_later = left_rank > right_rank
            rank_limit = np.where(left_is_later, left_rank, right_rank + 1)
            left = np.where(left_is_later, self._right[left_rank], left)
            right = np.where(left_is_later, right, self._left[right_rank])
        return is_compatible

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._pairs.get_indexer(left * self._size + right)
        return np.where(rank < 0, _NO_MERGE_RANK, rank)

    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build a byte trie of the tokens reachable by merging. A byte's ID is its node; edge i leads to size + i."""
        token_bytes = {int(symbol): [int(symbol)] for symbol in self._byte_ids.flat}
        for left, right, merged_id in zip(
            self._left.tolist(), self._right.tolist(), self._made.tolist()
        ):
            token_bytes[merged_id] = token_bytes[left] + token_bytes[right]
        symbols = np.array(
            [symbol for byte_ids in token_bytes.values() for symbol in byte_ids]
        )
        merged = self._merge_together(
            symbols, np.repeat(list(token_bytes), list(map(len, token_bytes.values())))
        )
        edges, node_to_token = {}, {}
        for token in np.concatenate(
            [ids[ids == source_ids] for ids, source_ids in merged]
        ).tolist():
            node, *rest = token_bytes[token]
            for symbol in rest:
                node = edges.setdefault(
                    node * self._size + symbol, self._size + len(edges)
                )
            node_to_token[node] = token
        tokens = np.array(
            [node_to_token.get(node, -1) for node in range(self._size + len(edges))]
        )
        return pd.Index(list(edges)), tokens

    def _propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy longest match. Tokens never extend past the end-of-word marker."""
        count = len(symbols)
        longest_match = symbols.copy()
        next_pos = np.minimum(np.arange(1, count + 2), count)
        start, node, length = np.arange(count), symbols, 1
        while len(start):
            edge = self._branches.get_indexer(
                node * self._size + symbols.take(start + length, mode="clip")
            )
            found = np.flatnonzero(edge >= 0)
            start = start[found]
            node = edge[found] + self._size
            length = length + 1
            terminal = np.flatnonzero(self._token_at[node] >= 0)
            longest_match[start[terminal]], next_pos[start[terminal]] = (
                self._token_at[node[terminal]],
                start[terminal] + length,
            )

        # Follow the matches from each word's start using pointer doubling, so very long words need few iterations.
        is_boundary = np.zeros(count + 1, bool)
        is_boundary[offsets] = True
        while not is_boundary[reached := next_pos[is_boundary]].all():
            is_boundary[reached], next_pos = True, next_pos[next_pos]
        starts = np.flatnonzero(is_boundary[:count])
        return longest_match[starts], np.searchsorted(offsets, starts, "right") - 1

    def _merge_together(
        self, symbols: np.ndarray, word_idx: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Run exact BPE on a batch, applying each word's highest-priority merge at every match until none remain."""
        finished = []
        while len(symbols):
            starts = np.flatnonzero(run_start_mask(word_idx))
            rank = self._rank(symbols, np.roll(symbols, -1))
            rank[starts - 1] = _NO_MERGE_RANK
            min_rank = np.repeat(
                np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word_idx))
            )
            active = min_rank < _NO_MERGE_RANK
            finished.append((symbols[~active], word_idx[~active]))
            merge_pos = np.flatnonzero(active & (rank == min_rank))
            # Matches overlap in a run of identical tokens, so apply only every other merge.
            run_start = np.maximum.accumulate(
                np.where(np.diff(merge_pos, prepend=-2) > 1, merge_pos, 0)
            )
            merge_pos = merge_pos[(merge_pos - run_start) % 2 == 0]
            symbols[merge_pos], active[merge_pos + 1] = (
                self._made[rank[merge_pos]],
                False,
            )
            symbols = symbols[active]
            word_idx = word_idx[active]
        return finished

    def _merge_alone(self, symbols: list[int | None]) -> list[int]:
        """Run exact BPE on a single word of any length, using a heap of merges over a linked list of tokens."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def push_merge(pos: int) -> None:
            if (
                pos >= 0
                and next_pos[pos] < end
                and (pair := symbols[pos] * self._size + symbols[next_pos[pos]])
                in self._pairs
            ):
                heapq.heappush(
                    heap,
                    (
                        self._pairs.get_loc(pair),
                        pos,
                        symbols[pos],
                        symbols[next_pos[pos]],
                    ),
                )

        for pos in range(end):
            push_merge(pos)
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if symbols[pos] == left and symbols[right_pos := next_pos[pos]] == right:
                symbols[pos], symbols[right_pos] = int(self._made[rank]), None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_merge(prev_pos[pos])
                push_merge(pos)
        return [symbol for symbol in symbols if symbol is not None]


def _encode_distinct(
    lists: pa.ListArray, encode_items: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token IDs for each list of strings, encoding each distinct string only once."""
    items = lists.flatten().dictionary_encode()
    ids = encode_items(items.dictionary).take(items.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(lists.offsets), ids.values)


def _byte_level_alphabet() -> list[str]:
    """Return the byte-to-character mapping: printable bytes map to themselves, the rest to U+0100 onwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(replacements)) for byte in range(256)
    ]
