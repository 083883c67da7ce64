"""Feature extraction for the secret tagger: token shape, context words and file type.

A *token* is a run of letters and digits, one punctuation mark or a line break. A *string* is a run of tokens with no
whitespace, quote or other separator between them, such as a whole key with its prefix.
"""

from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import concat_text_bytes, sizes_to_offsets

# Cue words that typically precede a secret, precede a non-secret value, or provide other context.
SECRET_CUES = (
    "password passwd pwd pass passphrase secret token key apikey auth authorization bearer credential "
    "passwort kennwort passe clave"
).split()
HARMLESS_CUES = "id uuid version order invoice phone date name user host port file path model class example".split()
OTHER_CUES = "is ist est es http https www com org net api access private client export const basic".split()

# Upper bound on the zero-based feature ids within each template.
TEMPLATE_SIZE = 2048
_CONTEXT_WINDOW = 4

_LOWER, _UPPER, _DIGIT, _FOREIGN, _NOT_HEX, _MARK = (1 << bit for bit in range(6))
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT | _FOREIGN
_CUE_ID_OFFSET = 128
_LENGTH_BUCKETS = np.digitize(np.arange(33), [2, 4, 6, 8, 12, 20, 32])
_TRANSITION_BUCKETS = np.digitize(np.arange(15), [1, 2, 3, 4, 6, 9, 14])


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_BYTE_CLASSES = np.select(
    [
        *map(_build_byte_mask, (ascii_lowercase, ascii_uppercase, digits, " \t\r\v\f")),
        np.arange(256) >= 128,
    ],
    [_LOWER, _UPPER, _DIGIT, 0, _FOREIGN],
    _MARK,
).astype(np.uint8)
_BYTE_CLASSES[
    _build_byte_mask(ascii_letters) & ~_build_byte_mask(hexdigits)
] |= _NOT_HEX
_SEPARATES = _build_byte_mask("\n\"'`=:,;@&?|()[]{}<>")
_ASSIGNS = _build_byte_mask("=:")
_IS_CODE = _build_byte_mask("{}();")
# Cue words are matched on their first eight bytes, packed into an integer.
_ENCODED_CUES = [
    int.from_bytes(word.encode()[:8], "little")
    for word in SECRET_CUES + HARMLESS_CUES + OTHER_CUES
]
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenBatch:
    """A tokenized batch of texts, padded with line breaks so that features never cross text boundaries."""

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n" * 2 * _CONTEXT_WINDOW
        )
        self.data, self.offsets = concat_text_bytes(padded)
        self._classes = _BYTE_CLASSES.take(self.data)
        in_token = self._classes > 0
        in_word = (self._classes & _ALPHANUMERIC) > 0
        is_continuation = in_word & np.roll(in_word, 1)
        self.starts = np.flatnonzero(in_token & ~is_continuation)
        self.ends = np.flatnonzero(in_token & ~np.roll(is_continuation, -1)) + 1
        self._first_byte = self.data[self.starts].astype(np.int64)
        self.is_line_break = self._first_byte == ord("\n")

    def features(self) -> Iterator[np.ndarray]:
        """Yield an array of per-token feature ids for each template."""
        for template_index, values in enumerate(self._templates()):
            yield values + template_index * TEMPLATE_SIZE

    def _templates(self) -> Iterator[np.ndarray]:
        char_types = self._classes & (_LOWER | _UPPER | _DIGIT)
        transitions = (
            (char_types != np.roll(char_types, 1))
            & (char_types > 0)
            & (np.roll(char_types, 1) > 0)
        )
        transitions = np.add.reduceat(transitions, self.starts, dtype=np.int32)
        classes = np.bitwise_or.reduceat(self._classes, self.starts).astype(np.int64)
        is_punct = classes == _MARK
        length_bucket = _LENGTH_BUCKETS.take(self.ends - self.starts, mode="clip")
        is_adjacent = (
            (self.starts == np.roll(self.ends, 1))
            & ~self.is_line_break
            & ~np.roll(self.is_line_break, 1)
        )

        shape = np.where(
            is_punct, 8 * _MARK + self._first_byte, 8 * classes + length_bucket
        )
        yield from (np.roll(shape, distance) for distance in (-2, -1, 0, 1, 2))
        yield 8 * _TRANSITION_BUCKETS.take(transitions, mode="clip") + length_bucket
        word_ids = np.where(is_punct, self._first_byte, self._cues())
        yield from (np.roll(word_ids, distance) for distance in (-1, 1, 2, 3))
        yield 4 * word_ids + 2 * is_adjacent + np.roll(is_adjacent & ~is_punct, -1)

        is_separator = _SEPARATES[self._first_byte]
        is_string_start = ~is_adjacent | is_separator | np.roll(is_separator, 1)
        string_starts = np.flatnonzero(is_string_start)
        string_ids = np.cumsum(is_string_start) - 1
        string_classes = np.bitwise_or.reduceat(classes, string_starts)
        string_bytes = np.add.reduceat(self.ends - self.starts, string_starts)
        string_length_bucket = _LENGTH_BUCKETS.take(string_bytes, mode="clip")
        lowercase_run_bucket = (
            8
            * np.add.reduceat(
                self._in_syllables(), self.starts[string_starts], dtype=np.int32
            )
            // string_bytes
        )
        transition_bucket = _TRANSITION_BUCKETS.take(
            np.add.reduceat(transitions, string_starts), mode="clip"
        )
        left_context = _extract_left_context(word_ids, string_starts)
        yield 2 * (8 * string_classes + string_length_bucket)[
            string_ids
        ] + is_string_start
        yield 4 * (8 * transition_bucket + string_length_bucket)[
            string_ids
        ] + 2 * is_punct + is_string_start
        yield 2 * (8 * left_context + transition_bucket)[string_ids] + is_string_start
        yield (64 * left_context + string_classes)[string_ids]
        yield (
            8 * (8 * lowercase_run_bucket + transition_bucket) + string_length_bucket
        )[string_ids]
        yield (8 * lowercase_run_bucket + left_context)[string_ids]
        yield 8 * self._file_kind() + transition_bucket[string_ids]

    def _in_syllables(self) -> np.ndarray:
        """Flag bytes that end a lowercase trigram, which is common in identifiers and rare in random keys."""
        is_lower = (self._classes & _LOWER) > 0
        return is_lower & np.roll(is_lower, 1) & np.roll(is_lower, 2)

    def _cues(self) -> np.ndarray:
        """Return each token's cue word id, or ``_CUE_ID_OFFSET - 1`` if it is not a cue word.

        A camelCase identifier, such as storePassword, can also match on its last segment.
        """
        byte_windows = np.ndarray(
            len(self.data), "<u8", np.pad(self.data | 0x20, (0, 7)), strides=1
        )

        def lookup_cues(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            prefixes = byte_windows[starts] & _PREFIX_MASKS.take(
                ends - starts, mode="clip"
            )
            return pd.Index(_ENCODED_CUES, dtype=np.uint64).get_indexer(prefixes)

        cues = lookup_cues(self.starts, self.ends)
        upper_positions = np.flatnonzero(self._classes & _UPPER)
        camel_boundaries = upper_positions[
            self._classes[upper_positions - 1] & _LOWER > 0
        ][::-1]
        token_indices, last_indices = np.unique(
            np.searchsorted(self.starts, camel_boundaries) - 1, return_index=True
        )
        suffix_cues = lookup_cues(
            camel_boundaries[last_indices], self.ends[token_indices]
        )
        cues[token_indices] = np.where(
            suffix_cues >= 0, suffix_cues, cues[token_indices]
        )
        return _CUE_ID_OFFSET + cues

    def _file_kind(self) -> np.ndarray:
        """Encode how config-like and how code-like each token's file is, on three levels each."""
        token_offsets = np.searchsorted(self.starts, self.offsets)
        token_counts = np.diff(token_offsets)
        config_level, code_level = (
            np.digitize(
                np.diff(sizes_to_offsets(mask[self._first_byte])[token_offsets])
                / token_counts,
                [0.03, 0.08],
            )
            for mask in (_ASSIGNS, _IS_CODE)
        )
        return np.repeat(3 * config_level + code_level, token_counts)


def _extract_left_context(
    word_ids: np.ndarray, string_starts: np.ndarray
) -> np.ndarray:
    """Encode each string's left context window on its line: the nearest cue's type and any ``=`` or ``:``."""
    cue_type_lookup = np.zeros(_CUE_ID_OFFSET + len(_ENCODED_CUES), np.int8)
    cue_type_lookup[_CUE_ID_OFFSET:] = np.repeat(
        [1, 2, 0], [len(SECRET_CUES), len(HARMLESS_CUES), len(OTHER_CUES)]
    )
    cue_type_lookup[ord("\n")] = 3
    cue_types = cue_type_lookup[word_ids]
    is_assignment_op = _ASSIGNS[word_ids]
    nearest_cue_type = np.zeros(len(word_ids), np.int8)
    follows_assignment = np.zeros(len(word_ids), bool)
    for distance in range(1, _CONTEXT_WINDOW + 1):
        follows_assignment |= (
            np.roll(is_assignment_op, distance)
            & (nearest_cue_type == 0)
            & (distance <= 2)
        )
        nearest_cue_type += np.roll(cue_types, distance) * (nearest_cue_type == 0)
    return (2 * nearest_cue_type + follows_assignment)[string_starts].astype(np.int64)
