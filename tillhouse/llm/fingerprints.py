"""Document fingerprints based on content-defined chunking (FastCDC; Xia et al., USENIX ATC 2016).

A rolling gear hash selects chunk boundaries, so an insertion affects only nearby boundaries. A fingerprint is the
sorted set of chunks, each encoded as 16 hex digits: 14 for its digest and 2 for its byte length. Containment can be
computed from two fingerprints without the original texts. Rows are processed independently, so no shuffle is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest

from tillhouse.llm.batches import (
    concat_text_bytes,
    run_start_mask,
    to_struct_array,
    text_udf,
)
from tillhouse.llm.frames import sanitize_text

# The 16-bit hash shifts by one bit per byte, so it depends on the last 16 bytes.
WINDOW = 16
GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)
_LENGTH_MASK = 0xFF
_CHUNK_TYPE = np.dtype(">u8")


@dataclass(frozen=True)
class Chunker:
    """A content-defined chunker with sizes in bytes. Boundaries are four times as likely past the ``normal`` size."""

    shortest: int = 16
    normal: int = 32
    longest: int = 128

    def __post_init__(self):
        if not WINDOW <= self.shortest <= self.normal <= self.longest <= _LENGTH_MASK:
            raise ValueError(
                f"Chunk sizes must rise from at least {WINDOW} to at most {_LENGTH_MASK} bytes"
            )

    def chunk_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct chunk digests, with the chunk length packed into the low byte."""
        data, offsets = concat_text_bytes(texts)
        raw, chunk_sizes, boundaries = data.tobytes(), self._sizes(data).tobytes(), []
        for start, end in pairwise(offsets.tolist()):
            while start < end:
                boundaries.append(start)
                start += chunk_sizes[start]
        boundaries.append(len(raw))
        digests = np.array(
            [xxh3_64_intdigest(raw[start:end]) for start, end in pairwise(boundaries)],
            np.uint64,
        )
        boundaries = np.array(boundaries)
        chunks = digests & ~np.uint64(_LENGTH_MASK) | np.diff(boundaries).astype(
            np.uint64
        )
        sorted_chunks = (
            np.sort(chunks[first:last])
            for first, last in pairwise(boundaries.searchsorted(offsets).tolist())
        )
        return [
            text_chunks[run_start_mask(text_chunks)] for text_chunks in sorted_chunks
        ]

    def _sizes(self, data: np.ndarray) -> np.ndarray:
        """Return the size of the chunk that would start at each byte offset."""
        hashes = GEAR_TABLE[np.pad(data, (0, self.longest + 1))]
        for width in (1, 2, 4, 8):
            hashes[width:] += hashes[:-width] << width
        positions = np.arange(len(hashes), dtype=np.int32)

        def find_chunk_sizes(zero_bits: int, min_size: int) -> np.ndarray:
            boundaries = np.where(
                hashes < 1 << (WINDOW - zero_bits), positions, len(positions)
            )
            next_boundary = np.minimum.accumulate(boundaries[::-1])[::-1]
            return (
                next_boundary[min_size - 1 : min_size - 1 + len(data)]
                - positions[: len(data)]
                + 1
            )

        bits = self.normal.bit_length() - 1
        strict = find_chunk_sizes(bits, self.shortest)
        loose = find_chunk_sizes(bits - 2, self.normal + 1)
        return np.where(
            strict <= self.normal, strict, np.minimum(loose, self.longest)
        ).astype(np.uint8)


def with_fingerprints(
    df: DataFrame,
    text_column: str = "text",
    other_columns: Sequence[str] = (),
    chunker: Chunker = Chunker(),
) -> DataFrame:
    """Add the full text's ``fingerprint`` and compare it with each text column in ``other_columns``.

    Each comparison adds ``<name>_fingerprint`` and ``in_<name>``, the ``containment`` of the text in that column.
    Identical texts have identical fingerprints, and null or empty text has an empty fingerprint. Rows are processed
    independently, duplicates are kept, and empty input produces empty output. Existing columns with the same names
    are overwritten.
    """
    field_types = {"fingerprint": "string"}
    for name in other_columns:
        field_types |= {f"{name}_fingerprint": "string", f"in_{name}": "double"}

    def fingerprint_and_compare(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        chunks = chunker.chunk_sets(texts)
        fields = [_encode_hex(chunks)]
        for other_chunks in map(chunker.chunk_sets, other_texts):
            fields += [
                _encode_hex(other_chunks),
                pa.array(map(_containment_ratio, chunks, other_chunks), pa.float64()),
            ]
        return to_struct_array(**dict(zip(field_types, fields)))

    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in field_types.items()
    )
    result = text_udf(fingerprint_and_compare, schema)(
        *map(sanitize_text, [text_column, *other_columns])
    )
    return df.withColumns({name: result[name] for name in field_types})


def containment(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the length-weighted fraction of chunks in ``fingerprint`` that also appear in ``other``.

    A null fingerprint is treated as empty, and an empty fingerprint is contained only in another empty one.
    """

    def decode_hex(fingerprints: pa.Array) -> list[np.ndarray]:
        return [
            np.frombuffer(bytes.fromhex(hex_str), _CHUNK_TYPE)
            for hex_str in fingerprints.to_pylist()
        ]

    def compute_containment(own: pa.Array, theirs: pa.Array) -> pa.Array:
        return pa.array(
            map(_containment_ratio, decode_hex(own), decode_hex(theirs)), pa.float64()
        )

    return text_udf(compute_containment, "double")(
        sanitize_text(fingerprint), sanitize_text(other)
    )


def _encode_hex(chunk_sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [chunks.astype(_CHUNK_TYPE).tobytes().hex() for chunks in chunk_sets],
        pa.string(),
    )


def _containment_ratio(own: np.ndarray, theirs: np.ndarray) -> float:
    if not len(own) or not len(theirs):
        return float(len(own) == len(theirs))
    lengths = own & _LENGTH_MASK
    is_shared = theirs.take(theirs.searchsorted(own), mode="clip") == own
    return lengths[is_shared].sum() / lengths.sum()
