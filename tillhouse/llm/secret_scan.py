"""Detect and redact passwords, keys and tokens in text.

Three regex patterns cover the simple cases. A conditional random field (CRF) catches what they miss by BIO tagging
each token as the beginning of a secret, inside one or outside. The model is trained on a bounded sample and is only
a few hundred kilobytes, so scanning needs no shuffle.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import sizes_to_offsets, text_udf
from tillhouse.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from tillhouse.llm.frames import sanitize_text
from tillhouse.llm.secret_examples import SecretExampleGenerator, Span
from tillhouse.llm.secret_features import TEMPLATE_SIZE, TokenBatch

# Regex for each kind of secret. The last capture group is the secret and must have at least ``MIN_CHARS`` characters.
PATTERNS = {
    "assign": re.compile(
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile("(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile("([0-9a-f]{24,})"),
}
MIN_CHARS = 6
TAGGER_KIND = "tagged"
PLACEHOLDER = "[REDACTED]"

# A necessary condition for any match. Arrow's regex engine is much faster than Python's and filters out most texts.
_PREFILTER_PATTERN = "(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{24}"
_SECRET_STRUCT = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
)

Secret = tuple[str, int, int]


def train_tagger(
    docs: DataFrame,
    text_column: str = "text",
    sample_size: int = 1500,
    excerpt_chars: int = 500,
    seed: int = 0,
) -> Crf:
    """Train a tagger to distinguish this corpus's ordinary prose from injected synthetic secrets.

    Training uses one excerpt of ``excerpt_chars`` from each of at most ``sample_size`` texts, hash-sampled from the
    whole table. Regex matches are also labelled as secrets. Random words pad the sample if the table is small or empty.
    """
    texts = docs.select(sanitize_text(text_column).alias("text")).withColumn(
        "draw", F.xxhash64(F.lit(seed), "text")
    )
    # Downsample first so that each task does not return a full sample of its own.
    sampled = texts.filter(
        F.col("draw") % max(texts.count() // (2 * sample_size), 1) == 0
    )
    start = (
        F.pmod(F.hash("draw"), F.greatest(F.length("text") - excerpt_chars, F.lit(1)))
        + 1
    )
    excerpts = sampled.select(
        "draw", F.substring("text", start, excerpt_chars).alias("excerpt")
    ).distinct()
    prose = [row.excerpt for row in excerpts.orderBy("draw").take(sample_size)]
    generator = SecretExampleGenerator(seed)
    examples = [
        generator.example(text) for text in prose + [""] * (sample_size - len(prose))
    ]
    return fit_tagger(
        [
            (text, [match[1:] for match in _find_pattern_matches(text)] + spans)
            for text, spans in examples
        ]
    )


def fit_tagger(examples: Sequence[tuple[str, Sequence[Span]]]) -> Crf:
    """Fit a tagger on texts labelled with secret spans, in code points. Later spans take precedence on overlap."""
    tokens = TokenBatch(pa.array([text for text, _ in examples], pa.string()))
    tags = np.full(len(tokens.starts), OUTSIDE)
    for (text, spans), offset in zip(examples, tokens.offsets):
        for span in spans:
            start, end = (
                offset + len(text[:char_offset].encode()) for char_offset in span
            )
            first_token = np.searchsorted(tokens.ends, start, "right")
            tags[first_token : np.searchsorted(tokens.starts, end)] = INSIDE
            tags[first_token] = BEGIN
    features = np.array([feature.astype(np.int32) for feature in tokens.features()])
    return fit_crf(features, tags, len(features) * TEMPLATE_SIZE)


def with_secrets(
    docs: DataFrame, tagger: Crf, text_column: str = "text", whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with each secret's ``kind``, ``start`` and exclusive ``end``, as code point offsets.

    Secrets are sorted by start, then by kind in ``PATTERNS`` order. Matches of different kinds may overlap. Tagger
    spans have kind ``tagged`` and are dropped if a regex match covers them. Null or empty texts have no secrets. Every
    row is scanned in full, including duplicates, and empty input gives empty output. An existing ``secrets`` column is
    overwritten.

    An assignment's span covers only its value. With ``whole_matches`` it starts at the name being assigned to.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            find_secrets(texts, tagger, whole_matches), pa.list_(_SECRET_STRUCT)
        )

    secrets_udf = text_udf(
        scan_batch, "array<struct<kind: string, start: int, end: int>>"
    )
    return docs.withColumn("secrets", secrets_udf(sanitize_text(text_column)))


def redact(
    docs: DataFrame,
    tagger: Crf,
    text_column: str = "text",
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the secrets that ``with_secrets`` detects with a placeholder, merging overlaps. Null texts stay null."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, find_secrets(texts, tagger))
        redacted = [
            _redact_text(text.as_py(), secrets, placeholder) if secrets else None
            for text, secrets in scanned
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        text_column,
        F.coalesce(
            text_udf(redact_batch, "string")(sanitize_text(text_column)), text_column
        ),
    )


def find_secrets(
    texts: pa.Array, tagger: Crf, whole_matches: bool = False
) -> list[list[Secret]]:
    """Return the secrets detected in each text of a batch."""
    secrets_by_row = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        secrets_by_row[row] += _find_pattern_matches(texts[row].as_py(), whole_matches)
    for row, start, end in _find_tagged_spans(texts, tagger):
        secrets_by_row[row].append((TAGGER_KIND, start, end))
    return [list(_sort_and_deduplicate(secrets)) for secrets in secrets_by_row]


def _find_pattern_matches(text: str, whole_matches: bool = False) -> list[Secret]:
    return [
        (kind, *match.span(0 if whole_matches else pattern.groups))
        for kind, pattern in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= MIN_CHARS
    ]


def _find_tagged_spans(texts: pa.Array, tagger: Crf) -> Iterator[tuple[int, int, int]]:
    """Return the row, start and end of each span tagged as a secret. Spans never cross a line break."""
    tokens = TokenBatch(texts)
    emissions = tagger.emissions(tokens.features())
    emissions[tokens.is_line_break, BEGIN:] = -np.inf
    tags = tagger.viterbi(emissions)
    is_continuation = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE)
    starts = tokens.starts[(tags != OUTSIDE) & ~is_continuation]
    ends = tokens.ends[(tags != OUTSIDE) & ~np.roll(is_continuation, -1)]
    rows = np.searchsorted(tokens.offsets, starts, "right") - 1
    char_offsets = sizes_to_offsets(tokens.data & 0xC0 != 0x80)
    row_starts = char_offsets[tokens.offsets[rows]]
    return zip(
        rows.tolist(),
        (char_offsets[starts] - row_starts).tolist(),
        (char_offsets[ends] - row_starts).tolist(),
    )


def _sort_and_deduplicate(secrets: list[Secret]) -> Iterator[Secret]:
    max_end = 0
    for kind, start, end in sorted(secrets, key=lambda secret: secret[1]):
        if kind != TAGGER_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _redact_text(text: str, secrets: list[Secret], placeholder: str) -> str:
    parts, max_end = [], 0
    for _, start, end in secrets:
        if start > max_end or not parts:
            parts += [text[max_end:start], placeholder]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])
