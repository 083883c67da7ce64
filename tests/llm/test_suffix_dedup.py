import os
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tillhouse.llm.suffix_array import longest_previous_factors
from tillhouse.llm.suffix_dedup import SubstringDedupConfig, remove_duplicate_substrings


def reference_span_removal(texts, window_size, keep_first):
    """Yield each text's duplicate spans and remaining bytes, using a brute-force count of all sliding windows."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + window_size])
        for data in encoded_texts
        for i in range(len(data) - window_size + 1)
    )
    seen = set()
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            window_hash = hash(data[i : i + window_size])
            if window_hash in seen if keep_first else counts[window_hash] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
            seen.add(window_hash)
        yield [match.span() for match in re.finditer(b"\1+", removal_mask)], bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )


@given(st.text("ab\0", min_size=12, max_size=60), st.integers(1, 12))
def test_longest_previous_factors_match_brute_force(text, depth):
    starts = np.arange(len(text) - depth + 1)
    lengths, sources = longest_previous_factors(
        np.frombuffer(text.encode(), np.uint8), starts, depth
    )
    for start, length, source in zip(starts, lengths, sources):
        prefix_lengths = [
            len(os.path.commonprefix([text[start:][:depth], text[prev_start:]]))
            for prev_start in range(start)
        ]
        assert length == max(prefix_lengths, default=0) and (
            length == 0 or prefix_lengths[source] == length
        )
