from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tillhouse.llm.language import NgramHasher, train, with_language


def reference_ngrams(text):
    normalized = (
        "   "
        + "".join(char.lower() if char.isalpha() else " " for char in text)
        + "   "
    )
    ngrams = [
        normalized[start : start + length]
        for length in range(1, 5)
        for start in range(len(normalized) - 3)
    ]
    return Counter(ngram for ngram in ngrams if ngram.strip())


def test_ngram_counts_are_independent_of_other_texts_in_batch():
    hasher = NgramHasher()
    texts = ["Straße", "", "12", "ab ab", "日本語"]
    row_indices, _, counts = hasher.counts(pa.array(texts))
    assert [sorted(counts[row_indices == i]) for i in range(5)] == [
        sorted(reference_ngrams(text).values()) for text in texts
    ]
