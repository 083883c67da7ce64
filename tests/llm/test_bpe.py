import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tillhouse.llm import queries
from tillhouse.llm.bpe import TOKEN_TYPE, WordTokenizer, decode, encode


@pytest.fixture(scope="module")
def published():
    return Tokenizer.from_file(queries.get_tokenizer_path())


@pytest.fixture(scope="module")
def own():
    return WordTokenizer(queries.get_tokenizer_path())


def assert_same_ids(tokenizer, reference, texts):
    actual = [
        np.frombuffer(tokens, TOKEN_TYPE).tolist()
        for tokens in tokenizer.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aab'sé.-0 \n<|>"), min_size=1))
def test_matches_reference_on_arbitrary_text(own, published, texts):
    assert_same_ids(own, published, texts)


def test_matches_reference_on_all_latin1_character_pairs(own, published):
    assert_same_ids(
        own,
        published,
        [
            " ".join(chr(left) + chr(right) for right in range(256))
            for left in range(256)
        ],
    )


def test_matches_reference_on_long_words_and_repeated_characters(own, published):
    runs = [char * length for char in "ao.=" for length in [*range(1, 70), 129, 1000]]
    assert_same_ids(
        own, published, [*runs, "".join(Random(0).choices("etaoinsh", k=50_000))]
    )


def test_token_pair_is_compatible_iff_it_reencodes_to_itself(own, published):
    rng, vocabulary = Random(0), published.get_vocab()
    common_tokens = sorted(
        token
        for token, token_id in vocabulary.items()
        if token_id < 3000 and token.isascii()
    )
    left_tokens = rng.choices(
        [token for token in common_tokens if token.isalpha()], k=5000
    )
    right_tokens = rng.choices(
        [token for token in common_tokens if token.endswith("</w>")], k=5000
    )
    encoded = [
        published.model.tokenize(left + right.removesuffix("</w>"))
        for left, right in zip(left_tokens, right_tokens)
    ]
    expected = [
        tuple(token.value for token in tokens) == pair
        for tokens, pair in zip(encoded, zip(left_tokens, right_tokens))
    ]
    actual = own.merges.compatible(
        *[
            np.array([vocabulary[token] for token in side])
            for side in (left_tokens, right_tokens)
        ]
    )
    assert actual.tolist() == expected and 0.2 < actual.mean() < 0.9


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
