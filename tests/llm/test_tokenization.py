import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm.tokenization import Encoder, load_vocabulary

EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "'s",
    "'",
    "à",
    "the",
    "12",
    "<|endoftext|>",
    "<|word break|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4), max_size=12
).map("".join)


@pytest.mark.parametrize(
    "file, by_word", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_token_ids_match_tokenizers_library(file, by_word):
    path = str(Path(os.environ["TOKENIZER_DIR"], file))
    vocabulary = load_vocabulary(path)
    reference_tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(vocabulary)
    assert (vocabulary.ranks is not None) == by_word

    @settings(deadline=None, max_examples=300, derandomize=True)
    @given(st.lists(TEXTS, min_size=1, max_size=5))
    def assert_matches_reference(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_matches_reference()


def test_encodes_long_whitespace_run():
    vocabulary = load_vocabulary()
    text = " " * 1_100_000 + "x"
    token_ids, _ = Encoder(vocabulary).encode(pa.array([text]))
    assert Tokenizer.from_str(vocabulary.definition).decode(token_ids.tolist()) == text
