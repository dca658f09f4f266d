"""The shared text encoder against the tokenizer's plain call.  All texts are made up."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lookback.llm import tokens

TEXTS = ["a   b", "", None, "plain words here", " leading and trailing ", "a <|endoftext|> b", "<|endoftext|>",
         "x<|endoftext|>y z", "tab\tand\nlines \n ends", "héron 𝒳 " * 3, "word " * 500, "a b"]


@pytest.mark.parametrize("first", range(len(TEXTS)))
def test_encoder_equals_the_plain_tokenizer_whatever_comes_first(first, monkeypatch):
    path = tokens.default_tokenizer_path()
    plain = Tokenizer.from_file(path)
    encoder = tokens.TextEncoder(Tokenizer.from_file(path))
    texts = TEXTS[first:] + TEXTS[:first]
    for parts in (tokens.CACHED_PARTS, 0):  # with 0, every group begins with an empty cache
        monkeypatch.setattr(tokens, "CACHED_PARTS", parts)
        for some in (texts[:1], texts):
            for text, ids in zip(some, encoder.encode(pa.array(some, pa.string())), strict=True):
                assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_cache_is_small():
    encoder = tokens.TextEncoder(Tokenizer.from_file(tokens.default_tokenizer_path()))
    words = np.random.default_rng(1).integers(0, 1 << 40, 100_000)
    list(encoder.encode(pa.array([" ".join(f"{w:x}" for w in words)])))
    held = sum(x.nbytes for x in (encoder.keys, encoder.start, encoder.length, encoder.ids))
    assert len(encoder.keys) > 99_000 and held < 60 * len(encoder.keys)
