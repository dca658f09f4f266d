"""Piece models with the usual normaliser against the sentencepiece library.

The models are written by hand, with made-up pieces and scores; none is trained."""

import struct

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from lookback.llm import pieces
from lookback.llm.tokens import default_tokenizer_path

WORDS = "the quick brown fox herons watch river and nobody says word evening bell rings twice"
TEXTS = ["the quick brown fox", "  the   river \t and\nthe bell  ", "ﬁne ① ＡＢＣ héron", "", None, " ", "zebra 𝒳 ⁂⁂ end",
         "nobody says twice " * 200, "x", "the▁river", "á é", "12 345 !!"]
RESERVED = ["a <s> b", "</s>", "the <unk> word", "<0x41> and <0x0A>", "says<0x41>word"]


def _number(value):
    out = b""
    while value > 127:
        out, value = out + bytes([value & 127 | 128]), value >> 7
    return out + bytes([value])


def _bytes(field, data):
    return _number(field << 3 | 2) + _number(len(data)) + data


def _integer(field, value):
    return _number(field << 3) + _number(value)


def _model(path, algorithm, by_bytes):
    """Writes a model whose pieces are all letters and all beginnings of ``WORDS``."""
    found = [("<unk>", 0.0, pieces.UNKNOWN), ("<s>", 0.0, pieces.CONTROL), ("</s>", 0.0, pieces.CONTROL)]
    if by_bytes:
        found += [(f"<0x{b:02X}>", 0.0, pieces.BYTE) for b in range(256)]
    parts = dict.fromkeys(f"▁{w}"[:n] for w in WORDS.split() for n in range(2, len(w) + 2))
    letters = dict.fromkeys("▁abcdefghijklmnopqrstuvwxyzé<>/01234")
    if algorithm == pieces.UNIGRAM:
        found += [(p, -3.0 - 0.371 * i ** 0.5 - 1 / (1 + len(p)), pieces.NORMAL) for i, p in enumerate([*parts, *letters])]
    else:
        found += [(p, -float(i), pieces.NORMAL) for i, p in enumerate([*sorted(parts, key=len), *letters])]
    model = b"".join(_bytes(1, _bytes(1, p.encode()) + _number(2 << 3 | 5) + struct.pack("<f", score) + _integer(3, kind))
                     for p, score, kind in found)
    model += _bytes(2, _integer(3, algorithm) + _integer(35, int(by_bytes)))
    spec = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    # Later fields count: a space before each text, and single spaces.
    model += _bytes(3, spec + _integer(3, 1) + _integer(4, 1) + _integer(5, 1))
    path.write_bytes(model)
    return str(path)


@pytest.mark.parametrize("by_bytes", [False, True])
@pytest.mark.parametrize("algorithm", [pieces.UNIGRAM, pieces.BPE])
def test_usual_models_agree_with_sentencepiece(spark, tmp_path, algorithm, by_bytes):
    path = _model(tmp_path / "made-up.model", algorithm, by_bytes)
    other = SentencePieceProcessor(model_file=path)
    assert other.encode("the river", out_type=str) == ["▁the", "▁river"]
    # With strict comparison, any difference raises an error.
    strict = pieces.PieceCodec(path)
    for text, ids in zip(TEXTS, strict.encode(pa.array(TEXTS)), strict=True):
        assert ids.tolist() == other.encode(text or ""), text
        assert strict.decode(np.asarray(ids)) == other.decode(ids.tolist()), text

    docs = spark.createDataFrame(list(enumerate(TEXTS + RESERVED)), "doc_id long, text string")
    rows = {r.doc_id: r for r in pieces.encode_texts(docs, path).collect()}
    assert len(rows) == len(TEXTS + RESERVED)
    for i, text in enumerate(TEXTS + RESERVED):
        assert list(rows[i].ids) == other.encode(text or ""), text
    assert rows[0].restored and not rows[1].restored


class _OtherLibrary:
    """The sentencepiece library, made to differ from the tokenizers library for one word."""

    def __init__(self, processor):
        self.processor, self.decode = processor, processor.decode

    def encode(self, text):
        return self.processor.encode(text.replace("herons", "heron"))


def test_texts_that_the_libraries_encode_differently_are_told_apart():
    codec = pieces.PieceCodec(default_tokenizer_path(pieces.PIECE_BPE), strict=False)
    codec.other = other = _OtherLibrary(codec.other)
    texts = ["the herons watch", "the river watch", None, "  herons ", "", "river herons", "watch  river"]
    for _ in range(2):  # New words first, then known ones.
        found = list(codec.encode_checked(pa.array(texts)))
        assert [ids.tolist() for ids, _ in found] == [other.encode(text or "") for text in texts]
        assert [same for _, same in found] == ["herons" not in (text or "") for text in texts]


def test_every_row_says_whether_the_libraries_agree(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    assert all(r.agreed for r in pieces.encode_texts(docs, default_tokenizer_path(pieces.PIECE_BPE)).collect())
