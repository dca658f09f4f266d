"""SentencePiece encoding and decoding with the tokenizers library.

The model file is a protocol-buffer message.  Its pieces, scores, trainer and normaliser
settings are read field by field, and the same behaviour is built from parts of the
tokenizers library: the normaliser table, the marker that stands for a space, unigram
scores or merges, and bytes for characters outside the vocabulary.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from lookback.llm.storage import read
from lookback.llm.tokens import TextEncoder, default_tokenizer_path, ragged

PIECE_BPE = "piece_bpe_32k.model"
MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNKNOWN_TEXT = " ⁇ "


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield tag >> 3, data[at:at + size]
            at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""
    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    algorithm: int = UNIGRAM
    character_map: bytes = b""
    leading_space: bool = True
    single_spaces: bool = True

    @classmethod
    def load(cls, path: str) -> PieceModel:
        model = cls()
        with open(path, "rb") as file:
            data = file.read()
        for number, value in _fields(data):
            inner = dict(_fields(value)) if number in (1, 2, 3) else {}
            if number == 1:
                model.pieces.append(inner[1].decode())
                model.scores.append(struct.unpack("<f", inner.get(2, bytes(4)))[0])
                model.kinds.append(inner.get(3, NORMAL))
            elif number == 2:
                model.algorithm = inner.get(3, UNIGRAM)
            elif number == 3:
                model.character_map = inner.get(2, b"")
                model.leading_space = bool(inner.get(3, 1))
                model.single_spaces = bool(inner.get(4, 1))
        return model

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that form a piece, best score first."""
        place = {p: i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k in (NORMAL, USER_DEFINED)}
        found = []
        for piece, i in place.items():
            parts = [(place[piece[:k]], place[piece[k:]]) for k in range(1, len(piece))
                     if piece[:k] in place and piece[k:] in place]
            found += [(-self.scores[i], i, *p) for p in parts]
        return [(self.pieces[a], self.pieces[b]) for _, _, a, b in sorted(found)]

    def tokenizer(self) -> Tokenizer:
        unknown = self.kinds.index(UNKNOWN)
        by_bytes = BYTE in self.kinds
        if self.algorithm == UNIGRAM:
            # Normalised texts hold no plain space, so names that begin with one are never
            # found in them.  Only byte pieces must keep theirs.
            names = [p if k in (NORMAL, USER_DEFINED, BYTE) else f" {p}" for p, k in zip(self.pieces, self.kinds)]
            tokenizer = Tokenizer(models.Unigram(list(zip(names, self.scores)), unknown, by_bytes))
        elif self.algorithm == BPE:
            tokenizer = Tokenizer(models.BPE({p: i for i, p in enumerate(self.pieces)}, self.merges(), fuse_unk=True,
                                             unk_token=self.pieces[unknown], byte_fallback=by_bytes))
        else:
            raise ValueError(f"models of kind {self.algorithm} are not supported")
        steps = [normalizers.Precompiled(self.character_map)] if self.character_map else []
        if self.single_spaces:
            steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(MARK)] if self.leading_space else []
        tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        if not self.joins_words():
            tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
        return tokenizer

    def joins_words(self) -> bool:
        """Whether a piece holds a space after another character."""
        return any(MARK in p.lstrip(MARK) for p in self.pieces)


class PieceCodec:
    """Encodes and decodes texts like the SentencePiece model in ``path``.  All new words,
    and all texts encoded as one string, are compared with the sentencepiece library.
    A difference raises an error if ``strict``; otherwise that library's ids are used, and
    :meth:`encode_checked` tells which texts are concerned."""

    def __init__(self, path: str, strict: bool = True):
        from sentencepiece import SentencePieceProcessor
        model = PieceModel.load(path)
        plain = not (model.character_map or model.single_spaces or model.joins_words()) and model.leading_space
        # Only texts whose words stand between single spaces, and hold no such marker
        # themselves, may be encoded by parts.
        whole = rf"\A |  | \z|{MARK}" if plain else r"(?s)."
        tokenizer = model.tokenizer()
        tokenizer.encode_special_tokens = True
        self.encoder = TextEncoder(tokenizer, MARK, whole, own_prefix=True, check=self._compare)
        self.other = SentencePieceProcessor(model_file=path)
        self.strict, self.by_words = strict, plain
        # Where the libraries differ, ids are raised by the size of the vocabulary, so that
        # the encoder keeps the difference with the word.
        self.raised = len(self.encoder.opens)
        self.encoder.opens = np.tile(self.encoder.opens, 2)
        self.drops_first_space = model.leading_space or model.single_spaces
        texts = [bytes([int(p[3:5], 16)]) if k == BYTE else b"" if k == CONTROL else
                 UNKNOWN_TEXT.encode() if k == UNKNOWN else p.replace(MARK, " ").encode()
                 for p, k in zip(model.pieces, model.kinds)]
        self.size = np.array([len(x) for x in texts])
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)

    def _own_ids(self, text: str) -> np.ndarray:
        return np.array(self.encoder.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _compare(self, text: str, ids: np.ndarray) -> np.ndarray:
        expected = self.other.encode(text)
        if ids.tolist() == expected and self.decode(ids) == self.other.decode(expected):
            return ids
        if self.strict:
            raise ValueError(f"encoding differs from sentencepiece for a text that begins {text[:40]!r}")
        words = text.split(" ")
        if self.by_words and len(words) > 1 and all(words) and MARK not in text:
            # New words come joined, and most of them are the same in both libraries.
            return np.concatenate([self._compare(word, self._own_ids(word)) for word in words])
        return np.array(expected, np.uint32) + np.uint32(self.raised)

    def encode_checked(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, bool]]:
        """The ids of each text, and whether both libraries give the same."""
        for text, ids in zip(texts, self.encoder.encode(texts)):
            differs = ids >= self.raised
            if differs.any():
                yield np.where(differs, ids - np.uint32(self.raised), ids), False
            else:
                yield ids, len(ids) > 0 or not len(self._own_ids(text.as_py() or ""))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return (ids for ids, _ in self.encode_checked(texts))

    def decode(self, ids: np.ndarray) -> str:
        data = self.bytes[ragged(self.start[ids], self.size[ids])].tobytes()
        return data[self.drops_first_space and data[:1] == b" ":].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """The worker's codec for a model file, kept between tasks."""
    return PieceCodec(path, strict=False)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens``, ``restored`` (whether decoding gives the text
    back) and ``agreed`` for every row of ``docs``.  Null and empty texts have no ids and are
    restored.  Texts that the model's normaliser changes are not.  Where the tokenizers library
    gives other ids than the sentencepiece library, the latter's count and ``agreed`` is false."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_path)
        for batch in batches:
            texts, found, good, agreed, first = batch.column(1), [], [], [], 0
            for i, (ids, same) in enumerate(codec.encode_checked(texts)):
                found.append(ids.view(np.int32) if ids.dtype == np.uint32 else ids.astype(np.int32))
                good.append(codec.decode(ids) == (texts[i].as_py() or ""))
                agreed.append(same)
                if len(found) == 512 or i + 1 == len(texts):
                    offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, len(found)),
                         pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found))),
                         pa.array(np.diff(offsets)), pa.array(good), pa.array(agreed)],
                        names=["doc_id", "ids", "n_tokens", "restored", "agreed"])
                    found, good, agreed, first = [], [], [], i + 1

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, ids array<int>, n_tokens int, restored boolean, agreed boolean")


def document_pieces(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every whole document, with a check that they decode to its text."""
    return encode_texts(read(spark, base_dir, "documents"), model_path or default_tokenizer_path(PIECE_BPE))
