"""Token ids of whole texts by the tokenizers library, with a cache of words.

Byte-level and piece vocabularies never join a word with the space after it, so a text
can be cut before each single space and its parts encoded apart.  Each worker encodes
a part once and copies its ids wherever it returns.  Texts with runs of white space,
where such cuts could change the ids, are encoded as one string.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lookback.llm.words import WordHasher, groups, text_buffer

BYTE_BPE = "byte_bpe_50k.json"
# Parts kept by a worker, about 35 bytes each; beyond it the cache starts anew.
CACHED_PARTS = 1_500_000
JOINED_PARTS = 2_000

_SPACE = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
          r"\x{202f}\x{205f}\x{3000}]")
WHITE_SPACE_RUNS = rf"{_SPACE} {_SPACE}|{_SPACE} \z"


def default_tokenizer_path(name: str = BYTE_BPE) -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class TextEncoder:
    """Encodes texts with ``tokenizer``.

    ``space`` is how its vocabulary writes a space, ``whole`` a pattern (RE2) of texts
    that must be encoded as one string, and ``own_prefix`` says that the tokenizer
    itself puts a space before a text.  ``check`` gets every string that the tokenizer
    encodes, new parts joined, with its ids, and returns the ids to use.  A text that holds a special token of the
    tokenizer is encoded as one string, as the tokenizer itself would treat it.
    """

    def __init__(self, tokenizer: Tokenizer, space: str = "Ġ", whole: str = WHITE_SPACE_RUNS,
                 own_prefix: bool = False, check: Callable[[str, np.ndarray], np.ndarray] | None = None):
        if not tokenizer.encode_special_tokens:
            special = [re.escape(x.content) for x in tokenizer.get_added_tokens_decoder().values()]
            whole = "|".join([whole, *special])
        self.tokenizer, self.whole, self.own_prefix, self.check = tokenizer, whole, own_prefix, check
        self.opens = np.zeros(tokenizer.get_vocab_size(), bool)
        for token, i in tokenizer.get_vocab().items():
            self.opens[i] = token.startswith(space)
        self.hasher = WordHasher(separators=b" ", lower_case=False)
        self._clear()

    def _clear(self) -> None:
        # Known parts by rising key.  The last key closes the list, so every search ends
        # at an entry, even in an empty cache.
        self.keys = np.array([np.iinfo(np.uint64).max], np.uint64)
        self.start, self.length = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        found = [np.array(x.ids, np.uint32)
                 for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return [self.check(text, ids) for text, ids in zip(texts, found)] if self.check else found

    def _learn(self, keys: np.ndarray, parts: list[str], first: list[bool]) -> None:
        """Encode new parts.  Those after a space are encoded joined, many at a time;
        their ids are told apart by the tokens that begin with a space."""
        alone = [i for i, x in enumerate(first) if x]
        after = [i for i, x in enumerate(first) if not x]
        joined = [after[i:i + JOINED_PARTS] for i in range(0, len(after), JOINED_PARTS)]
        lead = "" if self.own_prefix else " "
        found = self._whole([parts[i] for i in alone] + [lead + " ".join(parts[i] for i in j) for j in joined])
        lengths = [np.array([len(x)]) for x in found[:len(alone)]]
        for part, ids in zip(joined, found[len(alone):]):
            lengths.append(np.diff(np.append(np.flatnonzero(self.opens[ids]), len(ids))))
            if len(lengths[-1]) != len(part):
                raise ValueError("the vocabulary joins words across spaces")
        length = np.concatenate(lengths)
        keys = np.concatenate([keys[alone + after], self.keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.start = np.concatenate([len(self.ids) + np.cumsum(length) - length, self.start])[order]
        self.length = np.concatenate([length, self.length])[order]
        self.ids = np.concatenate([self.ids, *found])

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; a null text has none."""
        whole = pc.fill_null(pc.match_substring_regex(column, self.whole), False).to_numpy(zero_copy_only=False)
        data, offsets = text_buffer(column)
        for a, b in groups(offsets):
            if len(self.keys) > CACHED_PARTS:
                self._clear()
            yield from self._group(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], whole[a:b])

    def _group(self, data: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> Iterator[np.ndarray]:
        starts, ends, opens = self._parts(data, offsets)
        keys = self.hasher.hashes(data, starts, ends)
        if not self.own_prefix:
            keys[opens[:-1][np.diff(opens) > 0]] ^= np.uint64(0x5851F42D4C957F2D)
        skip = np.repeat(whole, np.diff(opens))
        code, unique = pd.factorize(keys[~skip])
        seen = np.flatnonzero(~skip)
        sample = np.empty(len(unique), np.int64)
        sample[code[::-1]] = seen[::-1]
        new = np.flatnonzero(self.keys[np.searchsorted(self.keys, unique)] != unique)
        if len(new):
            heads = set() if self.own_prefix else set(opens[:-1].tolist())
            at = sample[new].tolist()
            self._learn(unique[new], [data[starts[i]:ends[i]].tobytes().decode("utf-8", "replace") for i in at],
                        [i in heads for i in at])
        which = np.zeros(len(keys), np.int64)
        which[seen] = np.searchsorted(self.keys, unique)[code]
        lengths = np.where(skip, 0, self.length[which])
        ids = self.ids[ragged(self.start[which], lengths)]
        cut = np.concatenate([[0], np.cumsum(lengths)])[opens]
        as_one_string = iter(self._whole([data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")
                                          for i in np.flatnonzero(whole)]))
        for i, as_one in enumerate(whole):
            yield next(as_one_string) if as_one else ids[cut[i]:cut[i + 1]]

    def _parts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of the strings between single spaces, empty ones included, and
        the index of each text's first one.  Empty texts have none."""
        spaces = np.flatnonzero(data == 0x20)
        filled = np.diff(offsets) > 0
        heads, tails = offsets[:-1][filled], offsets[1:][filled]
        starts = np.sort(np.concatenate([heads, spaces + 1]), kind="stable")
        ends = np.sort(np.concatenate([tails, spaces]), kind="stable")
        opens = np.concatenate([[0], np.cumsum(np.where(
            filled, 1 + np.searchsorted(spaces, offsets[1:]) - np.searchsorted(spaces, offsets[:-1]), 0))])
        return starts, ends, opens


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizers JSON file, kept between tasks."""
    return TextEncoder(Tokenizer.from_file(path))


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
