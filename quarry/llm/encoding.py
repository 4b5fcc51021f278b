"""Byte-pair encoding of whole text columns with a tokenizer file.

Texts are cut where no token can reach across. The cuts give mostly words, which repeat, so a worker
remembers them and encodes each distinct one once. The result equals encoding whole texts.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from quarry.llm.words import _CODES, SPACES, span_hashes, spread, text_bytes

#: A worker forgets its encoded words when it has this many.
MOST_KNOWN = 800_000
_LETTER = np.isin(np.arange(256) | 0x20, np.arange(0x61, 0x7B)) & (np.arange(256) < 0x80)
#: An apostrophe may belong to a contraction, so texts are not cut there.
_MARK = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^`{|}~"))


class Encoder:
    """Encodes text columns with a tokenizer file of the tokenizers library.

    Texts are cut before white space that follows an ASCII character or one of two bytes from U+00C0 on, none of
    which is white space, and between an ASCII letter and ASCII punctuation. The string of a special token in a
    text gives that token, or is ordinary text if ``plain``.
    """

    def __init__(self, path: str, plain: bool = False):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.marks = _MARK.copy()
        for token in self.tokenizer.get_added_tokens_decoder().values():
            # Their strings stay in one piece.
            string = np.frombuffer(token.content.encode(), np.uint8)
            self.marks[string[1:][_LETTER[string[:-1]]]] = False
        self.forget()

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Where text may be cut, from the second byte on."""
        space = SPACES[data]
        visible = ~space[:-1] & (data[:-1] < 0x80)
        visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
        return (space[1:] & visible) | (self.marks[data[1:]] & _LETTER[data[:-1]])

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.start, self.size = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts and the bounds of each text's ids. A null text has none."""
        data, offsets = text_bytes(texts)
        cut = np.zeros(len(data), bool)
        cut[1:] = self.cuts(data)
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        begin = np.flatnonzero(cut)
        end = np.append(begin[1:], len(data)) if len(begin) else begin
        distinct, lead, which = np.unique(span_hashes(_CODES[data], begin, end, 0x9E3779B97F4A7C15), return_index=True, return_inverse=True)
        self._learn(distinct, data, begin[lead], end[lead])
        at = np.searchsorted(self.known, distinct)[which]
        size = self.size[at]
        total = np.concatenate([[0], np.cumsum(size)])
        return self.ids[spread(self.start[at], size)], total[np.searchsorted(begin, offsets)]

    def _learn(self, keys: np.ndarray, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        if len(self.known) > MOST_KNOWN:
            self.forget()
        at = np.searchsorted(self.known, keys)
        new = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != keys) if len(self.known) else np.arange(len(keys))
        if not len(new):
            return
        text = data.tobytes()
        got = self.encode_pieces([text[a:b].decode() for a, b in zip(begin[new].tolist(), end[new].tolist())])
        size = np.fromiter(map(len, got), np.int64, len(got))
        need = self.used + int(size.sum())
        if need > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.empty(2 * need - self.used, np.uint32)])
        self.ids[self.used:need] = np.fromiter((i for ids in got for i in ids), np.uint32, need - self.used)
        self.start = np.insert(self.start, at[new], self.used + np.cumsum(size) - size)
        self.size = np.insert(self.size, at[new], size)
        self.known = np.insert(self.known, at[new], keys[new])
        self.used = need


class PieceEncoder(Encoder):
    """Encodes text columns that begin with a blank with a model file of the sentencepiece library.

    The model puts a blank before each text, so the leading one is left to it. Its tokens hold blanks only at
    their beginning, and texts are cut there.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.blank = [self.model.piece_to_id("\u2581")]
        self.forget()

    def cuts(self, data: np.ndarray) -> np.ndarray:
        return (data[1:] == 0x20) & (data[:-1] != 0x20)

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        return [ids if len(piece) > 1 else self.blank for piece, ids in zip(pieces, self.model.encode([p[1:] for p in pieces], num_threads=1))]


@lru_cache(maxsize=2)
def encoder(path: str, plain: bool = False) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return PieceEncoder(path) if path.endswith(".model") else Encoder(path, plain)
