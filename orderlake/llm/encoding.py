"""Token ids of whole texts by a published tokenizer, encoding each distinct word once.

The tokenizer files in use never join a space with the characters before it. So a
text is cut before its spaces, and its ids are those of the pieces, end to end. The ids
of pieces are kept in the worker under a hash, in a few flat arrays of bounded size, so that a
repeated one costs a look-up.
A text that holds one of the tokenizer's added tokens, such as ``<|endoftext|>``, is one
piece and goes through the tokenizer as a whole, which gives such a token its own id.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa

from orderlake.llm import words as W

#: Distinct pieces, and words of the tokenizer's own, that a worker keeps. Half of them stay when there are more.
MAX_PIECES = 700_000
MAX_WORDS = 100_000
#: Text that is encoded at once; the working arrays take some fifty bytes for each of its bytes.
BLOCK_BYTES = 250_000

#: Bytes that surely belong to no white space: of ASCII, and first bytes of characters.
_SOLID = W.SPACED & (np.arange(256) < 128)
_LEADS = _SOLID.copy()
_LEADS[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
_LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
_MARK = _SOLID & ~_LETTER & ~np.isin(np.arange(256), [*b"'0123456789"])


def _cuts(data: np.ndarray, text_at: np.ndarray) -> np.ndarray:
    """Offsets of all pieces: places where the tokenizers never join what stands on either side.

    White space starts a piece, and so does a mark after a letter. Of a run of white
    space only a last space goes with the word after it; the run is cut before it.
    """
    before, after = data[:-1], data[1:]
    cut = _SOLID[before] & ~W.SPACED[after] | (after == 32) & np.append(_LEADS[after[1:]], False) | _LETTER[before] & _MARK[after]
    cut[1:] |= _SOLID[data[:-2]] & (before[1:] == 10) & _SOLID[after[1:]]
    cut = np.concatenate([[False], cut])
    cut[text_at[:-1][np.diff(text_at) > 0]] = True
    return np.flatnonzero(cut)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Ids(dict):
    """The ids of the tokenizer's own words, each found when it is first asked for."""

    def __init__(self, model, known=()) -> None:
        super().__init__(known)
        self.model = model

    def __missing__(self, word: str) -> list[int]:
        self[word] = ids = [token.id for token in self.model.tokenize(word)]
        return ids


class Encoder:
    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        self.tokenizer = tokenizer = Tokenizer.from_file(path)
        self.added = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        # A plain word is one word to the tokenizer too, with or without a mark for the space and in its case.
        self.space = self._words(" a", plain=False)[0][:-1]
        self.case = str.lower if self._words("A", plain=False) == ["a"] else str
        self.words = _Ids(tokenizer.model)
        # Hashes of the known pieces in ascending order, and the place of each one's ids.
        self.keys, self.places = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int32)
        self.ids, self.at = np.empty(1 << 16, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def _words(self, piece: str, plain: bool = True) -> list[str]:
        """The tokenizer's own words in a piece."""
        word = piece[1:] if piece[0] == " " else piece
        if plain and word.isascii() and word.isalpha():
            return [(self.space if piece[0] == " " else "") + self.case(word)]
        return [word for word, _ in self.split(self.normalize(piece))]

    def _make_room(self) -> None:
        """Keep half of what was learnt; frequent pieces are among the first."""
        if len(self.keys) > MAX_PIECES:
            kept = self.places < MAX_PIECES // 2
            self.keys, self.places = self.keys[kept], self.places[kept]
            self.at = self.at[: MAX_PIECES // 2 + 1]
        if len(self.words) > MAX_WORDS:
            self.words = _Ids(self.words.model, islice(self.words.items(), MAX_WORDS // 2))

    def _with_added(self, raw: bytes, text_at: np.ndarray) -> np.ndarray:
        """Which texts hold an added token."""
        places = []
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                places.append(at)
                at = raw.find(token, at + 1)
        found = np.zeros(len(text_at) - 1, dtype=bool)
        found[np.searchsorted(text_at, places, side="right") - 1] = True
        return found

    def _learn(self, keys: np.ndarray, pieces: list[str], whole: list[bool]) -> None:
        """Keep the ids of new pieces; ``keys`` ascend."""
        found, ends, ids_of = [], [], self.words
        for piece, is_whole in zip(pieces, whole, strict=True):
            if is_whole:
                found += self.tokenizer.encode(piece, add_special_tokens=False).ids
            else:
                for word in self._words(piece):
                    found += ids_of[word]
            ends.append(len(found))
        at = np.searchsorted(self.keys, keys)
        self.places = np.insert(self.places, at, len(self.at) - 1 + np.arange(len(keys)))
        self.keys = np.insert(self.keys, at, keys)
        end = int(self.at[-1]) + len(found)
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(max(len(self.ids), end), dtype=np.int32)])
        self.ids[self.at[-1] : end] = found
        self.at = np.concatenate([self.at, self.at[-1] + np.array(ends)])

    def encode(self, data: np.ndarray, text_at: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in ``data``, each followed by ``end_id``, and where each text begins."""
        begins = _cuts(data, text_at) if len(data) > 1 else np.arange(len(data))
        raw = data.tobytes()
        text = np.searchsorted(text_at, begins, side="right") - 1
        whole = self._with_added(raw, text_at)[text]
        kept = ~whole | (begins == text_at[text])
        begins, whole = begins[kept], whole[kept]
        ends = np.append(begins[1:], len(data))[: len(begins)]
        keys, first, which = np.unique(W.hash_runs(data, begins, ends, W.EXACT_CODES), return_index=True, return_inverse=True)
        self._make_room()
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        new = np.flatnonzero(~known)
        if len(new):
            learnt = first[new].tolist()
            self._learn(keys[new], [raw[begins[i] : ends[i]].decode() for i in learnt], whole[learnt].tolist())
        place = self.places[np.searchsorted(self.keys, keys)][which]
        size = self.at[place + 1] - self.at[place]
        total = np.concatenate([[0], np.cumsum(size)])
        flat = self.ids[np.arange(total[-1]) + np.repeat(self.at[place] - total[:-1], size)]
        stops = total[np.searchsorted(begins, text_at[1:])]
        return np.insert(flat, stops, end_id), np.concatenate([[0], stops + np.arange(1, len(stops) + 1)])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(path)


def encoded(texts: pa.Array, path: str, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, ids, offsets) for some neighbouring texts at a time."""
    if len(texts):
        data, at = W.text_buffer(texts)
        for first, last in W.parts(at, BLOCK_BYTES):
            yield first, *encoder(path).encode(data[at[first] : at[last]], at[first : last + 1] - at[first], end_id)


def id_lists(ids: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32, copy=False)))


def checksums(lists: pa.Array) -> pa.Array:
    """CRC-32 of each list's ids as little-endian 32-bit numbers."""
    at = lists.offsets.to_numpy()
    data = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<u4")).cast("B") if len(lists.values) else b""
    return pa.array([zlib.crc32(data[4 * i : 4 * j]) for i, j in zip(at[:-1], at[1:], strict=True)], pa.int64())


def replace_ids(batches: Iterator[pa.RecordBatch], column: str = "ids") -> Iterator[pa.RecordBatch]:
    """Each batch with the checksum of column ``ids`` in its place."""
    for batch in batches:
        place = batch.schema.get_field_index(column)
        yield batch.set_column(place, f"{column}_crc32", checksums(batch.column(place)))
