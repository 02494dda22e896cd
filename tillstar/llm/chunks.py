"""Exact BPE encoding that reuses the token ids of text chunks shared between documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillstar.llm.merges import PLAIN, PlainMerges
from tillstar.llm.text import IS_SPACE, RollingHash, mix, ragged, slices

#: Bytes before a cut that decide whether it is made.
WINDOW = 4


class ChunkEncoder:
    """Encodes texts with a ``tokenizers`` file, each distinct chunk once.

    Chunks are content-defined: a text may be cut before a run of white space, and a rolling hash of
    the ``WINDOW`` bytes before it decides in ``cut_share`` of the cases to do so.  The same passage is
    therefore cut alike in every document.  A join of two chunks is right when encoding both sides
    together gives the ids of each side; that is tried once for each character that ends a chunk and
    white space that begins the next.  Where the ids differ, the chunks are merged and encoded as one,
    so the result always equals encoding the whole text.

    At most ``max_chunks`` chunks are remembered; beyond them the memory starts afresh.
    """

    def __init__(self, path: str, cut_share: float = 0.95, max_chunks: int = 1 << 20):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._plain = PlainMerges(path)
        self._limit = np.uint64(min(int(cut_share * (1 << 64)), (1 << 64) - 1))
        self._max = max_chunks
        self._joins: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)  # sorted chunk hashes
        self._slot = np.zeros(0, np.int64)
        self._from = np.zeros(1, np.int64)  # of each slot, and the end of the last
        self._pool = np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joins_well(self, key: int) -> bool:
        """Whether text ending in the key's character keeps its ids when white space follows."""
        found = self._joins.get(key)
        if found is None:
            end = key >> 8
            left = "x" + end.to_bytes(4, "big").lstrip(b"\0").decode("utf-8", "replace")
            space = chr(key & 255)
            rights = [space * n + x for n in (1, 2, 3) for x in ("a", "1", "!", "")]
            alone, *ids = self._ids([left, *rights, *(left + r for r in rights)])
            n = len(rights)
            found = all(alone + ids[i] == ids[n + i] for i in range(n))
            self._joins[key] = found
        return found

    def _cuts(self, data: np.ndarray, offsets: np.ndarray, rolling: RollingHash) -> np.ndarray:
        """Sorted chunk starts, among them the start of every text that isn't empty."""
        space = IS_SPACE[data]
        at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        first = offsets[np.searchsorted(offsets, at, "right") - 1]
        at = at[(at > first) & (rolling.spans(np.maximum(at - WINDOW, first), at) <= self._limit)]
        # the UTF-8 bytes of the character before each cut
        padded = np.concatenate([np.zeros(3, np.uint8), data])
        b = [padded[at + 2 - i].astype(np.int64) for i in range(4)]
        char = b[0] | np.where(b[0] >= 128, b[1] << 8, 0)
        char |= np.where((b[0] >= 128) & (b[1] < 192), b[2] << 16, 0)
        char |= np.where((b[0] >= 128) & (b[1] < 192) & (b[2] < 192), b[3] << 24, 0)
        keys = char << 8 | data[at]
        few = np.flatnonzero(np.bincount(keys[keys < 1 << 15], minlength=1 << 15))
        well = np.zeros(1 << 15, bool)
        well[few] = [self._joins_well(k) for k in few.tolist()]
        good = well[np.minimum(keys, (1 << 15) - 1)]
        other, which = np.unique(keys[keys >= 1 << 15], return_inverse=True)
        good[keys >= 1 << 15] = np.array([self._joins_well(k) for k in other.tolist()], bool)[which]
        begins = np.zeros(len(data), bool)
        begins[at[good]] = True
        begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        return np.flatnonzero(begins)

    def _encode_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these spans, one after the other, and how many each has."""
        odd = np.concatenate([[0], np.cumsum(~PLAIN[data])])
        plain = (odd[ends] == odd[starts]) & self._plain.supported
        raw = data.tobytes()
        texts = [raw[s:e] for s, e in zip(starts.tolist(), ends.tolist())]
        lengths = np.zeros(len(texts), np.int64)
        parts = []
        if plain.any():
            ids, lengths[plain] = self._plain.encode([t for t, p in zip(texts, plain) if p])
            parts.append(ids)
        if not plain.all():
            rest = self._ids([t.decode("utf-8", "replace") for t, p in zip(texts, plain) if not p])
            lengths[~plain] = [len(x) for x in rest]
            parts.append(np.fromiter((x for one in rest for x in one), np.uint32))
        ids = np.concatenate(parts)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        begin = np.zeros(len(texts), np.int64)
        begin[order] = np.cumsum(lengths[order]) - lengths[order]
        return ids[ragged(begin, lengths)], lengths

    def _slots(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rolling: RollingHash) -> np.ndarray:
        """The slot of each chunk, after encoding those that aren't known yet."""
        hashes, one, which = np.unique(mix(rolling.spans(starts, ends) + (ends - starts).astype(np.uint64)),
                                       return_index=True, return_inverse=True)
        if len(self._known) + len(hashes) > self._max:
            self._forget()
        at = np.searchsorted(self._known, hashes)
        new = at == len(self._known)
        new[~new] = self._known[at[~new]] != hashes[~new]
        if new.any():
            ids, lengths = self._encode_spans(data, starts[one[new]], ends[one[new]])
            slots = np.arange(len(lengths)) + len(self._from) - 1
            self._pool = np.concatenate([self._pool, ids])
            self._from = np.concatenate([self._from, self._from[-1] + np.cumsum(lengths)])
            self._known = np.insert(self._known, at[new], hashes[new])
            self._slot = np.insert(self._slot, at[new], slots)
        return self._slot[np.searchsorted(self._known, hashes)][which]

    def encode(self, column: pa.Array):
        """Yield the ids of each text as a uint32 array; a null text counts as an empty one."""
        for _, data, offsets in slices(column):
            if not len(data):
                yield from (np.zeros(0, np.uint32) for _ in offsets[1:])
                continue
            rolling = RollingHash(data)
            starts = self._cuts(data, offsets, rolling)
            slots = self._slots(data, starts, np.append(starts[1:], len(data)), rolling)
            lengths = self._from[slots + 1] - self._from[slots]
            ids = self._pool[ragged(self._from[slots], lengths)]
            before = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]
            yield from (ids[a:b] for a, b in zip(before[:-1].tolist(), before[1:].tolist()))


_encoders: dict[tuple, ChunkEncoder] = {}


def encoder(path: str, **options) -> ChunkEncoder:
    """This Python process's encoder for a tokenizer file, kept from task to task."""
    key = (path, *sorted(options.items()))
    if key not in _encoders:
        _encoders[key] = ChunkEncoder(path, **options)
    return _encoders[key]
