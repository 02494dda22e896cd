"""Packing tokenised documents into windows of one length with hardly any padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.chunks import encoder

#: A task's sequence numbers are its partition's number times this, and up.
SEQUENCES_PER_TASK = 1 << 36


class Packer:
    """Online sum-of-squares packing into windows of ``length`` tokens.

    ``levels[h]`` counts the open windows filled up to h.  A piece goes to the level at which the sum of
    the squared counts ends smallest, opening a window where that is level 0: so no level piles up and
    a fitting window is at hand for most pieces.  Pieces are held until their window is full.  ``close``
    pours what is left into as few windows as it fills, cutting pieces at their borders, so that one
    window at most is padded.  More than ``max_open`` open windows are poured at once.
    """

    def __init__(self, length: int, first_sequence: int, max_open: int = 4096):
        self.length, self.next, self.max_open = length, first_sequence, max_open
        self.levels = np.zeros(length + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(length)]  # by level, the pieces of each window
        self.done: list[tuple] = []

    def _finish(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, len(ids), ids.tobytes(), total, self.next, offset))
            offset += len(ids)
        self.next += 1

    def _level(self, size: int) -> int:
        now, then = self.levels[:self.length - size + 1], self.levels[size:self.length + 1]
        change = np.where(now > 0, 2 * (then - now) + 2, np.iinfo(np.int64).max)
        if now[-1] > 0:
            change[-1] = 1 - 2 * now[-1]  # full windows aren't counted
        change[0] = 2 * then[0] + 1
        return int(change.argmin())

    def add(self, doc, ids: np.ndarray) -> None:
        """Pack one document: whole windows alone, then what remains."""
        total, start = len(ids), 0
        while total - start >= self.length:
            self._finish([(doc, start, ids[start:start + self.length], total)])
            start += self.length
        size = total - start
        if not size:
            return
        level = self._level(size)
        window = []
        if level:
            window = self.open[level].pop()
            self.levels[level] -= 1
        window.append((doc, start, ids[start:], total))
        if level + size == self.length:
            self._finish(window)
        else:
            self.open[level + size].append(window)
            self.levels[level + size] += 1
        if self.levels.sum() > self.max_open:
            self.close()

    def close(self) -> None:
        """Finish all open windows."""
        held, room = [], self.length
        for doc, start, ids, total in (p for level in reversed(self.open) for window in level for p in window):
            while len(ids):
                part = ids[:room]
                held.append((doc, start, part, total))
                start, ids, room = start + len(part), ids[len(part):], room - len(part)
                if not room:
                    self._finish(held)
                    held, room = [], self.length
        if held:
            self._finish(held)
        self.levels[:] = 0
        self.open = [[] for _ in range(self.length)]

    def take(self) -> list[tuple]:
        """The pieces of the windows finished since the last call."""
        done, self.done = self.done, []
        return done


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, separator: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the token ids of all texts into windows of ``length``; return a row for each piece.

    Each document is its token ids by the ``tokenizers`` file at ``tokenizer``, then ``separator``.  A row
    holds ``id_col``, ``start`` (ids of its document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit integers), ``doc_tokens`` (of the whole document), ``sequence_id`` and ``offset`` in that
    sequence.  Each task packs the documents it reads, so nothing is shuffled and one window for each
    task at most is padded.  A null text counts as an empty one and packs as the separator alone; equal rows are
    packed separately.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer)
        packer = Packer(length, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        end = np.array([separator], np.uint32)

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.take())) or [[]] * 7
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                   names=[id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        kind = pa.int64()
        for batch in batches:
            kind = batch.schema.field(0).type
            for doc, ids in zip(batch.column(0).to_pylist(), bpe.encode(batch.column(1))):
                packer.add(doc, np.concatenate([ids, end]))
                if len(packer.done) >= 4096:
                    yield rows()
        packer.close()
        yield rows()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(
        pack, f"`{id_col}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
