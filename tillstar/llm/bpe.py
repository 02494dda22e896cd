"""Exact BPE encoding and decoding of a text column, reusing chunks that documents share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.chunks import encoder


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                     decode: bool = True) -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can read.  Returns ``id_col``,
    ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` (null unless ``decode``),
    one row for each row of ``docs`` in one pass without a shuffle.  Special tokens are neither added nor
    skipped; a null text counts as an empty one, which has no tokens.  Equal rows each give a row.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer)
        for batch in batches:
            keys, first, held, size = batch.column(0), 0, [], 0
            for row, ids in enumerate(bpe.encode(batch.column(1))):
                held.append(ids)
                size += len(ids)
                if size > 1 << 20 or row == len(keys) - 1:  # so many ids at a time
                    texts = bpe.tokenizer.decode_batch([x.tolist() for x in held], skip_special_tokens=False) if decode else [None] * len(held)
                    yield pa.record_batch([keys.slice(first, len(held)), pa.array([len(x) for x in held], pa.int64()),
                                           pa.array([x.tobytes() for x in held], pa.binary()), pa.array(texts, pa.string())],
                                          names=[id_col, "n_tokens", "ids", "decoded"])
                    first, held, size = row + 1, [], 0

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(
        encode, f"`{id_col}` {kind}, n_tokens long, ids binary, decoded string")
