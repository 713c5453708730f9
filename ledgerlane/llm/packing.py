"""Packing documents into training sequences of equal cost.

A document of n tokens costs n for the linear layers and n^2 for attention. Within
a large share of the corpus, documents are taken by falling cost and each goes to
the cheapest sequence with room left. What exceeds the room goes on in the next
cheapest one, so every sequence ends up full. A share's last tokens fill sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
#: Tokens packed together, 16 MB of ids.
SHARE_TOKENS = 4_000_000
#: Attention costs as much as the linear layers at this length.
EVEN_LENGTH = 4096
END_OF_TEXT = 1
#: How the byte-level vocabulary cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE from a rank file: one base-64 token and its id per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def packed_pieces(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) for documents of the given lengths."""
    total = sum(lengths)
    room = [capacity] * (total // capacity)
    room += [1 << bit for bit in range(capacity.bit_length()) if total % capacity >> bit & 1]
    size = list(room)
    pieces = []
    waiting = [(0.0, sequence) for sequence in range(len(room))]
    for document in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start = 0
        while start < lengths[document]:
            cost, sequence = waiting[0]
            length = min(lengths[document] - start, room[sequence])
            pieces.append((document, start, length, sequence, size[sequence] - room[sequence]))
            start += length
            room[sequence] -= length
            if room[sequence]:
                heapq.heapreplace(waiting, (cost + length + length * length / EVEN_LENGTH, sequence))
            else:
                heapq.heappop(waiting)
    return pieces


def _packer(tokenizer_path: str, capacity: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0

        def share() -> pa.RecordBatch:
            nonlocal sequence
            lengths = [len(x) // 4 for x in tokens]
            document, start, length, within, offset = (np.array(x, np.int64) for x in zip(*packed_pieces(lengths, capacity)))
            pieces = [tokens[d][4 * s : 4 * (s + n)] for d, s, n in zip(document, start, length)]
            columns = [pa.array([ids[d] for d in document], id_type), start, length, np.array(lengths)[document], within + sequence, offset, pa.array(pieces, pa.binary())]
            sequence += int(within.max()) + 1
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            id_type = batch.schema.field(0).type
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids += part.column(0).to_pylist()
                new = [tokenizer.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + end for text in part.column(1).to_pylist()]
                tokens += new
                held += sum(map(len, new)) // 4
                if held >= SHARE_TOKENS:
                    yield share()
                    ids, tokens, held = [], [], 0
        if tokens:
            yield share()

    return pack


def packed_sequences(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: id, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``, ``ids``.

    A document is its token ids and an end mark; ``start`` counts its ids before the
    piece, ``offset`` the ids before it in the sequence, and ``ids`` holds the piece's
    ids as little-endian 32-bit numbers. Each id lies in exactly one piece. A null text
    counts as empty, so it is the end mark alone; repeated rows are packed each. Work is
    done where the rows lie, without a shuffle; ``tokenizer_path`` must be readable
    there. Other columns are ignored, an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return rows.mapInArrow(_packer(tokenizer_path, capacity), schema).withColumnRenamed("id", id_col)
