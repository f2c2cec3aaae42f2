"""Pack tokenised documents into fixed-length rows of a training matrix.

Documents longer than a row are cut into pieces without losing a token.  The
pieces are packed best fit first, longest piece first: a segment tree over the
free space of the open rows finds the fullest row that still takes the piece.
Each task packs what it reads, in groups of a bounded number of tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from vaultforge.llm.sharing import share, shared

#: Tokens that a task packs together; a row is on average filled to over 99 % at this size.
GROUP_TOKENS = 4_000_000
#: How byte-pair ranks of this kind cut a text into words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class ByteTokenizer:
    """Byte-pair ranks; the encoder is built where it is first used."""

    ranks: dict[bytes, int]
    _encoding: object = field(default=None, repr=False)

    @classmethod
    def load(cls, path: str) -> ByteTokenizer:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode(self, text: str) -> np.ndarray:
        import tiktoken

        if self._encoding is None:
            self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        return self._encoding.encode_to_numpy(text, disallowed_special=())


class OpenRows:
    """Open rows by free space: a segment tree that counts the rows at each amount."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def add(self, space: int, row: int) -> None:
        self.rows.setdefault(space, []).append(row)
        self._change(space, 1)

    def _change(self, space: int, by: int) -> None:
        node = self.leaves + space
        while node:
            self.counts[node] += by
            node >>= 1

    def take_fullest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the row with the least space of at least ``length``, with its space."""
        node = self.leaves + length
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._change(space, -1)
        return self.rows[space].pop(), space


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of piece numbers; each row's lengths add up to at most ``capacity``."""
    rows, free = [], OpenRows(capacity)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = free.take_fullest(length)
        if found is None:
            found = len(rows), capacity
            rows.append([])
        row, space = found
        rows[row].append(piece)
        if space > length:
            free.add(space - length, row)
    return rows


def _packed(pieces: list[tuple[int, int, np.ndarray]], capacity: int, padding: int, first_row: int) -> pd.DataFrame:
    out = []
    for number, row in enumerate(best_fit(np.array([len(ids) for _, _, ids in pieces]), capacity)):
        ids, positions, ends = np.full(capacity, padding, dtype="<u4"), np.zeros(capacity, dtype="<u4"), [0]
        for i in row:
            at, length = ends[-1], len(pieces[i][2])
            ids[at : at + length] = pieces[i][2]
            positions[at : at + length] = np.arange(length)
            ends.append(at + length)
        doc_ids, starts = [pieces[i][0] for i in row], [pieces[i][1] for i in row]
        out.append((first_row + number, ids.tobytes(), positions.tobytes(), ends, doc_ids, starts))
    return pd.DataFrame(out, columns=["row_id", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "piece_starts"])


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, padding: int = 50256) -> DataFrame:
    """Rows of ``capacity`` token ids that together hold every token of ``documents``.

    ``input_ids`` and ``position_ids`` are little-endian 32-bit integers, so
    rows laid end to end are the matrix.  ``cu_seqlens`` holds the cumulative
    piece lengths from 0; positions start again at each piece and what is left
    is ``padding``.  ``doc_ids`` and ``piece_starts`` tell which document each
    piece is from and at which of its tokens it starts.  Texts that are NULL or
    empty have no tokens and appear in no row; repeated rows are packed each.
    """
    box = share(documents.sparkSession.sparkContext, ByteTokenizer.load(tokenizer_path))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, pieces, waiting = shared(box), [], 0
        first_row = TaskContext.get().partitionId() << 32
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].astype("Int64"), frame["text"]):
                ids = tokenizer.encode(text) if isinstance(text, str) else ()
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                pieces += [(doc_id, at, ids[at : at + capacity]) for at in range(0, len(ids), capacity)]
                waiting += len(ids)
                if waiting >= GROUP_TOKENS:
                    yield (rows := _packed(pieces, capacity, padding, first_row))
                    first_row, pieces, waiting = first_row + len(rows), [], 0
        yield _packed(pieces, capacity, padding, first_row)

    return documents.select("doc_id", "text").mapInPandas(
        pack,
        "row_id long, input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, piece_starts array<long>",
    )
