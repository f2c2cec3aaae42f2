"""Encode texts with a SentencePiece BPE model and decode them again.

A text is cut into marked words: blanks (as ``▁``) with the characters after
them, which no piece of the vocabulary crosses.  Each distinct word of a batch
is segmented once.  The words are sorted, which is the depth-first order of
their trie, and the forward table of a word keeps the entries of the prefix it
shares with the word before.

The table holds, for each prefix of a word, the last piece of the prefix's
segmentation.  It is the one piece that the merges of the model leave standing
next to the last piece before it, so the result equals the model's own
encoding and not merely one with a high score.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from vaultforge.llm.sharing import share, shared

MARK = "▁"
#: Documents whose words are segmented together.
BATCH = 500
#: Words whose segmentation is remembered at a time.
REMEMBERED = 200_000
#: Pairs of pieces that are remembered at a time.
REMEMBERED_PAIRS = 400_000


#: When merges make a part of a piece and when they use it up, by the rank of the merge.
Edge = list[tuple[str, float, float]]


@dataclass
class PieceVocabulary:
    """The pieces of a model: merge ranks of those that merge, ids of all.

    It also remembers what has been segmented, so that tasks which share a
    process share that work.
    """

    ranks: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    unknown_id: int
    model: bytes
    words: dict[str, bytes] = field(default_factory=dict, repr=False)
    _edges: dict[str, tuple[Edge, Edge, bool]] = field(default_factory=dict, repr=False)
    _apart: dict[tuple[str, str], bool] = field(default_factory=dict, repr=False)
    #: The endings of all pieces, and whether they are pieces themselves.
    _endings: dict[str, bool] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        kinds = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        merging = [i for i in range(model.get_piece_size()) if not any(kind(i) for kind in kinds)]
        ids = {model.id_to_piece(i): i for i in merging}
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in ids):
            raise ValueError("the model has pieces that reach over word starts")
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        out = cls(
            ranks={piece: -model.get_score(i) for piece, i in ids.items()},
            ids=ids,
            byte_ids=byte_ids if model.is_byte(byte_ids[0]) else [],
            unknown_id=model.unk_id(),
            model=model.serialized_model_proto(),
        )
        out._endings = {piece[i:]: piece[i:] in ids for piece in ids for i in range(len(piece))}
        return out

    def merged(self, text: str) -> tuple[list[str], Edge, Edge]:
        """``text`` after all merges, and the histories of its first and its last part.

        The neighbours of the lowest rank join first, the leftmost of equals.
        """
        parts, now = list(text), -1.0
        first: Edge = [(parts[0], now, math.inf)]
        last: Edge = [(parts[-1], now, math.inf)]
        while len(parts) > 1:
            pairs = [(self.ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, at = min(pairs)
            if rank == math.inf:
                break
            now = max(now, rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            for edge, part, touched in ((first, parts[0], at == 0), (last, parts[-1], at == len(parts) - 1)):
                if touched:
                    edge[-1] = (*edge[-1][:2], now)
                    edge.append((part, now, math.inf))
        return parts, first, last

    def edges(self, piece: str) -> tuple[Edge, Edge, bool]:
        """The histories of the piece's first and last part, and whether merges make it at all."""
        if piece not in self._edges:
            parts, first, last = self.merged(piece)
            self._edges[piece] = (first, last, len(parts) == 1)
        return self._edges[piece]

    def apart(self, before: str, piece: str) -> bool:
        """Whether the merges of ``before + piece`` leave exactly these two pieces.

        They do unless some part at the end of ``before`` and some part at the
        start of ``piece`` exist at the same time and join before either is
        used up.  When that is a matter of equal ranks, the merges are tried.
        """
        if not self.edges(piece)[2]:
            return False
        for left, left_made, left_used in self.edges(before)[1] if before else ():
            for right, right_made, right_used in self.edges(piece)[0]:
                rank = self.ranks.get(left + right)
                if rank is None:
                    continue
                joined, used = max(rank, left_made, right_made), min(left_used, right_used)
                if joined == used:
                    return self.merged(before + piece)[0] == [before, piece]
                if joined < used:
                    return False
        return True

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each distinct word with its pieces, in sorted order."""
        is_piece, apart = self._endings.get, self._apart
        before, last = "", []
        for word in sorted(set(words)):
            common, limit = 0, min(len(before), len(word))
            while common < limit and before[common] == word[common]:
                common += 1
            del last[common:]
            for end in range(common + 1, len(word) + 1):
                start = end - 1
                fitting = [(start, word[start])]
                while start:
                    start -= 1
                    part = word[start:end]
                    whole = is_piece(part)
                    if whole:
                        fitting.append((start, part))
                    elif whole is None:
                        break
                while fitting:
                    start, part = fitting.pop()
                    pair = (last[start - 1] if start else "", part)
                    stands = apart.get(pair)
                    if stands is None:
                        stands = apart[pair] = self.apart(*pair)
                    if stands:
                        last.append(part)
                        break
            before, at, pieces = word, len(word), []
            while at:
                pieces.append(last[at - 1])
                at -= len(last[at - 1])
            yield word, pieces[::-1]

    def piece_ids(self, piece: str) -> list[int]:
        """A character outside the vocabulary becomes its bytes, or the unknown id."""
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown_id]


def encoded(texts: list[str | None], vocabulary: PieceVocabulary, normalize) -> list[np.ndarray | None]:
    """The id array of each text, None for None."""
    words = [None if t is None else re.findall(f"{MARK}*[^{MARK}]+|{MARK}+", normalize(t)) for t in texts]
    known, present = vocabulary.words, set(chain.from_iterable(w for w in words if w))
    if len(known) > REMEMBERED:
        # Frequent words are among those of any batch, so they stay.
        frequent = {w: known[w] for w in present.intersection(known)}
        known.clear()
        known.update(frequent)
    if len(vocabulary._apart) > REMEMBERED_PAIRS:
        vocabulary._apart.clear()
    new = present.difference(known)
    ids = vocabulary.ids
    for word, pieces in vocabulary.segment(new):
        try:
            found = [ids[piece] for piece in pieces]
        except KeyError:
            found = [i for piece in pieces for i in vocabulary.piece_ids(piece)]
        known[word] = array("i", found).tobytes()
    return [None if w is None else np.frombuffer(b"".join(map(known.__getitem__, w)), dtype=np.int32) for w in words]


def decoded(ids: np.ndarray | None, pieces: dict[int, bytes]) -> str | None:
    """The text of ``ids``, without the blank that encoding puts first."""
    if ids is None:
        return None
    text = b"".join(map(pieces.__getitem__, ids.tolist())).decode(errors="replace").replace(MARK, " ")
    return text[1:] if text.startswith(" ") else text


def encode_and_decode(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, token_ids, n_tokens, decoded`` for every row of ``documents``.

    ``decoded`` is the text that the ids give back, equal to the input for
    models that keep all characters.  A NULL text has NULL ids and no tokens,
    an empty one an empty array.  Only ``doc_id`` and ``text`` are read.  The
    model file is read once by the driver and broadcast; its size does not
    depend on the data.
    """
    box = share(documents.sparkSession.sparkContext, PieceVocabulary.load(model_path))

    def convert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import sentencepiece

        vocabulary = shared(box)
        normalize = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model).normalize
        pieces = {i: piece.encode() for piece, i in vocabulary.ids.items()}
        pieces |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        pieces.setdefault(vocabulary.unknown_id, " ⁇ ".encode())
        for frame in frames:
            for start in range(0, len(frame), BATCH):
                part = frame.iloc[start : start + BATCH]
                texts = [t if isinstance(t, str) else None for t in part["text"]]
                ids = encoded(texts, vocabulary, normalize)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64").to_numpy(),
                    "token_ids": ids,
                    "n_tokens": [0 if i is None else len(i) for i in ids],
                    "decoded": [decoded(i, pieces) for i in ids],
                })

    return documents.select("doc_id", "text").mapInPandas(
        convert, "doc_id long, token_ids array<int>, n_tokens long, decoded string"
    )
