"""Near-duplicate documents by SimHash fingerprints that meet at the words of a covering code.

Two fingerprints that differ in at most ``threshold`` bits have a word
halfway between them, half of the threshold away from either.  The anchors
are the words of a code that covers the whole space with radius one: the
perfect Hamming code over bits 1 to 63, with bit 0 left free.  The halfway
word therefore lies within one bit of an anchor, and both fingerprints lie
within the covering radius plus half of the threshold of that anchor.

Each distinct fingerprint is copied to every anchor in that reach (32 on
average for two bits) and compared only with those that meet it there.  No
link is missed.  Only so many 64-bit words lie near an anchor (about 2,000 for
two bits), so no anchor grows with the data, however many texts are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultforge.llm.components import connected_components
from vaultforge.llm.tables import stored

#: Shingles that are counted in one go, so that a very long text needs no more memory.
BLOCK = 1 << 15
#: For each binary digit, the bits of a fingerprint whose number has that digit set.
_CHECKS = [np.uint64(sum(1 << bit for bit in range(64) if bit >> digit & 1)) for digit in range(6)]


def fingerprint(text: str | None, size: int = 3) -> int:
    """The SimHash of all ``size``-word shingles of ``text``, repeats included.

    A-Z count as lower case, words are runs of non-blank characters, and each
    shingle is hashed by XXH64 with seed 42.  A bit is one where more than half
    of the hashes have it.  A shorter text is one shingle; no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_digest
    for at in range(0, len(starts), BLOCK):
        hashes = b"".join([digest(joined[s:e], 42) for s, e in zip(starts[at : at + BLOCK], ends[at : at + BLOCK])])
        ones += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def nearest_anchor(words: np.ndarray) -> np.ndarray:
    """The anchor within one bit of each word.

    The numbers of a word's set bits, combined by exclusive or, name the bit
    that keeps it from being an anchor; 0 means that it is one.
    """
    wrong = np.zeros(words.shape, dtype=np.uint64)
    for digit, bits in enumerate(_CHECKS):
        wrong |= (np.bitwise_count(words & bits).astype(np.uint64) & np.uint64(1)) << np.uint64(digit)
    return np.where(wrong == 0, words, words ^ (np.uint64(1) << wrong))


def anchors_in_reach(words: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(row, anchor)``: all anchors of the words at most half of ``threshold``, rounded up, from each."""
    half = (threshold + 1) // 2
    flips = [sum(1 << bit for bit in bits) for n in range(half + 1) for bits in combinations(range(64), n)]
    found = np.sort(nearest_anchor(words[:, None] ^ np.array(flips, dtype=np.uint64)[None, :]), axis=1)
    fresh = np.ones(found.shape, dtype=bool)
    fresh[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(fresh)[0], found[fresh]


def _fingerprints(documents: DataFrame, size: int) -> DataFrame:
    def compute(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = np.array([fingerprint(t if isinstance(t, str) else None, size) for t in frame["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "fingerprint": found.view(np.int64)})

    return documents.select("doc_id", "text").mapInPandas(compute, "doc_id long, fingerprint long")


def _copies(threshold: int):
    def copy(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 2000):
                part = frame.iloc[start : start + 2000]
                words, ids = part["fingerprint"].to_numpy(), part["doc_id"].to_numpy()
                row, anchor = anchors_in_reach(words.view(np.uint64), threshold)
                yield pd.DataFrame({"anchor": anchor.view(np.int64), "fingerprint": words[row], "doc_id": ids[row]})

    return copy


def _links(threshold: int):
    """The pairs of rows that stand at one anchor and differ in few bits; rows come sorted by anchor."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        anchor, ids = frame["anchor"].to_numpy(), frame["doc_id"].to_numpy()
        words = frame["fingerprint"].to_numpy().view(np.uint64)
        pairs, row, apart = [np.zeros((0, 2), dtype=np.int64)], np.arange(len(frame)), 1
        while len(row):
            row = row[row + apart < len(frame)]
            row = row[anchor[row] == anchor[row + apart]]
            near = row[np.bitwise_count(words[row] ^ words[row + apart]) <= threshold]
            pairs.append(np.stack([ids[near], ids[near + apart]], axis=1))
            apart += 1
        return pd.DataFrame(np.concatenate(pairs), columns=["a", "b"])

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            # The last anchor may go on in the next frame.
            cut = int(np.searchsorted(frame["anchor"].to_numpy(), frame["anchor"].iloc[-1])) if len(frame) else 0
            rest = frame.iloc[cut:]
            yield compare(frame.iloc[:cut])
        if rest is not None:
            yield compare(rest)

    return links


def duplicate_classes(documents: DataFrame, shingle_words: int = 3, threshold: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row per row of ``documents``.

    ``fingerprint`` has 16 hexadecimal digits.  Documents are linked when their
    fingerprints differ in at most ``threshold`` bits, and ``component_id`` is the
    smallest ``doc_id`` reachable over links, the document's own included.  Texts
    without words (NULL, empty or blank) have the fingerprint zero and are linked
    like any other.  A row without a ``doc_id`` links nothing and has no component.
    Only ``doc_id`` and ``text`` are read, and an empty table gives an empty result.
    """
    prints = stored(_fingerprints(documents, shingle_words), "fingerprints")
    # Equal fingerprints share one representative, so copies are compared once.
    distinct = prints.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    distinct = stored(distinct, "distinct-fingerprints")
    copies = distinct.mapInPandas(_copies(threshold), "anchor long, fingerprint long, doc_id long")
    links = copies.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_links(threshold), "a long, b long")
    classes = connected_components(links).withColumnRenamed("node", "doc_id")
    owners = distinct.join(classes, "doc_id", "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(stored(owners, "owners"), "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
