"""Passages that repeat one phrase over and over, found by recompression.

The words of many texts are compressed together into a grammar.  Its levels
take turns: one writes each block of equal symbols as a single symbol, the
next replaces pairs whose first symbol is on the left and whose second is on
the right side of a split of the alphabet.  Equal stretches are compressed
alike except at their ends, so the length of the longest common extension of
two places follows from a walk up and down the levels with a comparison or two
on each.

A run with period p and at least four repetitions has three periods' worth of
places whose word equals the word p further on.  So it suffices to try, for each
p, the places that are multiples of 3p, a harmonic grid, and to extend every
place that matches to both sides through the grammar.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words and so many repetitions of its period.
MIN_WORDS, MIN_REPEATS = 6, 4
#: Texts are compressed together up to about so many words.
BATCH_WORDS = 1 << 18


@dataclass
class Level:
    """The symbols of one level and how those of the next stand for them."""

    symbols: np.ndarray
    #: For each symbol, the one above that covers it.
    above: np.ndarray
    #: For each symbol above, the first that it covers, and at the end their number.
    first: np.ndarray
    blocks: bool

    def step(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far ``a`` and ``b`` go on alike, up to the end of a symbol above, and whether they differ after that."""
        same = self.symbols[a] == self.symbols[b]
        if not self.blocks:
            return same.astype(np.int64), ~same
        left, right = self.first[self.above[a] + 1] - a, self.first[self.above[b] + 1] - b
        return np.where(same, np.minimum(left, right), 0), ~same | (left != right)


def _named(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers from 0 on that are equal where both ``a`` and ``b`` are."""
    return pd.factorize(a * (int(b.max()) + 1) + b)[0].astype(np.int64)


def compress(symbols: np.ndarray) -> list[Level]:
    """The levels of the grammar of ``symbols``, lowest first, up to a single symbol."""
    levels: list[Level] = []
    while len(symbols) > 1:
        opens = np.ones(len(symbols), dtype=bool)
        blocks = len(levels) % 2 == 0
        if blocks:
            opens[1:] = symbols[1:] != symbols[:-1]
        else:
            side = (symbols + 1) * (0x9E3779B97F4A7C15 >> 1 | 1) * (2 * len(levels) + 1) >> 40 & 1
            opens[1:] = (side[:-1] == 1) | (side[1:] == 0)
        first = np.append(np.flatnonzero(opens), len(symbols))
        start, length = first[:-1], np.diff(first)
        rest = length if blocks else np.where(length == 2, symbols[np.minimum(start + 1, len(symbols) - 1)] + 1, 0)
        levels.append(Level(symbols, np.cumsum(opens) - 1, first, blocks))
        symbols = _named(symbols[start], rest)
    return levels


def common_extensions(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of different places, how many symbols from there on are equal.

    The last symbol of the text must occur nowhere else.
    """
    start, a, b = a, a.copy(), b.copy()
    top, going = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
    for height, level in enumerate(levels):
        x, y = a[going], b[going]
        inside = (level.first[level.above[x]] != x) | (level.first[level.above[y]] != y)
        odd = going[inside]
        far, differ = level.step(a[odd], b[odd])
        a[odd] += far
        b[odd] += far
        top[odd[differ]] = height
        inside[inside] = differ
        going = going[~inside]
        if not len(going):
            break
        a[going], b[going] = level.above[a[going]], level.above[b[going]]
    for height in range(int(top.max(initial=0)) - 1, -1, -1):
        down = np.flatnonzero(top > height)
        x, y = levels[height].first[a[down]], levels[height].first[b[down]]
        far, _ = levels[height].step(x, y)
        a[down], b[down] = x + far, y + far
    return a - start


def _grid(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods to try in a text of ``n`` words."""
    period = np.arange(1, n // MIN_REPEATS + 1)
    stride = (MIN_REPEATS - 1) * period
    tries = (n - period - 1) // stride + 1
    before = np.cumsum(tries) - tries
    return (np.arange(tries.sum()) - np.repeat(before, tries)) * np.repeat(stride, tries), np.repeat(period, tries)


def find_runs(texts: list[list]) -> list[np.ndarray]:
    """For each text, given as its words, the rows ``start, length, period`` of its runs, by start, then period.

    A run is a longest stretch with a smallest period p, whose words are equal to
    those p further on, of at least six words and four periods.
    """
    numbers: dict = {}
    parts, offset, at = [], [], 1
    for words in texts:
        offset.append(at)
        parts.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64))
        at += len(words) + 1
    # A symbol of its own stands before, between and after the texts.
    symbols = np.arange(at, dtype=np.int64) + len(numbers)
    grid_a, grid_p, owner = [], [], []
    for i, part in enumerate(parts):
        symbols[offset[i] : offset[i] + len(part)] = part
        if len(part) >= MIN_WORDS:
            place, period = _grid(len(part))
            hit = part[place] == part[place + period]
            grid_a.append(place[hit] + offset[i])
            grid_p.append(period[hit])
            owner.append(np.full(len(grid_p[-1]), i))
    if not sum(map(len, grid_a)):
        return [np.zeros((0, 3), dtype=np.int64) for _ in texts]
    a, period, owner = np.concatenate(grid_a), np.concatenate(grid_p), np.concatenate(owner)
    symbols = pd.factorize(symbols)[0].astype(np.int64)
    after = common_extensions(compress(symbols), a, a + period)
    last = len(symbols) - 1
    before = common_extensions(compress(symbols[::-1].copy()), last - a, last - a - period)
    start, length = a - before + 1, after + before - 1 + period
    long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    found = np.stack([owner, start, length, period], axis=1)[long]
    # A stretch has its smallest period and perhaps multiples of it: the smallest stays.
    found = found[np.lexsort((found[:, 3], found[:, 2], found[:, 1]))]
    fresh = np.ones(len(found), dtype=bool)
    fresh[1:] = (found[1:, 1:3] != found[:-1, 1:3]).any(axis=1)
    found = found[fresh]
    found = found[np.lexsort((found[:, 3], found[:, 1]))]
    found[:, 1] -= np.array(offset)[found[:, 0]]
    cuts = np.searchsorted(found[:, 0], np.arange(len(texts) + 1))
    return [found[cuts[i] : cuts[i + 1], 1:] for i in range(len(texts))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The ``words`` without those that a run repeats, joined by one space."""
    if len(runs):
        depth = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words).decode()


def _batches(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text.split())
        size += len(batch[-1])
        if size >= BATCH_WORDS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed``, one row per row of ``documents``.

    ``runs`` are the ``(start, length, period)`` of the text's repeating passages,
    counted in words from 0 and ordered by start, then period.  ``collapsed`` is the
    text with only the first period of each, its words joined by one space.  Words
    are runs of non-blank characters, compared as they are.  Texts without words
    (NULL, empty or blank) have no runs and collapse to empty text.  Repeated rows
    and rows without a ``doc_id`` are treated like any other, and other columns are
    not read.
    """

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, done = [(t if isinstance(t, str) else "").encode() for t in frame["text"]], 0
            for batch in _batches(texts):
                runs = find_runs(batch)
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[done : done + len(batch)].astype("Int64").array,
                    "runs": [[dict(zip(("start", "length", "period"), r)) for r in rows.tolist()] for rows in runs],
                    "collapsed": [_collapsed(words, rows) for words, rows in zip(batch, runs)],
                })
                done += len(batch)

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select("doc_id", "text").mapInPandas(find, schema)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document, how many passages repeat, the longest of them, and digests of all runs and of the collapsed text.

    Of equally long runs the first by start, then period, counts as the longest.
    Without a run its four columns are NULL.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return periodic_runs(documents).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
