"""Language identification by cross-parsing.

Each language is known by a suffix automaton of labelled text.  A document is
cut greedily into the longest phrases that occur somewhere in that text; the
fewer phrases it takes, the more the document is like the language.  The
number of phrases, normalised by the sizes of both texts, estimates the cross
entropy, and the language with the smallest estimate wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultforge.llm.sharing import share, shared

UNDETERMINED = "und"
#: The most frequent letters have a symbol each.  All others are spelled as the hexadecimal
#: digits of their code points, so that the automata stay narrow and tell all scripts apart.
LETTERS = 61
_DIGITS = 5
_SPELLED, _END, _WIDTH = LETTERS + 1, LETTERS + 17, LETTERS + 18
#: A document is parsed in segments of so many characters, all segments of a batch in step.
SEGMENT = 512
BATCH_CHARACTERS = 4_000_000


@dataclass
class LanguageModel:
    """Labelled text of each language, as symbols; the automata are built where they are first used."""

    languages: list[str]
    classes: np.ndarray
    samples: list[np.ndarray]

    @cached_property
    def transitions(self) -> list[np.ndarray]:
        """Per language the transitions of all states, row by row."""
        return [suffix_automaton(symbols) for symbols in self.samples]

    @property
    def phrase_bits(self) -> np.ndarray:
        """Bits that name a place in each language's text, the cost of one phrase."""
        return np.log2([len(symbols) + 2 for symbols in self.samples])

    def symbols(self, text: str) -> np.ndarray:
        """The letters of ``text`` as symbols, with one 0 for each stretch of other characters."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
        found = self.classes[codes]
        if len(found):
            shown = (found != 0) | (np.append(1, found[:-1]) != 0)
            codes, found = codes[shown], found[shown]
        spelled = found == _SPELLED
        if not spelled.any():
            return found
        counts = np.where(spelled, _DIGITS, 1)
        digits = np.stack([_SPELLED + (codes[spelled] >> 4 * k & 15) for k in range(_DIGITS)], axis=1)
        found = np.repeat(found, counts)
        found[np.repeat(spelled, counts)] = digits.reshape(-1)
        return found

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and by how much it beats the next, from 0 to 1."""
        symbols = [self.symbols(t or "") for t in texts]
        has_letters = np.array([bool(s.any()) for s in symbols], dtype=bool)
        counts = [-(-len(s) // SEGMENT) for s in symbols]
        table = np.full((sum(counts), SEGMENT), _END, dtype=np.uint8)
        flat, at = table.reshape(-1), 0
        for s, n in zip(symbols, counts):
            flat[at : at + len(s)] = s
            at += n * SEGMENT
        owner = np.repeat(np.arange(len(texts)), counts)
        steps = np.ascontiguousarray(table.T)
        costs = np.zeros((len(self.languages), len(texts)))
        for k, moves in enumerate(self.transitions):
            state, phrases = np.zeros(len(table), dtype=np.int32), np.ones(len(table), dtype=np.int32)
            for step in steps:
                after = moves[state + step]
                broken = after < 0
                phrases += broken
                state = np.where(broken, np.maximum(moves[step], 0), after)
            costs[k] = np.bincount(owner, phrases, len(texts)) * self.phrase_bits[k]
        best = costs.argmin(axis=0)
        ranked = np.sort(costs, axis=0)
        margin = 1 - ranked[0] / np.maximum(ranked[1], 1) if len(ranked) > 1 else np.ones(len(texts))
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, has_letters)]
        return names, np.where(has_letters, np.clip(margin, 0, 1), 0.0)


def suffix_automaton(symbols: np.ndarray) -> np.ndarray:
    """Transitions of the automaton that accepts every substring of ``symbols``.

    Entry ``state + symbol`` is the next state, with states numbered in steps
    of the row width, and negative where no substring goes on.
    """
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    table = np.full((len(moves), _WIDTH), -1, dtype=np.int32)
    for state, row in enumerate(moves):
        table[state, list(row)] = [to * _WIDTH for to in row.values()]
    table[:, _END] = np.arange(len(moves)) * _WIDTH
    return table.reshape(-1)


def fit(labelled: DataFrame, sample_documents: int = 60, document_characters: int = 1000) -> LanguageModel:
    """Learn every language in the ``lang`` column of ``labelled``.

    The automata hold a bounded sample: of each language about
    ``sample_documents`` documents chosen by hash, and of each
    ``document_characters`` characters from a place chosen by hash.  The driver
    gets no more than that.
    """
    usable = labelled.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0x110000, dtype=np.uint8), [])
    # Twice the wanted share, so that chance leaves enough; the cut below makes the number exact.
    rates = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 2.0 * sample_documents / n + 20 / n))])
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1e6
    spare = F.greatest(F.char_length("text") - document_characters, F.lit(0))
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), spare + 1).cast("int") + 1
    chosen = (
        usable.filter(place < F.element_at(rates, F.col("lang")))
        .select("lang", F.xxhash64("doc_id").alias("place"), F.substring("text", start, F.lit(document_characters)).alias("text"))
        .groupBy("lang")
        .agg(F.slice(F.array_sort(F.collect_list(F.struct("place", "text"))), 1, sample_documents)["text"].alias("texts"))
        .collect()
    )
    samples = {r["lang"]: "\n".join(r["texts"]) for r in sorted(chosen)}
    letters = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
    classes = np.zeros(0x110000, dtype=np.uint8)
    common = {c: i + 1 for i, (c, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))[:LETTERS])}
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            classes[code] = common.get(c, _SPELLED)
    model = LanguageModel(list(samples), classes, [])
    model.samples = [model.symbols(text) for text in samples.values()]
    return model


def with_language(documents: DataFrame, model: LanguageModel, column: str = "prediction") -> DataFrame:
    """``documents`` with a new ``column (lang_pred, score)`` for each row's whole ``text``.

    A text that is NULL or has no letters is ``und`` with score 0, and so is
    everything when no language was learned.  Equal costs go to the language
    first in the alphabet.  All rows and other columns stay as they are.
    """
    box = share(documents.sparkSession.sparkContext, model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared(box)
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch]
            part = np.cumsum([len(t) for t in texts]) // BATCH_CHARACTERS
            names, scores = [], []
            for start, end in zip(starts := np.flatnonzero(np.diff(part, prepend=-1)), [*starts[1:], len(texts)]):
                found = model.predict(texts[start:end]) if model.languages else ([UNDETERMINED] * (end - start), [0.0] * (end - start))
                names += found[0]
                scores += list(found[1])
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return documents.withColumn(column, predict.asNondeterministic()("text"))
