"""Text quality learned from overlapping heuristics instead of labels.

Simple labellers vote good, bad or abstain on each document.  Expectation
maximisation over the counts of vote patterns estimates how reliable each
labeller is and how likely each pattern means good text.  These posteriors
then train a linear scorer over hashed features of the text, which judges
every document, also where the labellers abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultforge.llm.sharing import share, shared
from vaultforge.llm.tables import stored

#: Per labeller: up to which value it votes good and from which value it votes bad.
LABELLERS = {
    "symbols_per_word": (0.03, 0.25),
    "words_ending_in_symbols": (0.02, 0.2),
    "signs": (0.02, 0.1),
    "exclamations_per_word": (0.05, 0.4),
    "capital_letters": (0.1, 0.5),
    "repeated_neighbours": (0.01, 0.15),
    "repeated_words": (0.75, 0.93),
    "digits": (0.05, 0.3),
    "words_per_sentence": (40.0, 150.0),
}
GOOD, BAD, ABSTAIN = "1", "0", "-"
_SYMBOLS = b"#*$%&|<>"
_SYMBOLS_ALIKE = bytes.maketrans(_SYMBOLS + b"\n\t", b"#" * len(_SYMBOLS) + b"  ")
#: Length of the hashed feature vector.
FEATURES = 4096


def measures(text: bytes) -> tuple[float, ...]:
    """The value that each labeller looks at, in the order of ``LABELLERS``."""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)

    def count(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    neighbours = sum(map(bytes.__eq__, words, words[1:]))
    # Long texts repeat words anyway, so only the first occurrences in stretches of 100 words count.
    distinct = sum(len(set(words[i : i + 100])) for i in range(0, len(words), 100))
    return (
        count(_SYMBOLS) / n,
        text.translate(_SYMBOLS_ALIKE).count(b"# ") / n,
        count(b"!#$%&*+/<=>@[]^_`{|}~\\") / size,
        count(b"!") / n,
        count(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / size,
        neighbours / n,
        1 - distinct / n,
        count(b"0123456789") / size,
        len(words) / (count(b".!?:") + 1),
    )


def votes(values: tuple[float, ...]) -> str:
    return "".join(
        GOOD if value <= good else BAD if value >= bad else ABSTAIN
        for value, (good, bad) in zip(values, LABELLERS.values())
    )


def features(text: bytes, values: tuple[float, ...]) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, and the hashed grade of each measure."""
    out = np.zeros(FEATURES, dtype=np.float32)
    if len(text) > 1:
        data = np.frombuffer(text, dtype=np.uint8).astype(np.int32)
        pairs = (data[:-1] * 257 + data[1:]) * 40503 >> 4 & (FEATURES - 1)
        out += np.sqrt(np.bincount(pairs, minlength=FEATURES) / len(pairs))
    for i, (value, (good, bad)) in enumerate(zip(values, LABELLERS.values())):
        grade = int(np.clip(4 * (value - good) / (bad - good) + 1, 0, 6))
        out[((i * 7 + grade + 1) * 2654435761 >> 7) % FEATURES] += 0.5
    return out


def fit_labellers(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """The probability of good text for each vote pattern, by expectation maximisation.

    Labellers are taken to err independently.  Each has its own chance of every
    vote in good and in bad text; the majority's view is the starting point.
    """
    names = sorted(patterns)
    weight = np.array([patterns[p] for p in names], dtype=float)
    cast = np.array([[[v == kind for kind in (GOOD, BAD, ABSTAIN)] for v in p] for p in names], dtype=float)
    good, bad = cast[:, :, 0].sum(axis=1), cast[:, :, 1].sum(axis=1)
    posterior = (good + 1) / (good + 3 * bad + 2)
    for _ in range(rounds):
        log = []
        for share_of in (posterior, 1 - posterior):
            mass = (weight * share_of)[:, None, None] * cast
            chance = (mass.sum(axis=0) + 1) / (mass.sum(axis=(0, 2)) + 3)[:, None]
            log.append(np.log((weight * share_of).sum() + 1) + (cast * np.log(chance)).sum(axis=(1, 2)))
        posterior = 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
    return dict(zip(names, posterior.tolist()))


def fit_scorer(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the constant."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    w, momentum, scale = np.zeros(x.shape[1]), np.zeros(x.shape[1]), np.full(x.shape[1], 1e-8)
    weight, y = (weight / weight.sum()).astype(np.float32), y.astype(np.float32)
    for step in range(1, steps + 1):
        slope = x.T @ (weight * (1 / (1 + np.exp(-(x @ w.astype(np.float32)))) - y)) + penalty * w
        momentum, scale = 0.9 * momentum + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        w -= 0.1 * (momentum / (1 - 0.9**step)) / np.sqrt(scale / (1 - 0.99**step))
    return w


@dataclass
class QualityModel:
    """The posterior of each vote pattern and the weights of the scorer."""

    patterns: dict[str, float]
    weights: np.ndarray

    def score(self, text: bytes, values: tuple[float, ...]) -> float:
        raw = features(text, values) @ self.weights[:-1] + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(raw, -500, 500))))


def _voted(documents: DataFrame) -> DataFrame:
    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [votes(measures((t if isinstance(t, str) else "").encode())) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "votes": found})

    return documents.select("doc_id", "text").mapInPandas(vote, "doc_id long, votes string")


def fit(documents: DataFrame, sample_size: int = 3000) -> QualityModel:
    """Learn from all documents' votes and the texts of about ``sample_size`` of them.

    The votes are counted over the whole table; there are at most 3 to the
    power of the number of labellers patterns.  The sample is chosen by hash,
    half from patterns that look good and half from the others, and only its
    feature vectors reach the driver.
    """
    voted = stored(_voted(documents), "votes")
    patterns = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}
    if not patterns:
        return QualityModel({}, np.zeros(FEATURES + 1))
    posterior = fit_labellers(patterns)
    sizes = [sum(n for p, n in patterns.items() if (posterior[p] >= 0.5) == good) for good in (False, True)]
    rates = [min(1.0, sample_size / 2 / max(size, 1)) for size in sizes]
    rate = F.create_map(*[F.lit(x) for p in patterns for x in (p, rates[posterior[p] >= 0.5])])
    place = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) / 1e6
    chosen = voted.filter(place < F.element_at(rate, F.col("votes"))).select("doc_id").distinct()

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [(t if isinstance(t, str) else "").encode() for t in frame["text"]]
            values = [measures(t) for t in texts]
            vectors = [features(t, v).astype(np.float16).tobytes() for t, v in zip(texts, values)]
            yield pd.DataFrame({"votes": [votes(v) for v in values], "vector": vectors})

    # The sample is bounded, so its ids go to the texts and no text moves.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    rows = sample.mapInPandas(describe, "votes string, vector binary").collect()
    rows = sorted((r["votes"], bytes(r["vector"])) for r in rows)
    if not rows:
        return QualityModel(posterior, np.zeros(FEATURES + 1))
    x = np.array([np.frombuffer(vector, dtype=np.float16) for _, vector in rows], dtype=np.float32)
    y = np.array([posterior[p] for p, _ in rows])
    weight = np.array([1 / rates[posterior[p] >= 0.5] for p, _ in rows])
    return QualityModel(posterior, fit_scorer(x, y, weight))


def with_quality(documents: DataFrame, model: QualityModel, column: str = "quality") -> DataFrame:
    """``documents`` with a new ``column (votes, weak_label, score, kept)`` for each row's whole ``text``.

    ``weak_label`` is the posterior of the document's votes, ``score`` the
    scorer's probability that the text is good, and ``kept`` whether that is at
    least one half.  Texts without words (NULL, empty or blank) have the score 0.
    All rows and other columns stay as they are.
    """
    box = share(documents.sparkSession.sparkContext, model)

    @F.pandas_udf("votes string, weak_label double, score double, kept boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared(box)
        for batch in batches:
            out = []
            for text in batch:
                data = (text if isinstance(text, str) else "").encode()
                values = measures(data)
                pattern = votes(values)
                score = model.score(data, values) if data.strip() else 0.0
                out.append((pattern, model.patterns.get(pattern), score, score >= 0.5))
            yield pd.DataFrame(out, columns=["votes", "weak_label", "score", "kept"])

    return documents.withColumn(column, judge.asNondeterministic()("text"))
