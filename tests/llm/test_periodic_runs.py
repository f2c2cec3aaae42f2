"""Repeating passages against a scan of every period."""

import hashlib
import random

import numpy as np

from vaultforge.llm import periodic_runs as runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(rng.randint(1, 9)):
        letters = "abcdefg"[: rng.choice([1, 2, 3, 7])]
        words = rng.choices(letters, k=rng.choice([0, 1, 5, 6, 15, 80]))
        phrase = rng.choices(letters, k=rng.randint(1, 9))
        words += phrase * rng.randint(0, 8) + phrase[: rng.randint(0, 9)]
        texts.append(words + rng.choices(letters, k=rng.choice([0, 0, 9])))
    return texts


def test_runs_equal_a_scan_of_every_period():
    for seed in range(200):
        texts = made_up_texts(seed)
        assert [[tuple(r) for r in found.tolist()] for found in runs.find_runs(texts)] == [plain_runs(t) for t in texts]


def test_common_extensions_equal_plain_comparison():
    rng = np.random.default_rng(2)
    symbols = np.append(np.tile(rng.integers(0, 3, 37), 9), 99)
    a, b = rng.integers(0, len(symbols), (2, 500))
    a, b = a[a != b], b[a != b]
    expected = []
    for i, j in zip(a, b):
        n = 0
        while max(i, j) + n < len(symbols) and symbols[i + n] == symbols[j + n]:
            n += 1
        expected.append(n)
    assert runs.common_extensions(runs.compress(symbols), a, b).tolist() == expected


def test_report_on_odd_documents(spark, odd_documents):
    texts = {100: "x  a b\na b a b a b\ta y", 101: "go " * 70_000}
    documents = odd_documents.select("doc_id", "text", "kept").union(
        spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, kept int"))
    got = {r["doc_id"]: r for r in runs.run_report(documents).collect()}
    assert runs.run_report(documents).count() == documents.count()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[100])[1:] == (1, 1, 9, 2, 4500, digest("1,9,2\n"), digest("x a b y"))
    assert tuple(got[101])[1:] == (1, 0, 70_000, 1, 70_000_000, digest("0,70000,1\n"), digest("go"))
    assert tuple(got[0])[1:] == (0, None, None, None, None, digest(""), digest(""))
    assert runs.run_report(documents.limit(0)).count() == 0
