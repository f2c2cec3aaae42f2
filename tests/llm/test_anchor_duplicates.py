"""SimHash classes against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from vaultforge.llm import anchor_duplicates as dup


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: dict[int, int], threshold: int) -> dict[int, int]:
    found = {}
    for start in sorted(prints):
        waiting = [start] if start not in found else []
        while waiting:
            node = waiting.pop()
            found[node] = start
            waiting += [o for o in prints if o not in found and (prints[node] ^ prints[o]).bit_count() <= threshold]
    return found


def test_every_word_meets_all_words_within_the_threshold():
    rng = np.random.default_rng(5)
    words = rng.integers(0, 2**64, 300, dtype=np.uint64)
    assert np.bitwise_count(words ^ dup.nearest_anchor(words)).max() == 1
    for threshold in (1, 2, 3):
        near = words.copy()
        for i in range(len(near)):
            for bit in rng.choice(64, rng.integers(0, threshold + 1), replace=False):
                near[i] ^= np.uint64(1) << np.uint64(bit)
        sides = []
        for side in (words, near):
            row, anchor = dup.anchors_in_reach(side, threshold)
            sides.append({(int(r), int(a)) for r, a in zip(row, anchor)})
        assert {r for r, _ in sides[0] & sides[1]} == set(range(300))


def test_classes_equal_all_pairs(spark):
    rng = random.Random(11)
    texts = [None, "", " \n", "One", "one", "Two words", "İ Ünï cödé ✓", "a b c d e"]
    for _ in range(25):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([5, 40, 400]))]
        texts.append(" ".join(words))
        for _ in range(6):
            words[rng.randrange(len(words))] = "new"
            texts.append("\t".join(words))
    texts.append("again and again " * 40_000)
    rows = [(i * 7 % 1000, text, 1, 2) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows + rows[:9] + [(None, texts[20], 1, 2)], "doc_id long, text string, anchor int, component int")
    got = dup.duplicate_classes(documents).collect()
    prints = {doc_id: plain_fingerprint(text) for doc_id, text, *_ in rows}
    owner = smallest_reachable(prints, 2)
    assert len(got) == len(rows) + 10 and len(set(owner.values())) < len(prints) - 20
    for r in got:
        if r["doc_id"] is None:
            assert r["component_id"] is None
        else:
            assert (r["fingerprint"], r["component_id"]) == (f"{prints[r['doc_id']]:016x}", owner[r["doc_id"]])
    assert dup.duplicate_classes(documents.limit(0)).count() == 0
