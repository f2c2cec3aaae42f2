"""Near-duplicate documents through an LSH forest.

A document is the set of its word shingles; two documents are linked when
their sets have a Jaccard similarity of at least a threshold.  Each set gets
96 min-hash values.  The forest sorts the documents in 24 orders, each by the
signature read from another place on, so similar sets stand close together in
some order and the length of their common prefix tells how close.

Documents that share a prefix of four values form a region.  The passes look
for links there and go as deep as a region needs:

1. neighbours in three of the orders.  They join large groups of copies
   with a number of comparisons that is linear in the group's size;
2. neighbours of different components, in all orders;
3. all remaining pairs of different components in a region, in blocks of
   bounded size.  A pair is looked at in the first region that it shares, by
   signature and then by its full sets, and only links leave the task.

Long passages that many unlike documents share crowd a region with rows that
the last pass would compare in vain.  Such a region is read deeper: its rows are
split by the crowded regions that they share in a second tree, then in a third,
as long as that leaves fewer comparisons.

So a crowded region of copies costs its neighbours, and no region is cut off.
Every link is confirmed on the full shingle sets.  At a similarity of 0.8
a pair shares one region with a probability above 0.99999, two with 0.9999 and
three with 0.999; the latter two count only where all its regions are crowded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultforge.llm.components import connected_components
from vaultforge.llm.tables import large, stored

PREFIX = 4
TREES = 24
HASHES = PREFIX * TREES
#: Trees of the first pass.
FIRST_TREES = 3
#: Rows of a region that are compared in one go.
BLOCK = 8192
#: A region is crowded when its rows have more partners of other components than this on average.
CROWD = 2048
#: Trees whose regions a pair must share at most.
DEEPEST = 3

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, HASHES, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``size``-word shingles of ``text``.

    Words are runs of non-blank characters with A-Z in lower case.  A shorter
    text is one shingle; without words the set is empty.
    """
    words = np.array([xxhash.xxh64_intdigest(w) for w in (text or "").encode().lower().split()], dtype=np.uint64)
    if not len(words):
        return words
    size = min(size, len(words))
    hashes = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        hashes = _mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - size + 1 + i])
    return np.unique(hashes)


def signature(shingles: np.ndarray) -> np.ndarray:
    """``HASHES`` min-hash values of a non-empty set, 16 bits each."""
    least = np.full(HASHES, 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        block = _FACTORS[:, None] * shingles[None, start : start + 4096] + _OFFSETS[:, None]
        np.minimum(least, block.min(axis=1), out=least)
    return (_mixed(least) & np.uint64(0xFFFF)).astype(np.uint16)


def _profiles(documents: DataFrame, size: int) -> DataFrame:
    """Per document: how many shingles it has, a digest of the set and its signature."""

    def profile(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                found = shingle_set(text, size)
                digest = xxhash.xxh3_128_digest(found.tobytes())
                out.append((doc_id, len(found), digest, signature(found).tobytes() if len(found) else None))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "digest", "signature"]).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(
        profile, "doc_id long, n_shingles long, digest binary, signature binary"
    )


def _shingle_sets(documents: DataFrame, size: int) -> DataFrame:
    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start : start + 500]
                found = [shingle_set(text, size).tobytes() for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "shingles": found})

    return documents.select("doc_id", "text").mapInPandas(sets, "doc_id long, shingles binary")


def _whole_regions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup sorted ``frames`` so that no block of a region is spread over two."""
    rest = None
    for frame in frames:
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        last = frame["region"].iloc[-1] if len(frame) else None
        cut = int(np.searchsorted(frame["region"].to_numpy(), last)) if len(frame) else 0
        rest = frame.iloc[cut:]
        if cut:
            yield frame.iloc[:cut]
    if rest is not None and len(rest):
        yield rest


def _likely(
    frame: pd.DataFrame, signatures: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float, errors: float = 4
) -> np.ndarray:
    """Which pairs of rows can reach the ``similarity``, by set size and signature.

    The signature's share of equal values may be so many standard ``errors`` low.
    """
    sizes = frame["n_shingles"].to_numpy()
    close = np.minimum(sizes[a], sizes[b]) >= similarity * np.maximum(sizes[a], sizes[b]) - 1e-9
    a, b, keep = a[close], b[close], np.flatnonzero(close)
    least = HASHES * (similarity - errors * (similarity * (1 - similarity) / HASHES) ** 0.5)
    equal = np.zeros(len(close), dtype=np.int64)
    for start in range(0, len(a), 100_000):
        part = slice(start, start + 100_000)
        equal[keep[part]] = (signatures[a[part]] == signatures[b[part]]).sum(axis=1)
    return equal >= least


def _signatures(frame: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(frame["signature"]), dtype=np.uint16).reshape(len(frame), HASHES)


def _neighbours(similarity: float):
    """One pair for each row and the row before it in the sorted order, if of different components.

    Rows of a region that are surely similar form a tree instead of a chain: the
    row at place p is paired with place p & (p - 1).  Any two are then a
    logarithmic number of links apart, which spares the components most of their
    passes, and no row gets more than a logarithmic number of partners.
    """

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for frame in frames:
            if last is not None:
                frame = pd.concat([last, frame], ignore_index=True)
            last = frame.iloc[-1:]
            region, component = frame["region"].to_numpy(), frame["component"].to_numpy()
            b = np.flatnonzero((region[1:] == region[:-1]) & (component[1:] != component[:-1])) + 1
            first = np.searchsorted(region, region[b])
            place = b - first
            parent = first + (place & (place - 1))
            signatures = _signatures(frame)
            sure = (component[parent] != component[b]) & _likely(frame, signatures, parent, b, similarity, errors=-2)
            a = np.where(sure, parent, b - 1)
            good = _likely(frame, signatures, a, b, similarity)
            yield _pairs(frame, a[good], b[good])

    return pairs


def _remaining_links(percent: int):
    """The links between rows of a region that belong to different components.

    Rows come sorted by region and component, so a row's partners are the rows
    from the end of its component to the end of its region.
    """

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_regions(frames):
            region, component = frame["region"].to_numpy(), frame["component"].to_numpy()
            new_region = np.append(np.flatnonzero(region[1:] != region[:-1]) + 1, len(frame))
            new_run = (region[1:] != region[:-1]) | (component[1:] != component[:-1])
            new_run = np.append(np.flatnonzero(new_run) + 1, len(frame))
            rows = np.arange(len(frame))
            end = new_region[np.searchsorted(new_region, rows, side="right")]
            start = new_run[np.searchsorted(new_run, rows, side="right")]
            signatures, tree = _signatures(frame), frame["tree"].to_numpy()
            # A pair belongs to the first region it shares that was not split, or to the deeper ones (tree -1).
            whole = frame["split"].to_numpy()[:, None] >> np.arange(TREES) & 1 == 0
            sets = [np.frombuffer(s, dtype=np.uint64) for s in frame["shingles"]]
            a, b = [], []
            for i in np.flatnonzero(start < end):
                partners = np.arange(start[i], end[i])
                partners = partners[_likely(frame, signatures, np.full(len(partners), i), partners, percent / 100)]
                same = (signatures[partners] == signatures[i]).reshape(-1, TREES, PREFIX).all(axis=2) & whole[i]
                partners = partners[np.where(same.any(axis=1), same.argmax(axis=1), -1) == tree[i]]
                if len(partners):
                    theirs = np.concatenate([sets[j] for j in partners])
                    at = np.minimum(np.searchsorted(sets[i], theirs), len(sets[i]) - 1)
                    sizes = np.array([len(sets[j]) for j in partners])
                    shared = np.add.reduceat((sets[i][at] == theirs).astype(np.int64), np.cumsum(sizes) - sizes)
                    partners = partners[100 * shared >= percent * (len(sets[i]) + sizes - shared)]
                    a += [i] * len(partners)
                    b += partners.tolist()
            yield _pairs(frame, np.array(a, dtype=np.int64), np.array(b, dtype=np.int64))

    return links


def _pairs(frame: pd.DataFrame, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    ids = frame["doc_id"].to_numpy()
    return pd.DataFrame({"a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b])}, dtype=np.int64)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pd.Series(out, dtype=bool)

    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.distinct().join(large(left), "a").join(large(right), "b").filter(similar("left", "right")).select("a", "b")


def _measured(rows: DataFrame) -> DataFrame:
    """``rows`` of the regions with several components, with the region's ``members``
    and a row's average number of ``partners`` in other components."""
    runs = rows.groupBy("region", "component").agg(F.count(F.lit(1)).cast("double").alias("n"))
    sizes = runs.groupBy("region").agg(
        F.sum("n").alias("members"), F.sum(F.col("n") * F.col("n")).alias("own"), F.count(F.lit(1)).alias("components")
    )
    sizes = sizes.filter("components > 1").select("region", "members", F.expr("members - own / members").alias("partners"))
    return stored(rows.join(large(sizes), "region"), "measured-regions")


def _by_depth(rows: DataFrame, crowd: int) -> DataFrame:
    """The regions of ``rows (doc_id, component, tree, region)`` to compare, each as deep as its crowd demands.

    ``split`` has a bit for each tree in which the row's region was split; rows of deeper regions have ``tree`` -1.
    """
    crowded = F.col("partners") > crowd
    level = _measured(rows)
    if level.filter(crowded).isEmpty():
        return level.withColumn("split", F.lit(0))
    others = level.filter(crowded).groupBy("doc_id").agg(F.collect_list(F.struct("tree", "region")).alias("others"))
    level = stored(level.join(large(others), "doc_id", "left"), "crowded-regions")
    found = []
    while len(found) < DEEPEST - 1:
        pairs = level.filter(crowded).select(
            "doc_id", "component", "others", "region",
            F.explode(F.expr("filter(others, other -> other.tree > tree)")).alias("other"),
        )
        region = F.xxhash64("region", "other.region").alias("region")
        deeper = _measured(pairs.select("doc_id", "component", "others", "other.tree", region))
        before, after = (d.agg(F.coalesce(F.sum("partners"), F.lit(0.0))).first()[0] for d in (level.filter(crowded), deeper))
        if after >= before:
            break
        found.append(level.filter(~crowded))
        level = deeper
    split = F.expr("aggregate(coalesce(others, array()), 0, (bits, other) -> bits | shiftleft(1, other.tree))")
    out = None
    for depth, part in enumerate([*found, level]):
        part = part.withColumn("split", split if found else F.lit(0)).drop("others")
        part = part.withColumn("tree", F.lit(-1)) if depth else part
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_classes(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80, crowd: int = CROWD
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``, one row per row of ``documents``.

    Documents are linked when 100 * shared shingles >= ``percent`` * all
    shingles of both; the component is the smallest ``doc_id`` reachable over
    links, and that document is kept.  Documents without words are linked with
    nothing.  A row without a ``doc_id`` links nothing and is kept.  Only
    ``doc_id`` and ``text`` are read, and an empty table gives an empty result.
    """
    similarity = percent / 100
    profiles = stored(_profiles(documents, shingle_words), "profiles")
    # Equal sets share one representative, so exact copies are compared once.
    distinct = stored(
        profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")),
        "distinct-sets",
    )
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    prefix = F.substring("signature", F.col("tree") * (2 * PREFIX) + 1, F.lit(2 * PREFIX))
    regions = (
        distinct.select("doc_id", "signature", tree.alias("tree"))
        .select("doc_id", "tree", F.xxhash64("tree", prefix).alias("region"))
    )
    shared = regions.groupBy("region").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    regions = stored(regions.join(large(shared), "region"), "regions")
    members = regions.select("doc_id").distinct()
    sets = stored(_shingle_sets(documents.join(large(members), "doc_id", "left_semi"), shingle_words), "shingle-sets")

    classes = None
    for trees, neighbours in ((FIRST_TREES, True), (TREES, True), (TREES, False)):
        rows = regions.filter(F.col("tree") < trees)
        if classes is None:
            rows = rows.withColumn("component", F.col("doc_id"))
        else:
            rows = rows.join(large(classes.withColumnRenamed("node", "doc_id")), "doc_id", "left").withColumn(
                "component", F.coalesce("component", "doc_id")
            )
            if neighbours:
                mixed = rows.groupBy("region").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
                rows = rows.join(large(mixed.filter("lo < hi").select("region")), "region", "left_semi")
            else:
                rows = _by_depth(rows.select("doc_id", "component", "tree", "region"), crowd)
        rows = rows.join(large(distinct.drop("digest")), "doc_id")
        if neighbours:
            # The signature read from the tree's place on, which is the tree's sort order.
            start = F.col("tree") * (2 * PREFIX)
            order = F.concat(F.substring("signature", start + 1, F.lit(2 * HASHES)), F.substring("signature", F.lit(1), start))
            rows = rows.withColumn("order", order)
            rows = rows.repartitionByRange("region", "order").sortWithinPartitions("region", "order")
            rows = rows.select("region", "component", "doc_id", "n_shingles", "signature")
            links = _confirmed(rows.mapInPandas(_neighbours(similarity), "a long, b long"), sets, percent)
        else:
            # A region of several blocks is compared block against block.
            blocks = F.ceil(F.col("members") / BLOCK)
            own = F.pmod(F.xxhash64("doc_id"), blocks)
            rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            cell = F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))
            rows = rows.withColumn("region", cell).join(large(sets), "doc_id")
            rows = rows.select("region", "component", "doc_id", "n_shingles", "signature", "tree", "split", "shingles")
            rows = rows.repartition("region").sortWithinPartitions("region", "component")
            links = rows.mapInPandas(_remaining_links(percent), "a long, b long")
        if classes is not None:
            links = links.union(classes.select("node", "component"))
        classes = stored(connected_components(links), "classes")

    owners = stored(
        distinct.join(large(classes), F.col("doc_id") == F.col("node"), "left").select(
            "digest", F.coalesce("component", "doc_id").alias("component_id")
        ),
        "owners",
    )
    return (
        profiles.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
        .join(large(owners), "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
