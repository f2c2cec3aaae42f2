"""Find benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed
placeholders.  Windows of five template tokens are joined by hash with those of
the benchmark.  A capitalised word that opens a sentence may be a name or not, so
its windows are read both ways.  A question counts as leaked when most of its windows occur in
the document and its names are filled consistently: one name of the question
always stands for the same name in the document, and no two for one.  Numbers and
units are free, since new ones often coincide or differ where the old ones did
not.  So a question with new numbers is caught, while chance matches of phrases
that merely look alike are not.

An item too short for a template, or made of little but numbers and names, is
matched word for word instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultforge.llm.sharing import share, shared
from vaultforge.llm.tables import stored

WINDOW = 5
#: Words of a template window that must not be placeholders.
LITERALS = 2
#: Lengths of the windows that are compared word for word.  One word alone is no passage.
PLAIN = tuple(range(2, WINDOW + 1))
#: Units of measure, each written as it follows a number.
UNITS = frozenset(
    "mm cm m km in inch inches ft feet foot yd yard yards mile miles mg g kg lb lbs pound pounds oz ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons second seconds s minute minutes min hour hours h day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degree degrees mph kmh watt watts volt volts".split()
)
#: An opener is a capitalised word at the start of a sentence, a name or a plain word.
_NUMBER, _UNIT, _NAME, _OPENER, _WORD = 1, 2, 3, 4, 5
#: A place in a document where an item may begin.
ALIGNMENT = ["doc_id", "item_id", "shift"]
#: The filter on benchmark windows has this many bits, whatever the benchmark's size.
_FILTER = 1 << 22
#: What each place of a window multiplies its token's hash by.
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, WINDOW - i, 1 << 64)) for i in range(WINDOW)]


class _Tokens(dict):
    """Numbers for raw tokens, with what each one means on its own."""

    def __init__(self) -> None:
        super().__init__()
        self.hashes, self.kinds, self.ends, self.values = [], [], [], []

    def __missing__(self, raw: str) -> int:
        value = raw.strip(".,;:!?()[]{}\"'`«»“”‘’„-–—*#%$&|<>€£")
        kind = _WORD
        if not value:
            kind = 0
        elif value[0].isdigit() and not any(c.isalpha() for c in value):
            kind = _NUMBER
        elif value.lower() in UNITS:
            kind = _UNIT
        elif value[0].isupper() and value[1:].islower():
            kind = _NAME
        self.hashes.append(xxhash.xxh64_intdigest(value.lower()))
        self.kinds.append(kind)
        self.ends.append(raw.endswith((".", "!", "?", ":")) or raw[:-1].endswith((".", "!", "?")))
        self.values.append(value.lower())
        self[raw] = number = len(self.values) - 1
        return number


def text_windows(
    texts: list[str | None], tokens: _Tokens, wanted: np.ndarray | None, plain: tuple[int, ...] = PLAIN
) -> pd.DataFrame:
    """``text, position, plain, window, slots, kinds`` of the windows of ``texts``, of the ``wanted`` ones if given.

    ``slots`` are the values of the placeholders and ``kinds`` tells what they
    are.  A window with openers comes once for each way to read them.  Windows
    that stand for their words alone come in the lengths ``plain``, which is 0
    for templates.
    """
    split = [(t or "").split() for t in texts]
    numbers = np.array([tokens[w] for words in split for w in words], dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(w) for w in split])
    kind = np.array(tokens.kinds, dtype=np.int8)[numbers] if len(numbers) else numbers.astype(np.int8)
    real = kind != 0
    ends = np.array(tokens.ends, dtype=bool)[numbers[real]] if len(numbers) else real
    numbers, owner, kind = numbers[real], owner[real], kind[real]
    if not len(numbers):
        return pd.DataFrame({"text": [], "position": [], "plain": [], "window": [], "slots": [], "kinds": []})
    starts = np.append(True, owner[1:] != owner[:-1])
    opening = starts | np.append(True, ends[:-1])
    kind = np.where((kind == _NAME) & opening, _OPENER, kind)
    after_number = np.append(False, kind[:-1] == _NUMBER) & ~starts
    kind = np.where((kind == _UNIT) & ~after_number, _WORD, kind)
    words = np.array(tokens.hashes, dtype=np.uint64)[numbers]
    hashes = np.where(kind >= _OPENER, words, kind.astype(np.uint64))

    n = max(len(numbers) - WINDOW + 1, 0)
    window, literals, openers = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.int8), np.zeros(n, dtype=np.int8)
    for i, factor in enumerate(_FACTORS):
        window += hashes[i : n + i] * factor
        literals += kind[i : n + i] >= _OPENER
        openers += kind[i : n + i] == _OPENER
    good = (owner[:n] == owner[WINDOW - 1 :]) & (literals >= LITERALS)

    # The other readings: place by place, each window with an opener there is added with a name instead.
    # One literal is left at least, since placeholders alone say nothing.
    other = np.flatnonzero(good & (openers > 0))
    other_window, names = window[other], np.zeros(len(other), dtype=np.int8)
    for i, factor in enumerate(_FACTORS):
        more = np.flatnonzero(kind[other + i] == _OPENER)
        change = (np.uint64(_NAME) - hashes[other[more] + i]) * factor
        other_window = np.append(other_window, other_window[more] + change)
        names = np.append(names, names[more] | np.int8(1 << i))
        other = np.append(other, other[more])
    named = (names > 0) & (np.bitwise_count(names) < literals[other])
    at = np.append(np.flatnonzero(good), other[named])
    names = np.append(np.zeros(len(at) - named.sum(), dtype=np.int8), names[named])
    window = np.append(window[good], other_window[named])
    length = np.zeros(len(at), dtype=np.int32)

    so_far = np.zeros(len(words), dtype=np.uint64)
    for size in range(1, max(plain, default=0) + 1):
        m = max(len(words) - size + 1, 0)
        so_far = so_far[:m] + words[size - 1 :] * _FACTORS[size - 1]
        if size in plain:
            inside = np.flatnonzero(owner[:m] == owner[size - 1 :])
            at, window = np.append(at, inside), np.append(window, so_far[inside] + np.uint64(size))
            length = np.append(length, np.full(len(inside), size, dtype=np.int32))
            names = np.append(names, np.zeros(len(inside), dtype=np.int8))
    window ^= window >> np.uint64(32)
    if wanted is not None:
        hit = wanted[(window & np.uint64(_FILTER - 1)).astype(np.int64)]
        at, names, window, length = at[hit], names[hit], window[hit], length[hit]
    places = [
        [] if size else [i + k for k in range(WINDOW) if kind[i + k] < _OPENER or m >> k & 1]
        for i, m, size in zip(at.tolist(), names.tolist(), length.tolist())
    ]
    return pd.DataFrame(
        {
            "text": owner[at],
            "position": at - np.searchsorted(owner, owner[at]),
            "plain": length,
            "window": window.view(np.int64),
            "slots": [[tokens.values[numbers[j]] for j in js] for js in places],
            "kinds": [[int(kind[j]) for j in js] for js in places],
        }
    )


def _windows(table: DataFrame, key: str, wanted: np.ndarray | None = None, plain: tuple[int, ...] = PLAIN) -> DataFrame:
    box = share(table.sparkSession.sparkContext, wanted)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _Tokens()
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start : start + 500]
                if len(tokens) > 500_000:
                    tokens = _Tokens()
                texts = [t if isinstance(t, str) else None for t in part["text"]]
                found = text_windows(texts, tokens, shared(box), plain)
                if found.empty:
                    continue
                found.insert(0, key, part[key].to_numpy()[found.pop("text").to_numpy(dtype=np.int64)])
                yield found

    columns = f"{key} long, position long, plain int, window long, slots array<string>, kinds array<int>"
    return table.filter(F.col(key).isNotNull()).select(key, "text").mapInPandas(find, columns)


def _conflicts(found: DataFrame) -> DataFrame:
    """Alignments whose names are not filled one to one, with the ``wrong`` pairs of names.

    An alignment is ``broken`` when words that are surely names contradict
    each other.  An opener may be a plain word that was changed, so
    a contradiction there only speaks against the windows that read it as a name.
    """
    pairs = (
        found.select(*ALIGNMENT, F.explode(F.arrays_zip("pairs", "kinds")).alias("slot"))
        .filter(F.col("slot.kinds") >= _NAME)
        .select(*ALIGNMENT, "slot.pairs.old", "slot.pairs.new", (F.col("slot.kinds") < _OPENER).alias("sure"))
        .repartition(*ALIGNMENT)
        .groupBy(*ALIGNMENT, "old", "new")
        .agg(F.bool_or("sure").alias("sure"), F.count(F.lit(1)).alias("n"))
    )
    new = F.max(F.struct("sure", "n", "new")).over(Window.partitionBy(*ALIGNMENT, "old"))["new"]
    old = F.max(F.struct("sure", "n", "old")).over(Window.partitionBy(*ALIGNMENT, "new"))["old"]
    return (
        pairs.select("*", new.alias("best_new"), old.alias("best_old"))
        .filter("new <> best_new OR old <> best_old")
        .groupBy(*ALIGNMENT)
        .agg(F.bool_or("sure").alias("broken"), F.collect_set(F.struct("old", "new")).alias("wrong"))
    )


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """The windows that each item is looked for by, and their number as ``size``.

    These are its templates; an item without any has its longest plain windows.
    """
    item = Window.partitionBy("item_id")
    windows = _windows(benchmark, "item_id").dropDuplicates(["item_id", "position", "plain", "window"])
    chosen = (
        windows.withColumn("best", F.when(F.min("plain").over(item) == 0, 0).otherwise(F.max("plain").over(item)))
        .filter("plain = best")
        .drop("best")
    )
    return stored(chosen.withColumn("size", F.size(F.collect_set("position").over(item))), "item-windows")


def _candidates(ours: DataFrame, items: DataFrame, min_share: float) -> DataFrame:
    """``doc_id, item_id`` of the documents that hold one of an item's rarest windows.

    A document with ``min_share`` of the windows lacks too few to lack all of
    these, so none is lost, and phrases that are common everywhere join nothing.
    """
    frequency = ours.groupBy("window").agg(F.count(F.lit(1)).alias("n"))
    places = items.join(frequency, "window", "left").groupBy("item_id", "position", "size").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.coalesce("n", F.lit(0)), "position"))
    rarest = places.withColumn("rank", rank).filter(F.col("rank") <= F.col("size") - F.ceil(F.col("size") * min_share - 1e-9) + 1)
    rare_windows = items.join(rarest.select("item_id", "position"), ["item_id", "position"], "left_semi")
    return ours.select("doc_id", "window").join(rare_windows.select("item_id", "window"), "window").select("doc_id", "item_id").distinct()


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_share: float = 0.8) -> DataFrame:
    """``doc_id, item_id, share, verbatim`` of every benchmark item found in a document.

    ``share`` is the part of the item's windows that the document holds in one
    place, at least ``min_share``: the windows may be out of step with the item by
    inserted or missing words, but by no more than the item's own length.
    ``verbatim`` tells whether all placeholders keep the item's own values.
    Rows without an id or a text take no part, nor do items of a single word;
    repeated rows count once.
    """
    items = _item_windows(benchmark)
    # At most _FILTER numbers for each length, however large the benchmark.
    bits = items.select("plain", F.col("window").bitwiseAND(_FILTER - 1).alias("bit")).distinct().toPandas()
    wanted = np.zeros(_FILTER, dtype=bool)
    wanted[bits["bit"].to_numpy(dtype=np.int64)] = True
    plain = tuple(int(size) for size in sorted(set(bits["plain"])) if size)

    ours = stored(_windows(documents, "doc_id", wanted, plain), "document-windows")
    theirs = items.select(
        "item_id", "window", "size", F.col("position").alias("item_position"), F.col("slots").alias("item_slots"), F.col("kinds").alias("item_kinds")
    )
    found = stored(
        ours.join(_candidates(ours, items, min_share), "doc_id")
        .join(theirs, ["item_id", "window"])
        .select(
            "doc_id",
            "item_id",
            "size",
            (F.col("position") - F.col("item_position")).alias("shift"),
            "item_position",
            F.zip_with("item_slots", "slots", lambda old, new: F.struct(old.alias("old"), new.alias("new"))).alias("pairs"),
            F.zip_with("item_kinds", "kinds", lambda theirs, ours: F.greatest(theirs, ours)).alias("kinds"),
        ),
        "matches",
    )
    same = F.forall("pairs", lambda pair: pair["old"] == pair["new"])
    # Shifts are measured in item lengths, so that one frame suits all items.
    length = F.col("size") + WINDOW - 1
    near = Window.partitionBy("doc_id", "item_id").orderBy(F.col("shift") / length).rangeBetween(0, 1)

    def together(places: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(places).over(near))))

    return (
        found.join(_conflicts(found), ALIGNMENT, "left")
        .filter("broken IS NULL OR NOT broken AND NOT arrays_overlap(pairs, wrong)")
        .groupBy(*ALIGNMENT, "size")
        .agg(
            F.collect_set("item_position").alias("places"),
            F.collect_set(F.when(same, F.col("item_position"))).alias("same_places"),
        )
        .select("doc_id", "item_id", "size", together("places").alias("found"), together("same_places").alias("unchanged"))
        .groupBy("doc_id", "item_id", "size")
        .agg(F.max(F.struct("found", "unchanged")).alias("best"))
        .withColumn("share", F.col("best.found") / F.col("size"))
        .filter(F.col("share") >= min_share)
        .select("doc_id", "item_id", "share", (F.col("best.unchanged") == F.col("best.found")).alias("verbatim"))
    )
