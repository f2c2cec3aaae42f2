"""Rule-based quality filter whose cutoffs come with a guarantee.

Simple text measures reject a document when they exceed a cutoff.  The cutoffs
of all rules form one sequence from loose to strict.  Labelled documents decide,
separately in every stratum, how far along it the filter goes: the exact
binomial test must show, at a level corrected for the number of strata, that all
rules together reject no more than an agreed share of good documents.  A
stratum with too few labels for any certificate rejects nothing by these rules.

Measures, counting and the binomial tests are all column expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultforge.llm.tables import WORD_SPACE, stored, words_of

SYMBOLS = "#*$%&|<>"
#: Words in the windows that count as repetition.
WINDOW = 3
#: Each rule's measure, per word of the document, and the cutoffs tried.
RULES = {
    "symbols": ("n_symbols", [0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0]),
    "exclamations": ("n_exclamations", [0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.75, 1.0, 1.5, 2.0]),
    "repetition": ("n_repeat_words", [0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45]),
    "repeated_lines": ("n_dup_lines", [0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2]),
    "word_length": ("word_chars", [6.0, 7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0]),
}

#: Measures and cutoffs of all rules, each rule's loosest first and its strictest last.
STEPS = [
    (measure, cutoff)
    for _, measure, cutoff in sorted(
        (-i / (len(cutoffs) - 1), measure, cutoff) for measure, cutoffs in RULES.values() for i, cutoff in enumerate(cutoffs)
    )
]


def _occurrences(text: Column, characters: str) -> Column:
    """How often ``text`` holds any of the ASCII ``characters``."""
    each = [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters]
    return reduce(Column.__add__, each).cast("long")


def _repeated_window_words(df: DataFrame, words: str, column: str) -> DataFrame:
    """``df`` with the long ``column``: words inside ``WINDOW``-word windows that occur more than once.

    Only texts in which some window repeats have their windows sorted.  Each
    step is a column of its own, so that it is computed once and not anew for
    every word that looks at it.
    """
    hashes, pairs, starts = f"{column}__hashes", f"{column}__pairs", f"{column}__starts"
    all_windows = F.transform(
        F.col(words), lambda w, i: F.xxhash64(w, *[F.get(F.col(words), i + k) for k in range(1, WINDOW)])
    )
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    sorted_pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pair = F.col(pairs)

    def is_repeat(p: Column, i: Column) -> Column:
        before = F.get(pair, i - 1)["h"] == p["h"]
        after = F.get(pair, i + 1)["h"] == p["h"]
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    covered = F.transform(
        starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col(starts), i + 1) - p, F.lit(WINDOW)))
    )
    return (
        df.withColumn(hashes, F.slice(all_windows, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))))
        .withColumn(pairs, F.when(repeats, sorted_pairs))
        .withColumn(starts, F.sort_array(F.transform(F.filter(pair, is_repeat), lambda p: p["i"])))
        .withColumn(column, F.coalesce(F.aggregate(covered, F.lit(0), lambda a, n: a + n), F.lit(0)).cast("long"))
        .drop(hashes, pairs, starts)
    )


def measured(documents: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the text measures of every document; a NULL text counts as an empty one."""
    text = F.col("_text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = documents.select(*keep, F.coalesce("text", F.lit("")).alias("_text")).select(
        *keep,
        words_of(text).alias("_words"),
        lines.alias("_lines"),
        (F.char_length(text) - _occurrences(text, WORD_SPACE)).alias("word_chars"),
        _occurrences(text, SYMBOLS).alias("n_symbols"),
        _occurrences(text, "!").alias("n_exclamations"),
    )
    return _repeated_window_words(split, "_words", "n_repeat_words").select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        "n_exclamations",
    )


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """The exact probability of at most ``k`` successes in ``n`` trials with chance ``p`` each.

    Terms are summed through their logarithms, which keeps large ``n`` exact.
    """
    first = n * F.lit(math.log1p(-p))
    odds = F.lit(math.log(p) - math.log1p(-p))
    state = F.struct(first.cast("double").alias("log"), F.exp(first).cast("double").alias("sum"))

    def add(s: Column, i: Column) -> Column:
        log = s["log"] + F.log((n - i + 1) / i) + odds
        return F.struct(log.alias("log"), (s["sum"] + F.exp(log)).alias("sum"))

    return F.aggregate(F.filter(F.sequence(F.lit(0), k.cast("int")), lambda i: i > 0), state, add)["sum"]


def _share(measure: str) -> Column:
    return F.col(measure) / F.greatest(F.col("n_words"), F.lit(1))


def first_step() -> Column:
    """The first of ``STEPS`` whose cutoff the document exceeds; NULL if it exceeds none."""
    return F.least(*[F.when(_share(measure) > cutoff, F.lit(i)) for i, (measure, cutoff) in enumerate(STEPS)])


def certified_steps(good: DataFrame, stratum: str, max_rejected: float, confidence: float) -> DataFrame:
    """``stratum, n_steps``: how many of ``STEPS`` are safe for good documents together.

    ``good`` holds the ``step`` of documents labelled good, as ``first_step``
    gives it.  A number of steps passes when rules that rejected
    ``max_rejected`` of good documents would reject as few as they do here with a
    probability of at most ``1 - confidence``, divided by the number of strata.
    Steps are tested in their fixed order up to the first that fails, so
    they share that level undivided.
    """
    counts = [F.count_if(F.col("step") <= i) for i in range(len(STEPS))]
    per_stratum = good.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"), F.array(*counts).alias("_rejected"))
    strata = per_stratum.agg(F.count(F.lit(1)).alias("_strata"))

    def safe(k: Column) -> Column:
        few = k < F.col("_n") * max_rejected
        level = F.lit(1 - confidence) / F.col("_strata")
        return F.when(few, binomial_at_most(k, F.col("_n"), max_rejected) <= level).otherwise(False)

    failed = F.array_position(F.transform("_rejected", safe), F.lit(False))
    return per_stratum.crossJoin(strata).select(
        stratum, F.when(failed == 0, len(STEPS)).otherwise(failed - 1).cast("int").alias("n_steps")
    )


def judge_documents(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_rejected: float = 0.01,
    confidence: float = 0.95,
) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks texts under 50 words and texts in which more than
    half of the words lie in repeated windows; the rest is judged by the
    certified steps of its ``stratum``.  ``labels`` gives ``doc_id`` and
    ``quality`` (1 is good) of some documents.  A document without a stratum
    belongs to the stratum NULL; repeated rows get equal verdicts.
    """
    keyed = documents.select("doc_id", "text", F.col(stratum).alias("stratum"))
    measures = stored(measured(keyed, "doc_id", "stratum"), "text-measures").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    measures = measures.withColumn("step", first_step())
    good_ids = labels.filter("quality = 1").select("doc_id").distinct()
    good = measures.filter("NOT base_failed").join(good_ids, "doc_id", "left_semi")
    certified = stored(certified_steps(good, "stratum", max_rejected, confidence), "certified-steps")
    limits = certified.withColumnRenamed("stratum", "_stratum")
    return (
        measures.join(limits, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(F.col("step") < F.col("n_steps"), F.lit(False)))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "n_exclamations",
        )
    )
