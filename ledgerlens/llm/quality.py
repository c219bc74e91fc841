"""Quality rules whose thresholds follow the corpus.

Every text is measured by plain DataFrame functions. Per language and source, a
mergeable quantile sketch of each rate gives that group's own upper fence; the
sketches of small groups are replaced by the merged sketch of their language,
and those of small languages by the merged sketch of the corpus. The fences
are joined back to the measured texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow import other_columns
from .staging import stage

_BLANK = r"[\x20\x09-\x0D]"
# Each rate with a small margin that is added to what the sketches say, so that
# a group of very uniform texts doesn't reject a harmless one.
MARGIN = {"symbol_rate": 0.03, "duplicate_line_rate": 0.1, "repeat_rate": 0.08, "word_length": 0.4}
# The greatest distance to which the upper tail alone can move a fence, so that
# a group with many bad texts doesn't accept them for being many.
TAIL_GAP = {"symbol_rate": 0.2, "duplicate_line_rate": 0.4, "repeat_rate": 0.45, "word_length": 4.0}
# Where each rate's tail begins. Songs, lists and forms repeat lines on purpose, so
# that rate follows the last twentieth of a group.
TAIL = {"symbol_rate": 0.9, "duplicate_line_rate": 0.95, "repeat_rate": 0.9, "word_length": 0.9}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur twice or more.

    Each window becomes one long, the upper bits of its hash and then its
    place, because longs sort much faster than pairs. Windows whose upper bits
    have a neighbour are then compared by the whole hash. The places of equal
    ones, in order, are merged into the stretches they cover.
    """
    place = F.lit((1 << 30) - 1).cast("long")

    def hashed(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def neighbours(items: Column, part) -> Column:
        """The items whose ``part`` equals that of the item before or after."""
        return _let(items, lambda all_: F.filter(all_, lambda x, i: part(x).eqNullSafe(part(F.get(all_, i + 1)))
                                                 | part(x).eqNullSafe(part(F.get(all_, i - 1)))))

    packed = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: hashed(i).bitwiseAND(
        F.lit(-1 << 30)).bitwiseOR(i.cast("long"))))
    alike = F.transform(neighbours(packed, lambda x: F.shiftright(x, 30)), lambda x: x.bitwiseAND(place).cast("int"))
    equal = neighbours(F.sort_array(F.transform(alike, lambda i: F.struct(hashed(i).alias("h"), i.alias("i")))),
                       lambda x: x["h"])
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("covered"))
    covered = F.aggregate(
        F.sort_array(F.transform(equal, lambda x: x["i"])), start,
        lambda done, i: F.struct(i.alias("last"), (done["covered"] + F.least(F.lit(3), i - done["last"])).alias("covered")))
    return F.when(F.size(words) > 3, covered["covered"]).otherwise(F.lit(0).cast("long"))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts ``n_words, word_chars, n_symbols, n_lines,
    n_dup_lines, n_repeat_words`` (longs) of each whole text; a null text counts as empty.
    They replace columns of the same names."""
    body = F.coalesce(F.col(text), F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        _repeated_words(words).alias("n_repeat_words"))

    words = _let(F.array_remove(F.split(body, f"{_BLANK}+"), ""), counts)
    lines = _let(F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                 lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("unlike")))
    symbols = F.regexp_count(body, F.lit(r"[#*$%&|<>]"))
    return docs.select(F.struct("*").alias("row"), words.alias("words"), lines.alias("lines"),
                       symbols.cast("long").alias("n_symbols")).select(
        *[F.col(f"row.`{c}`") for c in other_columns(docs, COUNTS)], "words.n_words", "words.word_chars", "n_symbols",
        F.col("lines.all").cast("long").alias("n_lines"),
        (F.col("lines.all") - F.col("lines.unlike")).cast("long").alias("n_dup_lines"), "words.n_repeat_words")


def _rates() -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    return {"symbol_rate": share("n_symbols", "n_words"), "duplicate_line_rate": share("n_dup_lines", "n_lines"),
            "repeat_rate": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words")}


def fences(rated: DataFrame, groups: list[str], *, smallest: int = 100, spread: float = 4.0,
           stretch: float = 3.0) -> DataFrame:
    """The greatest rate that each group accepts: one row per combination of
    the columns ``groups``, from coarse to fine, nulls being a value of their own.

    A fence lies above the median by ``stretch`` times the distance to where the
    group's tail begins (see ``TAIL``), up to the gap in ``TAIL_GAP``, or by ``spread``
    times the distance to the upper quartile if that is more; ``MARGIN`` comes on
    top. The tail counts because most texts have a rate of 0 in all but the word
    length. Groups of fewer than ``smallest`` texts take the
    sketches of the next coarser group.
    """
    names = list(MARGIN)
    sketches = rated.groupBy(*groups).agg(F.count("*").alias("n0"), *[
        F.kll_sketch_agg_double(name).alias(f"{name}0") for name in names])
    levels = sketches
    for up in range(1, len(groups) + 1):
        coarser = groups[:len(groups) - up]
        merged = sketches.groupBy(*[F.col(g).alias(f"_{g}") for g in coarser]).agg(
            F.sum("n0").alias(f"n{up}"), *[F.kll_merge_agg_double(f"{name}0").alias(f"{name}{up}") for name in names])
        same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in coarser]
        levels = levels.join(merged, same or F.lit(True)).drop(*[f"_{g}" for g in coarser])
    depth = range(len(groups) + 1)

    def fence(name: str) -> Column:
        chosen = F.coalesce(*[F.when(F.col(f"n{i}") >= smallest, F.col(f"{name}{i}")) for i in depth],
                            F.col(f"{name}{depth[-1]}"))
        middle, upper, tail = (F.kll_sketch_get_quantile_double(chosen, F.lit(q)) for q in (0.5, 0.75, TAIL[name]))
        return middle + F.lit(MARGIN[name]) + F.greatest(
            spread * (upper - middle), F.least(F.lit(TAIL_GAP[name]), stretch * (tail - middle)))

    return levels.select(*groups, *[fence(name).alias(f"{name}_fence") for name in names])


def judged(docs: DataFrame, *, text: str = "text", groups: tuple[str, ...] = ("lang", "source"),
           least_words: int = 50, drop_text: bool = False) -> DataFrame:
    """``docs`` with the counts of :func:`measured`, the rates and their
    group's fences, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``least_words`` words and those
    with more than half of their words in repeated three-word windows. A text
    is kept if it passes that and no rate lies above its group's fence. Every
    row is judged by itself, so repeated rows get equal verdicts. The texts are
    measured once; the measured rows are then read twice.
    """
    counts = measured(docs, text)
    counts = stage(counts.drop(text) if drop_text else counts, "measured")
    keys = [f"g{i}" for i in range(len(groups))]
    rated = counts.select(F.struct("*").alias("row"), *[F.col(g).alias(k) for g, k in zip(groups, keys)],
                          *[rate.alias(name) for name, rate in _rates().items()])
    limits = fences(rated, keys)
    failed = (F.col("row.n_words") < least_words) | (100 * F.col("row.n_repeat_words") > 50 * F.col("row.n_words"))
    within = F.lit(True)
    for name in MARGIN:
        within &= F.col(name) <= F.col(f"{name}_fence")
    added = [*MARGIN, *[f"{name}_fence" for name in MARGIN]]
    return rated.join(limits, [rated[k].eqNullSafe(limits[k]) for k in keys]).select(
        *[F.col(f"row.`{c}`") for c in other_columns(counts, [*added, "base_failed", "kept"])], *added,
        failed.alias("base_failed"), (~failed & within).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "source", "text")
    return judged(docs, drop_text=True).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *MARGIN, *[f"{name}_fence" for name in MARGIN])


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    packed = docs.select(F.struct("*").alias("row"), "lang", "source", "text")
    return judged(packed, drop_text=True).filter("kept").select("row.*")
