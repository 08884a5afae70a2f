"""Quality rules: reject documents whose distributions do not look like their language.

Every document gets two histograms: its characters by class (lower case, upper
case, other letters, digits, white space, sentence punctuation, symbols) and
its common words. The reference of a language is the median of each histogram
cell over that language's documents, so junk cannot bend it unless it is the
majority. A document is rejected when the Jensen-Shannon distance between one
of its histograms and the reference exceeds a limit. Texts too short for a
histogram are not judged by it.

The rules run inside the JVM: no Python touches a row.

Defined results: a null or empty text has no words and fails the base rule; a
null ``lang`` forms a language of its own; a language with fewer than
``min_reference_docs`` judged documents has no reference and rejects nothing.
Equal rows get equal verdicts. Columns of the input other than the text and the
language are carried through, or replaced where an output column has their name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.common import SPACE_CLASS, broadcast_if_small, stored

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "as",
    "der", "die", "und", "den", "das", "mit", "von", "zu", "ist", "nicht", "ein", "sich",
    "le", "la", "les", "des", "et", "du", "une", "que", "est", "pour", "dans", "qui",
    "el", "los", "las", "del", "y", "un", "por", "con", "para", "se", "una", "de",
)


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules. Distances lie between 0 (equal) and 1 (disjoint)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_chars_for_classes: int = 200
    min_words_for_common: int = 80
    max_class_distance: float = 0.18
    max_common_distance: float = 0.35
    min_reference_docs: int = 20


def _removed(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def _share(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))


def with_histograms(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_words``, ``_length`` and the two histograms ``_classes`` and ``_common``."""
    t = F.coalesce(F.col(text), F.lit(""))
    docs = (
        docs.withColumn("_words", F.array_remove(F.split(t, f"{SPACE_CLASS}+"), ""))
        .withColumn("_length", F.length(t))
        .withColumn("_rest", _removed(t, "[a-z]+"))
    )
    rest = F.col("_rest")
    left = F.length(rest)
    classes = F.array(
        F.col("_length") - left,
        left - F.length(_removed(rest, r"\p{Lu}+")),
        left - F.length(_removed(rest, r"[\p{L}&&[^\p{Lu}]]+")),
        left - F.length(_removed(rest, r"\p{N}+")),
        left - F.length(_removed(rest, r"\s+")),
        left - F.length(_removed(rest, r"[.,;:?'\"()-]+")),
        F.length(_removed(rest, r"[\p{L}\p{N}\s.,;:?'\"()-]+")),
    )
    n_words = F.size("_words")
    docs = docs.withColumn("_hits", F.array_join(F.filter("_words", lambda w: w.isin(*COMMON_WORDS)), "  ", ""))
    hits = F.concat(F.lit(" "), F.col("_hits"), F.lit(" "))
    found = [(F.length(hits) - F.length(F.replace(hits, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2) for w in COMMON_WORDS]
    return (
        docs.withColumn("_classes", _share(classes, F.col("_length")))
        .withColumn("_found", F.array(*found))
        .withColumn("_common", _share(F.concat(F.array(n_words - F.aggregate("_found", F.lit(0.0), lambda s, x: s + x)), F.col("_found")), n_words))
        .drop("_hits", "_found")
    )


def language_references(rows: DataFrame, rules: QualityRules = QualityRules(), lang: str = "lang") -> DataFrame:
    """One row per language: the median of every histogram cell over its judged documents.

    ``rows`` hold ``n_words``, ``_length`` and both histograms.
    """
    def medians(name: str, cells: int) -> Column:
        cell = [F.percentile_approx(F.col(name)[i], 0.5, 1000) for i in range(cells)]
        return F.array(*cell)

    judged = rows.where(
        (F.col("_length") >= rules.min_chars_for_classes) & (F.col("n_words") >= rules.min_words_for_common)
    )
    return (
        judged.groupBy(F.col(lang).alias("_lang"))
        .agg(
            F.count(F.lit(1)).alias("_docs"),
            medians("_classes", 7).alias("_ref_classes"),
            medians("_common", len(COMMON_WORDS) + 1).alias("_ref_common"),
        )
        .where(F.col("_docs") >= rules.min_reference_docs)
        .drop("_docs")
    )


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms; each is scaled to sum to one first."""
    total = lambda h: F.aggregate(h, F.lit(0.0), lambda s, x: s + x)

    def gain(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    scaled = lambda h: F.transform(F.arrays_zip(h.alias("x"), F.array_repeat(total(h), F.size(h)).alias("s")),
                                   lambda c: c["x"] / F.greatest(c["s"], F.lit(1e-12)))
    terms = F.zip_with(scaled(p), scaled(q), lambda x, y: (gain(x, y) + gain(y, x)) / 2)
    return F.sqrt(F.greatest(total(terms), F.lit(0.0)))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more.

    Windows are compared by a 64-bit hash. Only texts with a repeated window
    pay for the second step: windows sorted by hash bring equal ones together,
    and their positions then add up to the words that they cover.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    )
    return F.when(F.size(words) >= 3, windows).otherwise(F.array().cast("array<bigint>"))


def _sorted_windows(windows: Column) -> Column:
    """Windows in the order of their hashes, each as a number whose remainder by the window count is its position."""
    n = F.size(windows)
    placed = F.transform(windows, lambda h, i: F.shiftright(h, 1) - F.pmod(F.shiftright(h, 1), n) + i)
    return F.when(F.size(F.array_distinct(windows)) < n, F.sort_array(placed))


def _covered(windows: Column, placed: Column) -> Column:
    n = F.size(windows)
    none = F.array().cast("array<bigint>")

    def pair(a: Column, b: Column) -> Column:
        i, j = F.pmod(a, n), F.pmod(b, n)
        return F.when(F.get(windows, i) == F.get(windows, j), F.array(i, j)).otherwise(none)

    starts = F.sort_array(F.array_distinct(F.flatten(F.zip_with(placed, F.slice(placed, 2, n), pair))))
    state = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
    step = lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"))
    return F.coalesce(F.aggregate(starts, state, step, lambda s: s["n"]), F.lit(0))


def assess(docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with its measures, ``base_failed``, both distances and the verdict ``kept``.

    The texts are measured once; rows and measures are stored in the shared
    checkpoint folder, from which references and verdicts are then taken.
    """
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rest, dropped = F.col("_rest"), ("_words", "_rest", "_windows", "_placed", "_lines")
    measured = (
        with_histograms(docs, text)
        .withColumn("_windows", repeated_words(F.col("_words")))
        .withColumn("_placed", _sorted_windows(F.col("_windows")))
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", (F.col("_length") - F.length(_removed(rest, r"[^\x20\x09-\x0D]+"))).cast("long"))
        .withColumn("n_symbols", F.length(_removed(rest, r"[^#*$%&|<>]+")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", _covered(F.col("_windows"), F.col("_placed")).cast("long"))
        .drop(*dropped)
    )
    measured = stored(measured, "quality-measures")
    references = broadcast_if_small(language_references(measured, rules, lang))
    class_distance = F.when(
        F.col("_length") >= rules.min_chars_for_classes, js_distance(F.col("_classes"), F.col("_ref_classes"))
    )
    common_distance = F.when(
        F.col("n_words") >= rules.min_words_for_common, js_distance(F.col("_common"), F.col("_ref_common"))
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    within = (F.coalesce("class_distance", F.lit(0.0)) <= rules.max_class_distance) & (
        F.coalesce("common_distance", F.lit(0.0)) <= rules.max_common_distance
    )
    return (
        measured.join(references, F.col(lang).eqNullSafe(F.col("_lang")), "left")
        .withColumn("class_distance", class_distance)
        .withColumn("common_distance", common_distance)
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & within)
        .drop("_length", "_classes", "_common", "_lang", "_ref_classes", "_ref_common")
    )


def document_verdicts(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The measures and the verdict of every document, without its text."""
    slim = docs.select("doc_id", "lang", F.col("text").alias("_text"))
    return assess(slim, rules, text="_text").drop("lang", "_text")
