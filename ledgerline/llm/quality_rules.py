"""Quality rules for documents: one table of thresholds over measures of the text.

Everything is built from Spark expressions, so the rules run inside the scan of the documents without a shuffle
or a user function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
#: Length in words of the passages whose repetition counts; hashes are joined pairwise up to it.
WINDOW = 8

#: Languages with stop words below, and frequent function words of each.
LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "a an and are as at be by for from has in is it of on or that the this to was were will with "
    "aber auf das dem den der die ein eine er es für ich im ist mit nicht sich sie und von zu "
    "au avec ce dans de des du elle est et il la le les ne par pas pour que qui sur un une "
    "como con del el en las lo los más no para por se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure's column and the range that passes; None leaves an end open."""

    measure: str
    least: float | None = None
    most: float | None = None

    def passes(self) -> Column:
        value, inside = F.col(self.measure), F.lit(True)
        if self.least is not None:
            inside = inside & (value >= self.least)
        if self.most is not None:
            inside = inside & (value <= self.most)
        return F.coalesce(inside, F.lit(True))


#: Rules that every document must pass.
BASE_RULES = (Rule("n_words", least=20), Rule("repeat_percent", most=30))
#: Ratios typical of prose; tables, symbol noise, shouting and word lists fall outside.
RULES = (
    Rule("mean_word_length", least=2, most=14),
    Rule("symbols_per_word", most=0.1),
    Rule("marks_per_word", most=0.5),
    Rule("stop_word_share", least=0.04),
    Rule("echo_share", most=0.4),
    Rule("duplicate_line_share", most=0.5),
)


def measures(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """One row of measures per document: its id, counts and ratios.

    A null text counts as empty.  Counts of an empty text are 0 and its ratios null.  ``stop_word_share`` is also null
    where ``language_column`` names a language (as in ``ru`` or ``pt-BR``) without stop words here; without that column
    or a value in it, it is measured.

    ``n_repeat_words`` counts the words inside passages of ``WINDOW`` words that occur at least twice in the
    document, the first occurrence included.  Passages are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    listed = F.lit(True)
    if language_column in documents.columns:
        language = F.nullif(F.lower(F.regexp_extract(language_column, "^[A-Za-z]+", 0)), F.lit(""))
        listed = F.coalesce(language.isin(*LANGUAGES), listed)
    d = documents.select(F.col(id_column), text.alias("_text"), F.array_remove(F.split(text, SPACE), "").alias("_words"), listed.alias("_listed"))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    d = d.select(
        id_column,
        "_listed",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("_text", r"[^!?]+", "")).cast("long").alias("_marks"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("_stop"),
        lines.alias("_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    d = d.withColumns({
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_echoes": F.size(F.filter("_hashes", lambda h, i: F.coalesce(h == F.get("_hashes", i + 1), F.lit(False)))),
    }).drop("_lines")
    for reach in (1, 2, 4):  # hashes of 2, 4 and 8 words in a row
        d = d.withColumn("_hashes", F.transform("_hashes", lambda h, i: F.xxhash64(h, F.get("_hashes", i + reach))))
    d = d.withColumn("_passages", F.slice("_hashes", F.lit(1), F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0)).cast("int"))).drop("_hashes")
    # Passages side by side with their equals; only texts that repeat one are sorted.
    d = d.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_passages")) < F.size("_passages"),
        F.array_sort(F.transform("_passages", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )).drop("_passages")
    again = F.filter("_sorted", lambda p, i: F.coalesce(p["h"] == F.get("_sorted", i + 1)["h"], F.lit(False)) | F.coalesce(p["h"] == F.get("_sorted", i - 1)["h"], F.lit(False)))
    d = d.withColumn("_starts", F.sort_array(F.transform(again, lambda p: p["i"]))).drop("_sorted")
    covered = F.transform("_starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - at, F.lit(WINDOW))))
    n = F.nullif("n_words", F.lit(0))
    return d.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")).select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
        (100 * F.col("n_repeat_words") / n).alias("repeat_percent"),
        (F.col("word_chars") / n).alias("mean_word_length"),
        (F.col("n_symbols") / n).alias("symbols_per_word"),
        (F.col("_marks") / n).alias("marks_per_word"),
        F.when(F.col("_listed"), F.col("_stop") / n).alias("stop_word_share"),
        (F.col("_echoes") / n).alias("echo_share"),
        (F.col("n_dup_lines") / F.nullif("n_lines", F.lit(0))).alias("duplicate_line_share"),
    )


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (names of the measures out of range) and ``kept`` in one projection.

    A null measure passes its rule.  A document is kept when it passes the base rules and all others.
    """
    failed = F.filter(F.array(*(F.when(~r.passes(), F.lit(r.measure)) for r in (*base, *rules))), lambda x: x.isNotNull())
    base_failed = F.lit(False)
    for rule in base:
        base_failed = base_failed | ~rule.passes()
    return measured.withColumns({"base_failed": base_failed, "failed_rules": failed, "kept": F.size(failed) == 0})


def filter_documents(documents: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns."""
    used = [c for c in (text_column, language_column) if c in documents.columns]
    judged = judge(measures(documents.select(F.struct("*").alias("row"), *used), "row", text_column, language_column))
    # The row number stops Spark from moving the filter below the measures, which would compute them many times.
    return judged.withColumn("number", F.monotonically_increasing_id()).filter(F.col("kept") & (F.col("number") >= 0)).select("row.*")
