"""Personal data in documents, found by rules and by contexts learnt from the corpus; DataFrame expressions only.

Rules find mail addresses, IP addresses, payment cards and phone numbers.  Access keys and long runs of hexadecimal
digits are identifiers wherever they stand.  Other identifiers have no common form, but they follow labels such as ``password=`` or ``Customer no:``.  Starting from values that can only be
identifiers, labels and values are scored in turn: a label is as good as the values it stands before, a value as
good as its best label.  What follows a trusted label is then an identifier, also if nothing else gives it away.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import prepare, run_dir

#: What may be a match of each kind.  Lookbehinds and possessive repeats keep the search linear in long runs of
#: such characters; \G lets a match begin right after the last one.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Cheap tests that a text with a match passes.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){15}", "phone": r"\+[0-9]"}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: A label, its separator and the whole value after it.  What is itself a label with a value, such as ``db_password=``
#: in ``ERROR: db_password=...``, is no value, so that the search goes on with it.
LABELLED = (
    r"""(?<![A-Za-z])[A-Za-z]{2,20} ?[:=#] ?["']?(?!(?:[A-Za-z0-9]++[_.-])*+[A-Za-z]++ ?[:=#] ?["']?[A-Za-z0-9])"""
    "[A-Za-z0-9][A-Za-z0-9+/_.@-]{5,}+"
)
LABEL = r"""^[A-Za-z]+ ?[:=#] ?["']?"""
#: Values that are identifiers wherever they stand: long runs of hexadecimal digits, access keys, mail addresses.
SEED = r"^(?:(?=[0-9a-f]*[0-9])(?=[0-9a-f]*[a-f])[0-9a-f]{16,}|AKIA[0-9A-Z]{16}|[^@]+@[^@]+\.[^@]+)$"
#: The same in running text, without mail addresses, which have a rule.
SECRET = r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|(?=[a-f]*+[0-9])(?=[0-9]*+[a-f])[0-9a-f]{16,}+)(?![A-Za-z0-9])"
#: Matches of a text whose places are summed up together.
RUN = 64
SPAN = "array<struct<kind:string,start:int,end:int>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def run_numbers(values: Column) -> Column:
    """0, 1, ... for each run of ``RUN`` elements of an array; 0 for an empty one."""
    return F.sequence(F.lit(0), F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / RUN).cast("int"))


def before_each(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, the sum or maximum (``combine``) of those before it, and 0.

    Appending to an array copies it, so results are gathered in runs of ``RUN`` numbers, and each run is then combined
    with what came before it.
    """

    def gather(items: Column, amount: Callable[[Column], Column]) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<int>)").alias("seen"))
        step = lambda held, x: F.struct(combine(held["at"], amount(x)).alias("at"), F.array_append(held["seen"], held["at"]).alias("seen"))
        return F.aggregate(items, start, step)

    def joined(runs: Column) -> Column:
        return F.flatten(F.zip_with(runs, gather(runs, lambda run: run["at"])["seen"], lambda run, at: F.transform(run["seen"], lambda x: combine(x, at))))

    def whole(v: Column) -> Column:
        return bound(F.transform(run_numbers(v), lambda c: gather(F.slice(v, c * RUN + 1, F.lit(RUN)), lambda x: x)), joined)

    return bound(values, whole)


def places(text: Column, pattern: str) -> Column:
    """All matches of a pattern, with the code points where they start and end: array of (value, start, end)."""

    def located(parts: Column) -> Column:
        ends = before_each(F.transform(parts, lambda p: p["gap"] + F.length(p["value"])), lambda a, b: a + b)
        return F.zip_with(parts, ends, lambda p, at: F.struct(
            p["value"].alias("value"), (at + p["gap"]).alias("start"), (at + p["gap"] + F.length(p["value"])).alias("end")
        ))

    gaps = lambda found: F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    parts = bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.zip_with(
        gaps(found), found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("value"))
    ))
    return bound(parts, located)


def luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right: every second digit from the end counts twice."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def rule_spans(text: Column) -> Column:
    """The spans that the rules find, by kind and start."""
    kinds = []
    for kind, pattern in PATTERNS.items():
        hint = text.contains(HINTS[kind]) if kind == "email" else text.rlike(HINTS[kind])
        kinds.append(F.when(hint, checked(kind, places(text, pattern))).otherwise(F.expr(f"cast(array() as {SPAN})")))
    return F.concat(*kinds)


def checked(kind: str, found: Column) -> Column:
    """The spans of matches that are valid; failing matches are dropped, not searched again."""
    kept = F.filter(found, lambda m: valid(kind, m["value"]))
    return F.transform(kept, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def within(span: Column, others: str) -> Column:
    """Whether a span lies inside one of a column of spans."""
    return F.exists(others, lambda o: (o["start"] <= span["start"]) & (o["end"] >= span["end"]))


def trusted_labels(fields: DataFrame, least: float = 0.6, support: int = 3) -> DataFrame:
    """The labels whose values are identifiers, from rows (label, value).

    Seeds score 1 throughout.  In each round a label scores the mean of its distinct values, less for few values.
    Labels with ``support`` values and a score of ``least`` are trusted, and any other value has the score of its best
    trusted label, or 0.  So a label becomes trusted by seeds and by labels trusted before it, never by its own score,
    not even by way of labels that share its values.  Rounds go on until no more labels are trusted
    and their scores, which only rise, have settled.
    """
    graph = fields.distinct().withColumn("seed", F.col("value").rlike(SEED).cast("double")).checkpoint()
    values = graph.withColumn("score", F.col("seed"))
    trusted = (F.col("n") >= support) & (F.col("trust") >= least)
    before = -1, 0.0
    while True:
        labels = values.groupBy("label").agg(F.count("*").alias("n"), (F.sum("score") / (F.count("*") + 1)).alias("trust")).filter(trusted).checkpoint()
        count, total = labels.agg(F.count("*"), F.coalesce(F.sum("trust"), F.lit(0.0))).first()
        if count == before[0] and total - before[1] <= 0.001 * count:
            return labels.select("label")
        before = count, total
        best = graph.join(labels, "label").groupBy("value").agg(F.max("trust").alias("trust"))
        values = graph.join(best, "value", "left").withColumn("score", F.greatest("seed", "trust"))


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in whole texts, as rows (id, base, spans) of arrays (kind, start, end).

    ``base`` has what the rules find; ``spans`` adds those of kind ``identifier``: values after trusted labels where no
    span of a rule overlaps them, and all access keys and long hexadecimal runs that no other span holds whole.  Places are code points from 0, ends exclusive.  A null text has no spans.  Ids should
    be unique: rows with an equal id share their identifiers.
    """
    spark = prepare(documents.sparkSession)
    folder = run_dir(spark, "personal_data")
    text = F.coalesce(F.col(text_column), F.lit(""))
    labelled = F.transform(places(text, LABELLED), lambda m: F.struct(
        F.lower(F.regexp_extract(m["value"], LABEL, 0)).alias("label"), F.regexp_replace(m["value"], LABEL, "").alias("value"),
        (m["start"] + F.length(F.regexp_extract(m["value"], LABEL, 0))).alias("start"), m["end"].alias("end"),
    ))
    none = F.expr(f"cast(array() as {SPAN})")
    secrets = F.transform(places(text, SECRET), lambda m: F.struct(F.lit("identifier").alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    documents.select(
        F.col(id_column).alias("id"), rule_spans(text).alias("base"), F.when(text.rlike("[:=#]"), labelled).alias("fields"),
        F.when(text.rlike(SECRET), secrets).otherwise(none).alias("secrets"),
    ).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    fields = found.select("id", "base", F.explode("fields").alias("f")).select("id", "base", "f.*")
    apart = ~F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    more = fields.filter(apart).join(trusted_labels(fields.select("label", "value")), "label").groupBy("id").agg(
        F.sort_array(F.collect_set(F.struct(F.lit("identifier").alias("kind"), "start", "end"))).alias("more")
    )
    both = found.join(more, "id", "left").withColumn("more", F.coalesce("more", none))
    alone = F.filter("secrets", lambda s: ~within(s, "base") & ~within(s, "more"))
    return both.select(F.col("id").alias(id_column), "base", F.concat("base", F.array_sort(F.concat("more", alone))).alias("spans"))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one, of the first one's kind."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def of_run(run: Column) -> Column:
        """Some spans with the text before each, cut from the text once, since finding a place in it takes a search."""
        first = F.coalesce(F.get(run, F.lit(0))["at"], F.lit(0))
        cut = F.substring(text, first + 1, F.coalesce(F.get(run, F.size(run) - 1)["span"]["start"], F.lit(0)) - first)
        return bound(cut, lambda near: F.array_join(F.transform(run, lambda x: F.concat(
            F.substring(near, x["at"] - first + 1, x["span"]["start"] - x["at"]), F.lit("["), F.upper(x["span"]["kind"]), F.lit("]")
        )), ""))

    def masked(found: Column) -> Column:
        ends = before_each(F.transform(found, lambda s: s["end"]), F.greatest)
        apart = F.filter(F.zip_with(found, ends, lambda s, at: F.struct(s.alias("span"), at.alias("at"))), lambda x: x["span"]["start"] >= x["at"])
        parts = bound(apart, lambda all_: F.transform(run_numbers(all_), lambda c: bound(F.slice(all_, c * RUN + 1, F.lit(RUN)), of_run)))
        last = F.coalesce(F.array_max(F.transform(found, lambda s: s["end"])), F.lit(0))
        return F.concat(F.array_join(parts, ""), F.substring(text, last + 1, F.length(text)))

    return bound(ordered, masked)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
