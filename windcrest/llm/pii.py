"""Find and redact personal data.

Strict patterns with validity checks give the spans that always count. Wider
patterns propose more candidates with a high recall; boosted trees judge those
by their format and context, and a threshold for each kind, calibrated on
candidates that the trees have not seen, selects what is added. Everything is
a column expression over whole texts; null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windcrest.llm.common import written
from windcrest.llm.trees import BoostedScore

KINDS = ("email", "ip", "card", "phone")  # also the order of spans with the same start
# A run of characters is tried from its first one or from the end of the last match only: later starts can't match
# either. With possessive repeats this keeps the search linear on any text.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?:\G|(?<![^\s@<>,;]))[^\s@<>,;]++(?:@|\x20?[(\[]at[)\]]\x20?)[^\s@<>,;]++",
    "number": r"[+(]?[0-9](?:[\x20()./-]{0,2}+[0-9]){6,}+",
}
BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
PRECISION = 0.95  # of the added spans, among candidates held out from the fit
RUN = 256
SPAN = "array<struct<start:int,value:string,before:string>>"


def collected(items: Column, first: Column, step, kind: str) -> Column:
    """Folds ``items`` into an array. ``step(position, item)`` gives the new position and the entry to add.

    Entries gather in runs that are joined at the end, so that long arrays are
    not copied for each entry.
    """
    def add(acc, x):
        position, entry = step(acc["at"], x)
        full = F.size(acc["run"]) >= RUN
        return F.struct(
            position.cast("int").alias("at"),
            F.when(full, F.array(entry)).otherwise(F.array_append(acc["run"], entry)).cast(kind).alias("run"),
            F.when(full, F.array_append(acc["runs"], acc["run"])).otherwise(acc["runs"]).cast(f"array<{kind}>").alias("runs"))

    start = F.struct(first.cast("int").alias("at"), F.array().cast(kind).alias("run"), F.array().cast(f"array<{kind}>").alias("runs"))
    return F.aggregate(items, start, add, lambda acc: F.flatten(F.array_append(acc["runs"], acc["run"])))


def matches(text: Column, pattern: str) -> Column:
    """All matches with their start in code points and up to 12 characters before them."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(at, x):
        start = at + F.char_length(x["gap"])
        entry = F.struct(start.cast("int").alias("start"), x["value"].alias("value"), F.right(x["gap"], F.lit(12)).alias("before"))
        return start + F.coalesce(F.char_length(x["value"]), F.lit(0)), entry

    return F.filter(collected(pairs, F.lit(0), step, SPAN), lambda s: s["value"].isNotNull())


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a number passes the card checksum: every second digit from the right counts twice, as the sum of its digits."""
    backwards = F.reverse(number)

    def add(total, i):
        digit = F.substr(backwards, i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    count = F.length(digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$"),
        "card": F.when(count.between(12, 19), passes_luhn(digits(value))).otherwise(False),
        "phone": count.between(9, 15),
    }[kind]


def as_spans(found: Column, kind_of) -> Column:
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), kind_of(s).alias("rank"), (s["start"] + F.char_length(s["value"])).alias("end"),
        s["value"].alias("value"), s["before"].alias("before")))


def with_spans(documents: DataFrame, keep_rows: bool = False) -> DataFrame:
    """doc_id with ``base`` (strict spans) and ``wide`` (other candidates), each by start, kind and end."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # A text that fails these tests has no match: wide numbers allow two separators between digits, phones after a plus any number.
    some = {"email": F.contains(text, F.lit("@")), "number": text.rlike(r"[0-9][^0-9]{0,2}[0-9]|\+[0-9]")}
    none = F.array().cast(SPAN)

    def search(kind, pattern, needs):
        return F.when(some[needs], matches(text, pattern)).otherwise(none)

    def strict(i, kind):
        found = search(kind, STRICT[kind], "email" if kind == "email" else "number")
        return as_spans(F.filter(found, lambda s: is_valid(kind, s["value"])), lambda s: F.lit(i))

    base = [strict(i, k) for i, k in enumerate(KINDS)]
    wide_email = F.when(some["email"] | text.rlike(r"[(\[]at[)\]]"), matches(text, WIDE["email"])).otherwise(none)
    wide = F.concat(
        as_spans(wide_email, lambda s: F.lit(0)),
        as_spans(search("number", WIDE["number"], "number"), lambda s: F.when(F.length(digits(s["value"])) >= 12, 2).otherwise(3)))
    row = [F.struct("*").alias("row")] if keep_rows else []
    return documents.select("doc_id", *row, F.sort_array(F.concat(*base)).alias("base"), F.sort_array(wide).alias("wide"))


def meets_base(span: Column) -> Column:
    return F.exists(F.col("base"), lambda b: (b["start"] < span["end"]) & (b["end"] > span["start"]))


def features(span: Column) -> dict[str, Column]:
    """Format and context of a candidate. The checks that define strict spans are left out, so that trees learn the look."""
    value, number = span["value"], digits(span["value"])

    def yes(c):
        return c.cast("double")

    return {
        "kind": span["rank"].cast("double"),
        "digits": F.length(number).cast("double"),
        "others": (F.char_length(value) - F.length(number)).cast("double"),
        "separators": F.regexp_count(value, F.lit(r"[^\p{L}\p{N}]")).cast("double"),
        "dots": F.regexp_count(value, F.lit("[.]")).cast("double"),
        "first": F.coalesce(F.substring(number, 1, 1).try_cast("double"), F.lit(-1.0)),
        "international": yes(F.startswith(value, F.lit("+"))),
        "inside_word": yes(span["before"].rlike(r"[\p{L}\p{N}_]$")),
        "quoted": yes(span["before"].rlike("[\"'=]$")),
        "announced": yes(F.lower(span["before"]).rlike("tel|phone|call|fax|card|mail|kontakt|contact")),
    }


class AddedSpans:
    """The judge of wide candidates, fitted on those of all documents: a boosted score, and a threshold for each kind.

    Many candidates look alike. Equal ones become one row with their number as
    ``weight``, so the table to fit grows far slower than the documents.
    """

    def __init__(self, documents: DataFrame, precision: float = PRECISION):
        spans = with_spans(documents.select("doc_id", "text")).select("doc_id", "base", F.explode("wide").alias("span"))
        marked = spans.select(
            (F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(3)) == 0).alias("unseen"), meets_base(F.col("span")).cast("double").alias("label"),
            *[c.alias(n) for n, c in features(F.col("span")).items()])
        rows = written(marked.groupBy(*marked.columns).agg(F.count("*").cast("double").alias("weight")).orderBy(*marked.columns), "candidates")
        names = [c for c in marked.columns if c not in ("unseen", "label")]
        self.score = BoostedScore(rows.where("NOT unseen"), names, weight="weight")
        judged = rows.where("unseen").groupBy("kind", F.floor(F.expr(self.score.sql()) * 100).alias("percent")).agg(
            F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("right")).collect()
        self.thresholds = [self._lowest([r for r in judged if r["kind"] == k], precision) for k in range(len(KINDS))]

    @staticmethod
    def _lowest(judged: list, precision: float) -> float:
        """The lowest score, 0.5 at least, from which on enough of the candidates are right; above 1 if there is none."""
        n = right = 0
        lowest = 1.01
        for r in sorted(judged, key=lambda r: -r["percent"]):
            n, right = n + r["n"], right + r["right"]
            if right >= precision * n:
                lowest = r["percent"] / 100
        return max(lowest, 0.5)

    def add_to(self, found: DataFrame) -> DataFrame:
        """``found`` (of :func:`with_spans`) with ``every`` in place of ``base`` and ``wide``: the strict spans and the chosen others."""
        others = F.filter("wide", lambda s: ~meets_base(s))
        marks = F.transform(others, lambda s: F.struct(s.alias("span"), *[c.alias(n) for n, c in features(s).items()]))
        limits = ", ".join(f"{t!r}D" for t in self.thresholds)
        chosen = F.expr(f"transform(filter(marks, m -> {self.score.sql('m.')} >= element_at(array({limits}), m.span.rank + 1)), m -> m.span)")
        return found.withColumn("marks", marks).withColumn("every", F.sort_array(F.concat("base", chosen))).drop("wide", "marks")


def listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")


def find_personal_data(documents: DataFrame, judge: AddedSpans) -> DataFrame:
    """Per document: doc_id, the number of strict spans of each kind, base_sha256 of their list, and all spans."""
    found = judge.add_to(with_spans(documents))

    def count(i):
        return F.size(F.filter("base", lambda s: s["rank"] == i)).cast("long")

    return found.select(
        "doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("every")).alias("spans"))


def redact(documents: DataFrame, judge: AddedSpans) -> DataFrame:
    """``documents`` with each span replaced by its kind in brackets; ``n_chars``, if there, is the new length.

    Overlapping spans are replaced together, under the name of the first. Null texts stay null.
    """
    found = judge.add_to(with_spans(documents, keep_rows=True))
    text, names = F.col("row.text"), F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def step(at, s):
        gap = F.substring(text, at + 1, F.greatest(s["start"] - at, F.lit(0)))
        return F.greatest(at, s["end"]), F.when(s["start"] >= at, F.concat(gap, F.element_at(names, s["rank"] + 1))).otherwise("")

    last = F.coalesce(F.array_max(F.transform("every", lambda s: s["end"])), F.lit(0))
    clean = F.when(F.size("every") == 0, text).otherwise(F.concat(
        F.array_join(collected(F.col("every"), F.lit(0), step, "array<string>"), ""), F.substring(text, last + 1, F.char_length(text))))
    rows = found.select("row", clean.alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.char_length("clean").cast("long")}
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns])
