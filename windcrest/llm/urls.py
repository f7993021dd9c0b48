"""Judge URLs by domain rules, and where none fits by boosted trees on lexical features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windcrest.llm.common import hash_share, written
from windcrest.llm.trees import BoostedScore

RULES = (  # verdict, host, start of the path
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
FIT_ROWS = 20_000  # about so many labelled URLs are enough to fit


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that covers the host (or a parent of it) and the start of the path, as a struct; else null."""
    def fits(of_host, of_path):
        return ((host == of_host) | F.endswith(host, F.lit("." + of_host))) & F.startswith(path, F.lit(of_path))

    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(*[F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for v, h, p in longest_first])


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe how a URL is written; null counts as empty."""
    url = F.coalesce(url, F.lit(""))
    length = F.greatest(F.char_length(url), F.lit(1))
    letters = F.split(url, "")

    def surprise(total, c):
        share = (F.char_length(url) - F.char_length(F.replace(url, c, F.lit("")))) / length
        return total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    whole = {
        "length": F.char_length(url),
        "depth": F.regexp_count(path(url), F.lit("/[^/]")),
        "labels": F.size(F.split(host(url), "[.]")),
        "hyphens": F.regexp_count(host(url), F.lit("-")),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / length,
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]*=")),
        "entropy": F.aggregate(F.array_distinct(letters), F.lit(0.0), surprise),
    }
    return {k: v.cast("double") for k, v in whole.items()}


def suffixes(url: Column) -> dict[str, Column]:
    """The last label of the host and the first folder of the path, which many hosts share."""
    return {"ending": F.regexp_extract(host(url), r"([^.]*)$", 1), "folder": F.regexp_extract(path(url), r"^/([^/]*)/", 1)}


class UrlJudge:
    """Boosted trees fitted on at most about FIT_ROWS labelled URLs (url, blocked), with suffix statistics from all of them."""

    def __init__(self, labelled: DataFrame, fit_rows: int = FIT_ROWS):
        # The trees learn from half of a sample. While they do, suffixes are counted without those rows, so that no row tells its own label.
        fitted = hash_share(F.col("url"), labelled.count(), fit_rows) & (F.pmod(F.xxhash64("url"), F.lit(2)) != 0)
        label, known = F.col("blocked").cast("double").alias("label"), [c.alias(n) for n, c in suffixes(F.col("url")).items()]
        totals = written(labelled.select(label, fitted.alias("fitted"), *known).groupBy("fitted", *suffixes(F.lit(""))).agg(
            F.sum("label").alias("blocked"), F.count("*").alias("n")), "suffixes")
        self.share = totals.agg(F.sum("blocked") / F.sum("n")).first()[0] or 0.0

        # Each suffix counts alone: a new ending still tells something by its folder.
        def blocked_share(rows: DataFrame, name: str) -> DataFrame:
            return written(rows.groupBy(name).agg(((F.sum("blocked") + 2 * self.share) / (F.sum("n") + 2)).alias(f"{name}_blocked")), name)

        self.stats = {n: blocked_share(totals, n) for n in suffixes(F.lit(""))}
        others = {n: blocked_share(totals.where("NOT fitted"), n) for n in self.stats}
        names = [*lexical_features(F.lit("")), *[f"{n}_blocked" for n in self.stats]]
        rows = labelled.where(fitted).select(label, *known, *[c.alias(n) for n, c in lexical_features(F.col("url")).items()])
        self.score = BoostedScore(self._with_stats(written(rows.repartition(1), "urls"), others), names)

    def _with_stats(self, rows: DataFrame, stats: dict[str, DataFrame]) -> DataFrame:
        for name, table in stats.items():
            rows = rows.join(table, name, "left").fillna({f"{name}_blocked": self.share})
        return rows

    def blocked_score(self, pages: DataFrame) -> DataFrame:
        """``pages`` (with a column url) with ``score``: how likely the URL is to be blocked."""
        marked = self._with_stats(pages.select(
            "*", *[c.alias(n) for n, c in {**suffixes(F.col("url")), **lexical_features(F.col("url"))}.items()]), self.stats)
        return marked.select(*pages.columns, F.expr(self.score.sql()).alias("score"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and score for every page.

    URLs that a rule decides are the labelled ones from which the trees learn
    to judge the others. Null and malformed URLs have an empty host and path.
    """
    split = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ruled = split.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    judge = UrlJudge(ruled.where("found IS NOT NULL").select("url", (F.col("found.verdict") == "block").alias("blocked")))
    return judge.blocked_score(ruled).select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow")).alias("verdict"), "score")
