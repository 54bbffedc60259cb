"""URL filter: host and path rules, and gradient-boosted trees for all other URLs.

The trees see only how a URL looks: lengths, depth, digits, entropy, parameters and
how often hosts with its suffix are blocked. They are fitted on labelled URLs.
Where no labels are at hand, ``labelled_by_terms`` labels URLs by telling words in
their hosts; the trees then carry that over to hosts that look alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.labels import TRAINING_ROWS, training_sample
from candlewick.sources.lake import staged


class Rule(NamedTuple):
    """Block or allow a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
# Words in a host that mark advertising, gambling, adult and spam sites.
BLOCKED_TERMS = ("adult", "ads", "bet", "bets", "casino", "pills", "poker", "porn", "spam", "xxx")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII lower case), ``path`` and ``rest`` (query and fragment); empty without ``://``."""
    url = F.coalesce("url", F.lit(""))
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)(.*)\z"
    host, path, rest = (F.regexp_extract(url, parts, i) for i in (1, 2, 3))
    return urls.withColumns({"host": F.translate(host, UPPER, LOWER), "path": path, "rest": rest})


def matching_rule(rules: Sequence[Rule] = RULES) -> tuple[Column, Column]:
    """The longest fitting rule as text, and its verdict; NULL where none fits."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def _entropy(text: Column) -> Column:
    """Bits per character: characters are sorted, and the lengths of equal runs counted."""
    characters = F.sort_array(F.filter(F.split(text, ""), lambda c: c != ""))
    start = F.struct(F.lit("").alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("sum"))

    def ended(state: Column) -> Column:
        return state["sum"] + F.when(state["run"] > 0, state["run"] * F.log2(F.greatest(state["run"], F.lit(1.0)))).otherwise(0.0)

    def step(state: Column, c: Column) -> Column:
        same = state["last"] == c
        return F.struct(c.alias("last"), F.when(same, state["run"] + 1).otherwise(1.0).alias("run"),
                        F.when(same, state["sum"]).otherwise(ended(state)).alias("sum"))

    n = F.greatest(F.length(text), F.lit(1)).cast("double")
    return F.log2(n) - F.aggregate(characters, start, step, ended) / n


def _features() -> Column:
    host, path, rest = F.col("host"), F.col("path"), F.col("rest")
    whole = F.concat(host, path, rest)

    def count(text: Column, what: str) -> Column:
        return F.regexp_count(text, F.lit(what)).cast("double")

    return F.array(
        F.length(host).cast("double"), F.length(whole).cast("double"), count(path, "/[^/]"), count(host, "[.]"),
        count(host, "[0-9]") / F.greatest(F.length(host), F.lit(1)), count(whole, "[0-9]") / F.greatest(F.length(whole), F.lit(1)),
        count(host, "-"), _entropy(host), count(rest, "[?&][^&=#]+="), F.coalesce("suffix_blocked", F.lit(0.5)),
    )


def _suffix() -> Column:
    """The part of a host after its last dot."""
    return F.substring_index("host", ".", -1)


def labelled_by_terms(urls: DataFrame, terms: Sequence[str] = BLOCKED_TERMS) -> DataFrame:
    """``url, blocked`` for URLs with a host: blocked if one of the host's words is among ``terms``."""
    words = F.split("host", "[^a-z]+")
    named = F.arrays_overlap(words, F.array(*[F.lit(t) for t in terms]))
    return with_parts(urls.select("url")).filter("host != ''").select("url", named.alias("blocked"))


class UrlModel(NamedTuple):
    """Fitted trees and the share of blocked URLs per suffix; no trees if one kind of label is missing."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame

    def with_chance(self, parts: DataFrame) -> DataFrame:
        """Add ``block_chance`` to rows with a URL's parts."""
        if self.trees is None:
            return parts.withColumn("block_chance", F.lit(0.0))
        known = parts.withColumn("suffix", _suffix()).join(self.suffixes, "suffix", "left")
        scored = self.trees.transform(known.withColumn("features", array_to_vector(_features())))
        return scored.withColumn("block_chance", vector_to_array("probability")[1]).select(*parts.columns, "block_chance")


def fit_urls(labelled: DataFrame, rows: int = TRAINING_ROWS) -> UrlModel:
    """Fit on labelled URLs (``url, blocked``); both kinds weigh the same.

    The trees see at most about ``rows`` of them; the share of blocked URLs per suffix covers all.
    """
    usable = labelled.filter("url IS NOT NULL AND blocked IS NOT NULL")
    seen = staged(with_parts(training_sample(usable, "url", rows)).withColumn("suffix", _suffix()), "labelled_urls")
    found = {r["blocked"]: r["count"] for r in seen.groupBy("blocked").count().collect()}
    suffixes = staged(with_parts(usable).groupBy(_suffix().alias("suffix")).agg(
        ((F.count_if("blocked") + 1) / (F.count("*") + 2)).alias("suffix_blocked")), "suffixes")
    if len(found) < 2:
        return UrlModel(None, suffixes)
    weight = F.when(F.col("blocked"), 0.5 / found[True]).otherwise(0.5 / found[False]) * sum(found.values())
    rows_ = staged(seen.join(suffixes, "suffix").select(
        F.col("blocked").cast("double").alias("label"), weight.alias("weight"), _features().alias("look")), "url_looks")
    trees = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=7, weightCol="weight")
    return UrlModel(trees.fit(rows_.select("label", "weight", array_to_vector("look").alias("features"))), suffixes)


def judge_urls(pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_chance`` per page.

    ``pages`` has ``page_id`` and ``url``. The longest fitting rule decides; without one,
    a URL is blocked if the model gives it more than an even chance. A URL that is NULL
    or has no ``://`` has an empty host and path, fits no rule and is allowed. Repeated rows are
    judged alike; other columns are ignored; an empty table gives no rows.
    """
    text, verdict = matching_rule(rules)
    judged = model.with_chance(with_parts(pages.select("page_id", "url")))
    learned = F.when((F.col("host") != "") & (F.col("block_chance") > 0.5), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", text.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "block_chance")
