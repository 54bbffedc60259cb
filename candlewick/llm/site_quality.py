"""Quality classifier with hierarchical empirical Bayes over sites.

A logistic regression on the look of a text gives each document a probability of
being good. Grouped sums of these probabilities give every host, and every path
below it, a posterior share of good documents. A site with few documents is drawn
towards the share above it: a path towards its host, a host towards the whole
corpus. How strongly is estimated from how much the hosts differ. A document's
odds are then moved by how its site's odds differ from the corpus's.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from candlewick.functions.rows import keep_where
from candlewick.llm.labels import TRAINING_ROWS, training_sample
from candlewick.sources.lake import staged

SYMBOLS = b"#*$%&|<>{}[]\\^~=_+@"
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
LEAST_KEPT = 0.5


def _look(text: str | None) -> list[float]:
    """Shares of symbols, capitals, digits and stuttered words, and the words' length."""
    data = (text or "").encode()
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    shares = [(len(data) - len(data.translate(None, some))) / size for some in (SYMBOLS, CAPITALS, DIGITS)]
    return [*shares, sum(map(eq, words, words[1:])) / n, 1 - len(set(words)) / n, min(size / n, 50) / 10, float(not words)]


@F.pandas_udf(ArrayType(DoubleType()))
def look(texts: pd.Series) -> pd.Series:
    return texts.map(_look)


@dataclass(frozen=True)
class TextModel:
    """Weights of the logistic regression on ``look``."""

    weights: list[float]
    intercept: float

    def log_odds(self, features: Column) -> Column:
        terms = [F.get(features, F.lit(i)) * w for i, w in enumerate(self.weights)]
        return F.greatest(F.lit(-12.0), F.least(F.lit(12.0), sum(terms, F.lit(self.intercept))))


def fit_text_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> TextModel:
    """Fit on at most about ``rows`` documents of ``labels`` (``doc_id, quality``; 1 is good).

    Without labels of both kinds every document gets even odds.
    """
    known = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    chosen = F.broadcast(training_sample(known, "doc_id", rows))  # no larger than ``rows``
    seen = staged(docs.select("doc_id", "text").join(chosen, "doc_id").select("label", look("text").alias("look")), "looks")
    if seen.select("label").distinct().count() < 2:
        return TextModel([], 0.0)
    fitted = LogisticRegression(maxIter=50, regParam=1e-4).fit(seen.select("label", array_to_vector("look").alias("features")))
    return TextModel([float(w) for w in fitted.coefficients], float(fitted.intercept))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_shifts(scored: DataFrame) -> DataFrame:
    """``host, path, shift``: how far a site moves its documents' log odds.

    ``scored`` has ``host, path, log_odds`` per document; NULL is a site of its own.
    """
    p = _probability(F.col("log_odds"))
    paths = staged(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(p).alias("good")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_good").alias("good")).first()
    share = min(max((total["good"] or 0.0) / max(1, total["n"] or 0), 1e-6), 1 - 1e-6)
    # Moments: what the hosts' shares vary beyond chance sets how many documents the prior counts for.
    noise = share * (1 - share)
    spread = hosts.agg(F.sum(F.col("host_n") * F.pow(F.col("host_good") / F.col("host_n") - share, 2) - noise)
                       / F.lit(max(1, total["n"] or 0))).first()[0] or 0.0
    prior = min(max(noise / max(spread, 1e-9) - 1, 10.0), 10_000.0)
    host = (prior * share + F.col("host_good")) / (prior + F.col("host_n"))
    path = (prior * F.col("host_share") + F.col("good")) / (prior + F.col("n"))
    hosts = hosts.select(F.col("host").alias("of"), host.alias("host_share"))
    return paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).select(
        "host", "path", (_log_odds(path) - _log_odds(F.lit(share))).alias("shift"))


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, host, path, text_probability, probability, kept`` per document.

    ``docs`` has ``doc_id``, ``text`` and the columns named by ``host`` and ``path``.
    A text without words is judged like any other by its (empty) look. Repeated rows
    get equal results; an empty table gives no rows.
    """
    scored, shifts = _scored(docs.select("doc_id", "text", F.col(host).alias("host"), F.col(path).alias("path")), labels, rows)
    scored = _shifted(staged(scored.drop("text"), "scored"), shifts)
    return scored.select("doc_id", "host", "path", _probability(F.col("log_odds")).alias("text_probability"),
                         _probability(F.col("posterior")).alias("probability"), "kept")


def good_documents(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", rows: int = TRAINING_ROWS) -> DataFrame:
    """The documents that ``classify`` keeps, with their own columns."""
    scored, shifts = _scored(docs.select(F.struct("*").alias("row"), "doc_id", "text", F.col(host).alias("host"), F.col(path).alias("path")), labels, rows)
    return keep_where(_shifted(scored, shifts), F.col("kept")).select("row.*")


def _scored(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[DataFrame, DataFrame]:
    scored = docs.withColumn("log_odds", fit_text_model(docs, labels, rows).log_odds(look("text")))
    return scored, staged(site_shifts(scored.select("host", "path", "log_odds")), "sites")


def _shifted(scored: DataFrame, shifts: DataFrame) -> DataFrame:
    sites = shifts.select(F.col("host").alias("at_host"), F.col("path").alias("at_path"), "shift")
    same = F.col("host").eqNullSafe(F.col("at_host")) & F.col("path").eqNullSafe(F.col("at_path"))
    posterior = F.col("log_odds") + F.col("shift")
    return scored.join(sites, same, "left").withColumn("posterior", posterior).withColumn("kept", _probability(posterior) >= LEAST_KEPT)
