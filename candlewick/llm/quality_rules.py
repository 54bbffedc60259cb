"""Quality rules: an ordered list of threshold rules learned from labelled statistics.

Sequential covering: grow a conjunction of thresholds that covers bad documents
and few good ones, prune it on documents held back from growing, keep it if it is
precise enough, set aside what it covers, and start again. Growing needs only the
number of good and bad documents per feature and bin, which Spark counts. The
learned list is a plain conditional expression that anyone can read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.rows import keep_where
from candlewick.llm.labels import TRAINING_ROWS, training_sample
from candlewick.llm.text_statistics import with_statistics
from candlewick.sources.lake import staged

# What the rules may compare, as expressions over the statistics.
FEATURES = {
    "symbols per word": "n_symbols / greatest(n_words, 1)",
    "share of capitals": "n_capitals / greatest(word_chars, 1)",
    "share of repeated words": "n_repeat_words / greatest(n_words, 1)",
    "repeated lines per word": "n_dup_lines / greatest(n_words, 1)",
    "characters per word": "word_chars / greatest(n_words, 1)",
}
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
BINS = 40
MOST_RULES, MOST_CONDITIONS = 8, 3
LEAST_PRECISION, LEAST_COVERED = 0.9, 5


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule))


def first_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that a document meets; NULL if it meets none."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(holds(rule), F.lit(" and ".join(map(str, rule)))).otherwise(found)
    return found


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules for bad documents from rows with the statistics and ``bad`` (boolean).

    Returns no rule if there are no bad rows or none can be told apart.
    """
    rows = staged(labelled.withColumn("held_back", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0), "labelled")
    names = list(FEATURES)
    cuts = rows.select(*[F.expr(e).alias(n) for n, e in FEATURES.items()]).approxQuantile(
        names, [i / BINS for i in range(BINS)], 0.001)
    thresholds = {n: sorted(set(c)) for n, c in zip(names, cuts)}
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        left = reduce(lambda d, r: d.filter(~holds(r)), rules, rows)
        rule = _grow(left.filter("NOT held_back"), thresholds)
        rule = _prune(left.filter("held_back"), rule) if rule else None
        if not rule:
            break
        rules.append(rule)
    return rules


def _grow(rows: DataFrame, thresholds: dict[str, list[float]]) -> Rule:
    """Add the condition that gains most information until no good row is covered."""
    rule: Rule = ()
    while len(rule) < MOST_CONDITIONS:
        inside = rows.filter(holds(rule)) if rule else rows
        bins = [
            F.struct(F.lit(n).alias("feature"), sum((F.expr(FEATURES[n]) > t).cast("int") for t in cut).alias("bin"))
            for n, cut in thresholds.items() if cut
        ]
        if not bins:
            break
        counts = inside.select("bad", F.inline(F.array(*bins))).groupBy("feature", "bin").agg(
            F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()  # features x bins
        bad, good = (sum(r[c] for r in counts if r["feature"] == next(iter(thresholds))) for c in ("bad", "good"))
        if not bad or rule and not good:
            break
        best, gain = None, 1e-9
        for name, cut in thresholds.items():
            for above in (True, False):
                # The strictest threshold comes first and wins ties, to leave good documents room.
                for i, t in sorted(enumerate(cut), reverse=above):
                    inner = [r for r in counts if r["feature"] == name and (r["bin"] > i) == above]
                    p, n = sum(r["bad"] for r in inner), sum(r["good"] for r in inner)
                    if p >= LEAST_COVERED and (worth := p * (log2(p / (p + n)) - log2(bad / (bad + good)))) > gain:
                        best, gain = Condition(name, above, t), worth
        if best is None:
            break
        rule += (_centred(inside, best),)
    return rule


def _centred(rows: DataFrame, found: Condition) -> Condition:
    """The condition with its threshold halfway between the values that it parts."""
    value = F.expr(FEATURES[found.feature])
    below, over = rows.agg(F.max(F.when(value <= found.threshold, value)), F.min(F.when(value > found.threshold, value))).first()
    if below is None or over is None:
        return found
    return Condition(found.feature, found.above, (below + over) / 2)


def _prune(rows: DataFrame, rule: Rule) -> Rule | None:
    """The start of the rule that is most precise on held-back rows, or None if none is precise enough."""
    starts = [rule[:k] for k in range(1, len(rule) + 1)]
    found = rows.agg(*[F.count_if(holds(s) & (F.col("bad") == b)) for s in starts for b in (True, False)]).first()
    scored = [(found[2 * i] / max(1, found[2 * i] + found[2 * i + 1]), -len(s), s) for i, s in enumerate(starts)]
    precision, _, best = max(scored, key=lambda x: x[:2])
    return best if precision >= LEAST_PRECISION else None


def rules_from_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn from ``labels`` (``doc_id, quality``; 0 is bad) on at most about ``rows`` labelled documents."""
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", (F.col("quality") == 0).alias("bad"))
    chosen = F.broadcast(training_sample(known, "doc_id", rows))  # no larger than ``rows``
    return learn_rules(with_statistics(docs.select("doc_id", "text").join(chosen, "doc_id")).drop("text").filter(f"NOT ({BASE_FAILED})"))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add the statistics, ``base_failed``, ``failed_rule`` and ``kept`` to documents.

    Documents of under 50 words or mostly repeated words fail the base rules, which
    includes NULL and empty texts; others are kept unless a learned rule holds. Repeated
    rows are judged alike; an empty table gives no rows.
    """
    judged = with_statistics(docs).withColumn("base_failed", F.expr(BASE_FAILED)).withColumn("failed_rule", first_rule(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())


def passing(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    own = judge(docs.select(F.struct("*").alias("row"), "text"), rules)
    return keep_where(own, F.col("kept")).select("row.*")
