"""Site evidence of the quality classifier, against plain Python and where sites decide."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from candlewick.llm import site_quality


def sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-x))


def odds(p: float) -> float:
    return math.log(p / (1 - p))


def plain_shifts(rows: list[tuple]) -> dict:
    """How far each (host, path) moves the log odds, computed row by row."""
    hosts, paths = defaultdict(list), defaultdict(list)
    for host, path, log_odds in rows:
        hosts[host].append(sigmoid(log_odds))
        paths[host, path].append(sigmoid(log_odds))
    share = sum(map(sum, hosts.values())) / len(rows)
    noise = share * (1 - share)
    spread = sum(len(v) * (sum(v) / len(v) - share) ** 2 - noise for v in hosts.values()) / len(rows)
    prior = min(max(noise / max(spread, 1e-9) - 1, 10.0), 10_000.0)
    host_share = {h: (prior * share + sum(v)) / (prior + len(v)) for h, v in hosts.items()}
    return {(h, p): odds((prior * host_share[h] + sum(v)) / (prior + len(v))) - odds(share) for (h, p), v in paths.items()}


def test_site_shifts_equal_plain_python(spark):
    rng = random.Random(3)
    sites = {("good.example", "a"): 2.0, ("good.example", None): 1.0, ("bad.example", "a"): -2.0, (None, "a"): 0.0, ("few.example", "b"): -4.0}
    rows = [(h, p, rng.gauss(mean, 1)) for (h, p), mean in sites.items() for _ in range(1 if h == "few.example" else 80)]
    got = {(r["host"], r["path"]): r["shift"] for r in site_quality.site_shifts(
        spark.createDataFrame(rows, "host string, path string, log_odds double")).collect()}
    want = plain_shifts(rows)
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)
    # The lone document's site is drawn to the corpus: it moves less than a site of eighty that are less bad.
    assert want["bad.example", "a"] < want["few.example", "b"] < 0 < want["good.example", "a"]


def test_sites_decide_between_texts_that_look_alike(spark):
    """Texts are made up: plain words are good, words with symbols bad, and every site has some that are half of each."""
    rng = random.Random(5)

    def text(noisy: float) -> str:
        return " ".join(rng.choice(("river", "stone", "meadow", "cloud")) + ("#$%" if rng.random() < noisy else "") for _ in range(200))

    docs, labels = [], []
    for i in range(600):
        good = i % 2 == 0
        host = ("good.example", "bad.example")[rng.random() < (0.05 if good else 0.95)]
        # Overlapping looks, so that the text alone leaves doubt.
        noisy = min(1.0, max(0.0, rng.gauss(0.4 if good else 0.6, 0.15)))
        docs.append((i, text(noisy), host, "en"))
        labels.append((i, int(good)))
    same = text(0.5)
    docs += [(1000, same, "good.example", "en"), (1001, same, "bad.example", "en")]
    judged = {r["doc_id"]: r for r in site_quality.classify(
        spark.createDataFrame(docs, "doc_id bigint, text string, source string, lang string"),
        spark.createDataFrame(labels, "doc_id bigint, quality int")).collect()}
    assert judged[1000]["text_probability"] == judged[1001]["text_probability"]
    assert judged[1000]["kept"] and not judged[1001]["kept"]
    right = {c: sum((judged[i][c] >= 0.5) == bool(q) for i, q in labels) for c in ("text_probability", "probability")}
    assert right["probability"] > right["text_probability"]
