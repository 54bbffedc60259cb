"""Operators on documents, against brute force on small made-up texts."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm import mixing, near_copies, packing, quality_rules, site_quality, token_counts
from candlewick.llm.cutting_stock import patterns
from candlewick.llm.text_statistics import STATISTICS, with_statistics

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, rank string, class string"


def words(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(map(chr, rng.integers(97, 123, 5))) for _ in range(n)]


def texts() -> list[str | None]:
    """Made-up texts: near copies in a chain, exact copies, odd ones."""
    base = words(1, 200)
    chain = [" ".join(words(50, 6 * i) + base[6 * i:]) for i in range(6)]
    noise = [" ".join(words(s, 60)) for s in range(10, 20)]
    odd = [None, "", " \n\t", "one", "ONE", "one two", "<|endoftext|> a", "a b c a b c\nx\nx\n\n", "é\u00a0ü $5 & <b>", " ".join(["so"] * 3000)]
    return [*chain, *noise, noise[0], noise[0].upper(), *odd]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", f"s{i % 3}" if i % 4 else None, None, "x", "y") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_components_equal_brute_force(docs):
    sets = [shingle_set(t) for t in texts()]
    part = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    part[i] = part[j] = min(part[i], part[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copies(docs).collect()}
    assert got == {i: (len(s), part[i]) for i, s in enumerate(sets)}
    assert len(set(part)) < len(part) - 5
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(part)


def test_statistics_equal_brute_force(docs):
    for row in with_statistics(docs).collect():
        text = row["text"] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {j for i in range(len(w) - 2) if runs[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), len(re.findall("[A-Z]", text)))
        assert tuple(row[s] for s in STATISTICS) == want


def test_packing_is_an_exact_round_trip(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(docs).collect()
    for i, text in enumerate(texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    used: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used[r["sequence_id"]]
        used[r["sequence_id"]] += r["length"]
    assert max(used.values()) <= packing.SEQUENCE_TOKENS


def test_patterns_cover_the_demand_with_few_bins():
    demand = {size: 40 + size % 7 for size in range(3, 90)}
    bins = patterns(demand, 128)
    cut: Counter = Counter()
    for pattern, times in bins:
        assert sum(s * n for s, n in pattern.items()) <= 128
        cut.update({s: n * times for s, n in pattern.items()})
    assert cut == demand
    assert sum(t for _, t in bins) <= 1.03 * sum(s * n for s, n in demand.items()) / 128


def test_token_counts_equal_longest_match(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        vocabulary = set(token_counts.byte_vocabulary(file.read()))
    longest = max(map(len, vocabulary))

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            word = word[next(k for k in range(min(longest, len(word)), 0, -1) if word[:k] in vocabulary):]
            n += 1
        return n

    import regex
    for row, text in zip(token_counts.count_tokens(docs).orderBy("doc_id").collect(), texts()):
        found = regex.findall(packing.SPLIT, text or "")
        assert (row["n_words"], row["n_tokens"]) == (len(found), sum(greedy(w.encode()) for w in found))


def test_unknown_words_are_one_token():
    small = token_counts.Automaton([b"a", b"ab", b"bc", b"abcd"])
    assert [small.count(w) for w in (b"abcab", b"abcd", b"abx", b"b", b"")] == [1, 1, 1, 1, 0]
    assert small.count(b"aabcd") == 2 and small.count(b"abbc") == 2


def test_mix_comes_near_its_targets(spark):
    # Made-up documents of 20 to 60 words in sources of very different size.
    rows = [(i, " ".join(["w"] * (20 + i % 41)), [None, "a", "b", "b", "b", "b", "b", "c"][i % 8]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    # Brute force: hand out the total by weight, again and again, until nobody is above twice its size.
    weights, want, left = {"a": 3, "b": 1, "c": 2, None: 3}, dict.fromkeys(size, 0.0), 1.5 * sum(size.values())
    while left > 1e-6:
        free = [s for s in want if want[s] < 2 * size[s] - 1e-6]
        share = left / sum(weights[s] for s in free)
        for s in free:
            want[s] = min(2.0 * size[s], want[s] + share * weights[s])
        left = 1.5 * sum(size.values()) - sum(want.values())
    for s in want:
        assert target[s] == pytest.approx(want[s], rel=1e-6)
        assert abs(taken[s] - want[s]) <= 60
    assert mixing.mixed_documents(docs).count() == sum(r["taken"] // r["size"] for r in got)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: good prose, and bad ones full of symbols."""
    rows = [(i, " ".join(w + "***" if i % 4 == 0 else w for w in words(i, 80)), "en", "s", i % 4 != 0) for i in range(400)]
    docs = spark.createDataFrame([r[:4] for r in rows], "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(r[0], int(r[4])) for r in rows if r[0] % 2 == 0 or r[0] % 5], "doc_id bigint, quality int")
    return docs, labels, {r[0] for r in rows if r[4]}


def test_rules_and_classifier_keep_the_good_documents(labelled):
    docs, labels, good = labelled
    rules = quality_rules.rules_from_labels(docs, labels.filter("doc_id < 300"))
    assert rules and {r["doc_id"] for r in quality_rules.passing(docs, rules).collect()} == good
    kept = site_quality.good_documents(docs, labels.filter("doc_id < 300"))
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == good


def test_empty_tables_and_missing_labels(docs, labelled):
    none, labels = docs.limit(0), labelled[1].limit(0)
    for result in (near_copies.near_copies(none), packing.pack(none), mixing.mix(none), token_counts.count_tokens(none),
                   site_quality.classify(none, labels), quality_rules.judge(none, quality_rules.rules_from_labels(none, labels))):
        assert result.count() == 0
    assert site_quality.classify(docs, labels).count() == docs.count()


def test_rules_leave_columns_with_clashing_names_alone(docs):
    names = ("_words", "_lines", "_runs", "_sorted", "_at", "__words", "row")
    clashing = docs.select("*", *[F.lit(name).alias(name) for name in names], F.lit("old").alias("N_Words"))
    rules = [(quality_rules.Condition("symbols per word", True, 0.1),)]
    judged = quality_rules.judge(clashing, rules)
    plain = {r["doc_id"]: (r["n_words"], r["n_repeat_words"], r["kept"]) for r in quality_rules.judge(docs, rules).collect()}
    rows = judged.collect()
    assert {r["doc_id"]: (r["n_words"], r["n_repeat_words"], r["kept"]) for r in rows} == plain
    assert all(r[name] == name for r in rows for name in names)
    assert quality_rules.passing(clashing, rules).columns == clashing.columns


def test_long_runs_of_blanks_have_the_tokenizers_ids(monkeypatch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ranks = packing.read_ranks()

    def same(text: str) -> bool:
        return packing.encode(ranks, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids

    assert same("a b" + " " * 1_000_000 + "c") and same("\n" * 1_000_001)
    monkeypatch.setattr(packing, "LONG_RUN", 5)
    monkeypatch.setattr(packing, "LONG_BLANKS", packing.regex.compile(r"\p{White_Space}{5,}"))
    for blanks in (" " * 9, "\n" * 9, "\n" * 8 + " ", " \n\t 　\r\n", "\n\n\n\n \n"):
        for end in ("", "b", " ", "<|endoftext|>", "1", "!", "\x1c"):
            assert same(f"a{blanks}{end}") and same(f"{blanks}{end}x{blanks}"), (blanks, end)
