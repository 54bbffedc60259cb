"""Infilling, near vectors and spelling variants, against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import infilling, near_vectors, spelling

# Made-up texts with odd line ends, marks, cut marks, wide characters and a very long one.
TEXTS = [None, "", "\n", "\n\n\n", "one", "one\ntwo", "a\r\nb\n", "x <P> y\nz", "has <S\n> cut\n<", "é\U0001F600\nü\n\n" * 5, "line\n" * 300_000, "w " * 500_000, "a\nb\n"]


def test_infilling_equals_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS * 3)], "doc_id bigint, text string, key string, cut int")
    made = infilling.fill_in_middle(docs)
    made = made.withColumn("again", infilling.restored(F.col("output"), F.col("form")))
    rows = {r["doc_id"]: r for r in made.collect()}
    assert len(rows) == len(TEXTS) * 3
    for i, text in enumerate(TEXTS * 3):
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{i}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
        low, high = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
        r = rows[i]
        assert (r["n"], r["again"]) == (len(lines), text)
        if not text or re.search("<[PSM]>", text):
            assert (r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == ("plain", None, None, text)
            continue
        form = "spm" if h[3] % 100 < 50 else "psm"
        want = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == (form, len(prefix), len(middle), want)


def test_lines_of_very_long_texts_are_matched_in_stretches(monkeypatch):
    text = "ab\n\nc\n" * 50 + "end"
    whole = list(infilling.line_ends(text))
    monkeypatch.setattr(infilling, "STRETCH", 7)
    assert list(infilling.line_ends(text)) == whole and whole[-1] == len(text)


def _vectors() -> list[tuple]:
    """Made-up vectors: groups around random directions at all distances, copies, and odd ones."""
    rng = np.random.default_rng(5)
    out = []
    for _ in range(12):
        centre = rng.normal(size=24)
        out += [((centre + rng.normal(size=24) * spread).tolist(), int(rng.integers(3))) for spread in (0, 0.1, 0.2, 0.3, 0.4) for _ in range(5)]
    out += [(out[0][0], out[0][1])] * 4 + [([x * 1e-200 for x in out[0][0]], out[0][1])]
    out += [(None, 1), ([], 1), ([0.0] * 24, 1), ([math.nan] * 24, 1), ([None, 1.0], 1), ([math.inf], 1), (out[0][0], None), ([1.0], 1)]
    return out


@pytest.mark.parametrize("block", [4096, 7])
def test_near_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rows = _vectors()
    df = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], "vec_id bigint, embedding array<double>, label int, hash string, links int")

    def linked(a, b) -> bool:
        (x, k), (y, m) = a, b
        ok = all(v and all(c is not None and math.isfinite(c) for c in v) and any(v) for v in (x, y))
        if k is None or k != m or not ok:
            return False
        x, y = (np.pad(np.array(v) / max(map(abs, v)), (0, 24 - len(v))) for v in (x, y))
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93

    links = [[j for j, b in enumerate(rows) if i != j and linked(a, b)] for i, a in enumerate(rows)]
    part = list(range(len(rows)))
    for _ in rows:
        part = [min([part[i], *(part[j] for j in links[i])]) for i in range(len(rows))]
    got = {r["vec_id"]: tuple(r)[1:] for r in near_vectors.near_vectors(df).collect()}
    assert got == {i: (len(links[i]), part[i], part[i] == i) for i in range(len(rows))}
    assert 20 < len(set(part)) < len(rows) - 20


def test_8_bit_products_leave_few_pairs_to_full_precision(monkeypatch):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(600, 64)) + 1.5 * np.repeat(rng.normal(size=(20, 64)), 30, axis=0)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    recomputed = []
    einsum = np.einsum
    monkeypatch.setattr(np, "einsum", lambda s, a, b: recomputed.append(len(a)) or einsum(s, a, b))
    threshold = float(np.sort((x @ x.T).ravel())[-9000])
    assert (near_vectors.linked(x, x, threshold) == (x @ x.T >= threshold)).mean() > 0.99999
    assert 0 < sum(recomputed) < 0.05 * len(x) ** 2


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("letters,damage", [(65_536, None), (65_536, 3), (40, 3)])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, letters, damage):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", letters)
    rng = np.random.default_rng(3)
    # Made-up words that share most letters, some with accents, some repeated letters.
    stems = ["letter", "latter", "later", "litter", "étude", "etude", "ababab", "abababa", "straße", "Ångström", "colour", "color", "colours", "aaaaa", "aaaaaa", "word"]
    texts = [" ".join(rng.choice(stems, 40, p=np.arange(1, 17) / 136)) for _ in range(30)] + [None, "", "Letter-LETTER1letter", "q" * 3000, "q" * 3001, "q" * 3000] * 2
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n int, word string")
    counts: Counter = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-z\u00C0-\u00FF]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if damage and h % damage == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    form, near = {}, {w: [v for v in n if _near(w, v)] for w in n}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.spelling_variants(docs, damage).collect()}
    assert got == {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert len(n) > 10 and any(form.values())


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    for result in (infilling.fill_in_middle(docs), near_vectors.near_vectors(vectors), spelling.spelling_variants(docs)):
        assert result.count() == 0
