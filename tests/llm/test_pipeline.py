"""The corpus pipeline on small made-up documents, odd ones included."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlewick.session import configure

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def folder(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(300):
        words = ["".join(map(chr, rng.integers(97, 123, 6))) for _ in range(80)]
        rows.append((i, " ".join(w + "$$$" if i % 3 == 0 else w for w in words), "en", f"s{i % 4}", None))
    rows += [(300 + i, rows[1][1], None, None, 0) for i in range(5)]  # copies
    rows += [(400, None, None, None, None), (401, "", "en", "s1", 0), (402, rows[2][1] * 300, "en", "s1", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i % 3 != 0), 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_stages_keep_good_documents_once(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.staged(stage(spark, docs, folder), "stage")
        assert out.columns == docs.columns, name
        docs = out
        kept.append({r["doc_id"] for r in docs.collect()})
    good = {i for i in range(300) if i % 3}
    assert kept[1] <= kept[0] and good <= kept[1] and not kept[1] & set(range(0, 300, 3))
    assert good <= kept[2] and not kept[2] & set(range(300, 305))
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == kept[3]


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes], pa.int64())], ["size"])

    texts = configure(spark).range(0, 9000, 1, 1).select(F.repeat(F.lit("x"), 2000).alias("text"))
    found = [r["size"] for r in texts.mapInArrow(sizes, "size bigint").collect()]
    assert sum(found) >= 18_000_000 and max(found) < 5_000_000
