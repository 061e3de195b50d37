"""The filter stages judge every row by itself, also rows without an id or with a repeated one."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def some_text(rng: random.Random, letters: str) -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(4)) for _ in range(60))


@pytest.mark.parametrize("stage", [corpus_pipeline.quality_rules_stage, corpus_pipeline.quality_classifier_stage])
def test_each_row_has_its_own_verdict(spark, tmp_path, stage):
    rng = random.Random(3)
    good, bad = ([some_text(rng, letters) for _ in range(60)] for letters in ("abcdef", "uvwxyz"))
    labels = [(i, int(i < 50)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    ids = [None, None, 500, 501]
    rows = [*zip(range(50), good), *zip(range(50, 100), bad), *zip(ids, good[50:]), *zip(ids, bad[50:])]
    kept = stage(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), str(tmp_path))
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r.text for r in kept.collect()) == sorted(good[:54])


def test_one_row_of_each_group_of_repeats_stays(spark, tmp_path):
    rng = random.Random(4)
    a, b, c, d = (some_text(rng, "abcdefgh") for _ in range(4))
    rows = [(None, a), (7, a), (7, a), (9, a + " end"), (None, b), (None, b), (3, c), (3, d), (None, None)]
    kept = corpus_pipeline.near_dedup_stage(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), str(tmp_path))
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame([(7, a), (None, b), (3, c), (3, d), (None, None)], SCHEMA).collect()))


def test_the_whole_pipeline(spark, tmp_path):
    rng = random.Random(5)
    good, bad = ([some_text(rng, letters) for _ in range(60)] for letters in ("abcdef", "uvwxyz"))
    rows = [*zip(range(60), good), *zip(range(60, 120), bad), (200, good[7] + " end"), (201, good[8]), (202, "too short"), (203, None), (None, good[9])]
    docs = spark.createDataFrame([(*r, "kept as it is") for r in rows], SCHEMA + ", _row string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(60))
    for doc in range(60):
        pieces = [r for r in packed if r.doc_id == doc]
        assert sum(r.length for r in pieces) == pieces[0].doc_tokens
