"""Quality rules against plain counting, and the classifier on labels it has not seen."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.llm import quality_classifier, quality_rules
from tablescope.plans.tables import load

GIVEN = [None, "", " \n\t", "a b c", "# x*y\n# x*y\n\n \n# x*y\n", "é|é " * 30, " ".join(map(str, range(40))), " ".join(map(str, [*range(20), *range(12)])), "x" * 90_000, "a b c " * 9]


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    repeated = {j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_counting(spark, texts):
    docs = texts(GIVEN)
    rows = {r.doc_id: r for r in quality_rules.quality_rules(docs, docs.where("doc_id = 6").select("doc_id")).collect()}
    assert len(rows) == len(GIVEN)
    for i, text in enumerate(GIVEN):
        assert tuple(rows[i])[1:6] == expected(text), text
        words, repeated = rows[i].n_words, rows[i].n_repeat_words
        assert rows[i].base_failed == (words < 20 or 100 * repeated > 30 * words)
    assert rows[6].kept and quality_rules.quality_rules(docs.limit(0), docs.limit(0)).count() == 0


def test_every_trusted_document_counts(spark):
    n = 20_500
    docs = spark.range(2 * n).selectExpr("id as doc_id", f"if(id < {n}, 'abc', 'xyz') as text")
    docs = docs.union(spark.createDataFrame([(None, "xyz")] * 2, "doc_id long, text string"))
    ids = docs.where(f"doc_id < {n} or doc_id is null").select("doc_id")
    ratios = quality_rules.log_ratios(docs, ids.union(ids))
    abc, xyz = (ratios[quality_rules._grams(text)[0]] for text in ("abc", "xyz"))
    share = n / (2 * n + 2)
    assert abc == pytest.approx(np.log((n + 1) / (n * share + 1)), abs=1e-5)
    assert xyz == pytest.approx(-np.log(n * (1 - share) + 1), abs=1e-5)


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    labels = load(spark, sf001, "labels")
    held_out = lambda row: zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    rows = [row for row in labels.collect() if row.quality is not None]
    return load(spark, sf001, "documents"), labels, {r.doc_id: r.quality for r in rows if held_out(r)}


def test_rules_keep_good_documents_and_drop_junk(labelled):
    docs, labels, held_out = labelled
    judged = quality_rules.quality_rules(docs, labels.where("quality = 1 and crc32(string(doc_id)) % 5 > 0").select("doc_id"))
    kept = {r.doc_id: r.kept for r in judged.where("n_words >= 20").collect()}
    good, bad = ([kept[i] for i, label in held_out.items() if i in kept and label == x] for x in (1, 0))
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.2 * len(bad)


def test_classifier_on_held_out_labels(labelled):
    docs, labels, held_out = labelled
    model = quality_classifier.fit(docs, labels.where("crc32(string(doc_id)) % 5 > 0"))
    found = {r.doc_id: r.predicted for r in quality_classifier.score_quality(docs, model).collect()}
    assert len(found) == docs.count()
    assert sum(found[i] == label for i, label in held_out.items()) >= 0.97 * len(held_out)


def test_classifier_on_odd_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a"), (1, None), (1, None), (2, ""), (3, "b " * 50_000)], schema)
    for labels in ([], [(1, 1), (None, 0), (2, None)]):
        model = quality_classifier.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        rows = quality_classifier.score_quality(docs, model).collect()
        assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert quality_classifier.score_quality(docs.where(F.lit(False)), model).count() == 0


def test_a_repeated_labelled_id_is_one_example(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, None)] * 50 + [(2, None), (3, "c"), (None, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (3, None), (None, 1)], "doc_id long, quality int")
    monkeypatch.setattr(quality_classifier, "train", lambda texts, given: (texts, given))
    assert quality_classifier.fit(docs, labels) == (["a", None], [0, 1])
