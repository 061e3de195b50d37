"""As-of joins, open intervals and neighbour fills against plain loops."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from tablescope.functions.carry import in_ranges, nearest_values
from tablescope.operators.exposure import open_at
from tablescope.operators.nearest import as_of_join, fill_from_neighbours

HOT = ["hot"] * 6 + ["a", "b", "c", None]


@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join(spark, strict):
    rng = random.Random(1)
    when = lambda: rng.choice([None, *range(40)])
    left = [(i, rng.choice(HOT), when(), "l") for i in range(300)] + [(7, "hot", 20, "l")] * 2
    right = [(i, rng.choice(HOT), when(), rng.random()) for i in range(200)]
    found = as_of_join(
        spark.createDataFrame(left, "n int, key string, at int, _left string"), spark.createDataFrame(right, "id int, key string, at int, x double"), ["key"], "at", "id", strict
    )
    want = []
    for row in left:
        fits = [r for r in right if None not in (row[1], row[2], r[2]) and r[1] == row[1] and (r[2] < row[2] or (r[2] == row[2] and not strict))]
        best = max(fits, key=lambda r: (r[2], r[0]), default=None)
        want.append((*row, best and best[0], best and best[3]))
    assert found.columns == ["n", "key", "at", "_left", "match"]
    got = [(r.n, r.key, r["at"], r["_left"], r.match and r.match.id, r.match and r.match.x) for r in found.collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_intervals_open_at_each_start(spark):
    rng = random.Random(2)
    starts = [rng.randint(0, 50) for _ in range(400)]
    rows = [(i, rng.choice(["hot", "hot", "a"]), s, s + rng.choice([-3, 0, 1, 5, 60]), Decimal(rng.randint(-500, 500)) / 100) for i, s in enumerate(starts)]
    df = spark.createDataFrame(rows, "id int, key string, start long, end long, x decimal(12,2)")
    df = df.withColumns({c: F.timestamp_seconds(c) for c in ("start", "end")})
    found = {r.id: (r.n_open, r.open_total) for r in open_at(df, "key", "start", "end", "x").collect()}
    for i, key, start, _, _ in rows:
        others = [r[4] for r in rows if r[0] != i and r[1] == key and r[2] <= start < r[3]]
        assert found[i] == (len(others), sum(others)), i


def test_nearest_values_across_ranges(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["hot", "hot", "hot", None]), rng.choice([None] * 30 + [i])) for i in range(3_000)]
    ranged = in_ranges(spark.createDataFrame(rows, "at int, key string, x int"), ["key"], ["at"])
    for backward in (False, True):
        last, want = {}, {}
        for at, key, x in reversed(rows) if backward else rows:
            last[key] = last.get(key) if x is None else x
            want[at] = last[key]
        assert {r["at"]: r.near for r in nearest_values(ranged, ["key"], ["at"], {"near": F.col("x")}, backward).collect()} == want


def test_filling_twice_changes_nothing(spark):
    rows = [(1, 5, " Ann", None, "n"), (2, 6, "ann ", 3, None), (2, 6, "ann ", 3, None), (3, 6, None, None, None), (4, 7, "bob", None, None), (5, 8, "ANN", 9, "s")]
    args = ("line", "at", ["day"], "who", ["place"])
    filled = fill_from_neighbours(spark.createDataFrame(rows, "line int, at int, who string, day int, place string"), *args)
    want = [(1, 5, " Ann", 3, "n"), (2, 6, "ann ", 3, "n"), (3, 6, None, 3, None), (4, 7, "bob", 3, None), (5, 8, "ANN", 9, "s")]
    columns = ["line", "at", "who", "day", "place"]
    assert sorted(tuple(r) for r in filled.select(columns).collect()) == want
    assert sorted(tuple(r) for r in fill_from_neighbours(filled, *args).select(columns).collect()) == want


def test_gaps_are_filled_across_ranges(spark):
    """Against a plain loop: a frequent customer, lines without customer, time or id, and a column without values."""
    rng = random.Random(4)
    rare = lambda value: rng.choice([None] * 20 + [value])
    rows = [(i or None, rng.choice([None, *range(500)]), rng.choice(["Hot", " hot", "a", "b", None]), rare(i), rare(f"p{i}"), None) for i in range(2_000)]
    df = spark.createDataFrame(rows, "line int, at int, who string, day int, place string, rep string")
    filled = fill_from_neighbours(df.union(df), "line", "at", ["day"], "who", ["place", "rep"])
    plan = filled._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "Union" not in plan, "all lines take one way, without a shuffle for a join"

    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0] or 0))
    want = {r[0]: list(r) for r in ordered}
    for column, key in ((3, lambda r: "all"), (4, lambda r: r[2] and r[2].strip().lower())):
        for way in (ordered, ordered[::-1]):
            last = {}
            for row in way:
                if key(row) is not None:
                    last[key(row)] = last.get(key(row)) if row[column] is None else row[column]
                    if want[row[0]][column] is None:
                        want[row[0]][column] = last[key(row)]
    assert {r.line: [r.line, r["at"], r.who, r.day, r.place, r.rep] for r in filled.collect()} == want
    assert filled.count() == len(rows)
    assert fill_from_neighbours(df.limit(0), "line", "at", ["day"], "who", ["place"]).count() == 0
