"""Column helpers against brute-force Python versions."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from touchline.functions.numeric import exact_ratio
from touchline.functions.ranking import competition_rank


def half_up(n, d, places, percent):
    if n is None or d in (None, 0):
        return None
    value = Decimal(n) * (100 if percent else 1) / Decimal(d)
    return float(value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_exact_ratio_rounds_half_up_like_decimal(spark):
    pairs = [(n, d) for n in range(0, 121) for d in range(0, 41)] + [(None, 3), (5, None), (-7, 8)]
    df = spark.createDataFrame(pairs, "n int, d int")
    got = df.select(
        "n", "d",
        exact_ratio(F.col("n"), F.col("d"), 2).alias("r2"),
        exact_ratio(F.col("n"), F.col("d"), 1, percent=True).alias("p1"),
    ).collect()
    for r in got:
        assert r.r2 == half_up(r.n, r.d, 2, False), r
        assert r.p1 == half_up(r.n, r.d, 1, True), r


def brute_rank(rows, part, key):
    """1 + rows in the same partition whose key sorts strictly before (descending, NULL first)."""
    def before(a, b):  # a sorts strictly before b
        if a == b:
            return False
        if a is None:
            return True
        if b is None:
            return False
        return a > b

    return [1 + sum(1 for o in rows if o[part] == r[part] and before(o[key], r[key])) for r in rows]


def test_competition_rank_matches_brute_force(spark):
    rng = random.Random(7)
    # Made-up rows: a hot value and NULLs in both the partition and the sort key.
    rows = [
        {"i": i, "g": rng.choice(["a", "b", None]), "v": rng.choice([None, 1, 1, 1, 2, 3, 5, 8])}
        for i in range(300)
    ]
    df = spark.createDataFrame([(r["i"], r["g"], r["v"]) for r in rows], "i int, g string, v int").repartition(5)
    ranked = {r.i: r.rk for r in competition_rank(df, [("v", True)], "rk", ["g"]).collect()}
    expected = brute_rank(rows, "g", "v")
    assert [ranked[r["i"]] for r in rows] == expected
    overall = {r.i: r.rk for r in competition_rank(df, [("v", True)], "rk").collect()}
    for r in rows:
        r["all"] = 0
    assert [overall[r["i"]] for r in rows] == brute_rank(rows, "all", "v")
