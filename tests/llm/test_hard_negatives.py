"""Bounds of sign codes, and hard negatives against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewise.llm.hard_negatives import hard_negatives, hard_negatives_report
from casewise.llm.sign_codes import encode, rotated, sieve

COLUMNS = "id long, vector array<long>, label long"


def plain(rows, anchors, positives=5, negatives=3):
    """Every pair scored."""
    width = max(len(v) for _, v, _ in rows)
    table = {i: (np.array(list(v) + [0] * (width - len(v))), label) for i, v, label in sorted(rows, key=lambda r: (r[0], r[1]))}
    out = set()
    for a in anchors:
        vector, label = table[a]
        scored = sorted((-int(v @ vector), i, other == label) for i, (v, other) in table.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            found = [(i, -n) for n, i, same in scored if not same and 50 * -p <= 100 * -n <= 95 * -p][:negatives]
            out |= {(a, positive, rank + 1, i, -p, score) for rank, (i, score) in enumerate(found)}
    return out


@pytest.mark.parametrize("width", [3, 64, 100])
def test_codes_bound_every_product(width):
    draw = np.random.default_rng(width)
    values, query = draw.normal(size=(500, width)), draw.normal(size=width)
    products = values @ query
    assert np.allclose(rotated(values) @ rotated(query[None])[0], products)
    everything = np.arange(500)
    for low, high in ((-np.inf, np.inf), (0.5, 1.0), (9e9, 9e9)):
        kept = sieve(*encode(values), everything, query, np.array([low]), np.array([high]), 5)
        inside = everything[(products >= low) & (products <= high)]
        assert set(inside[np.argsort(-products[inside])][:5]) <= set(kept)
    assert len(sieve(*encode(values), everything, query, np.array([-np.inf]), np.array([np.inf]), 5)) < 100


def test_hard_negatives_against_all_pairs(spark):
    # Made-up vectors with copies, ties, zeros, short ones, an id twice, and rows that take no part.
    draw = np.random.default_rng(3)
    rows = [(i, draw.integers(-3, 5, 20).tolist(), i % 3) for i in range(400)]
    rows += [(i, rows[7][1], i % 2) for i in range(400, 430)] + [(500, [0] * 20, 1), (501, [1, 2], 1), rows[9], (10, [-9] * 20, 0), (550, [5] * 20, 7)]
    odd = [(502, None, 1), (503, [], 1), (504, [None] * 20, 1), (None, rows[0][1], 1), (505, rows[0][1], None)]
    table = spark.createDataFrame(rows + odd, COLUMNS)
    got = [tuple(r) for r in hard_negatives(table, F.col("id") % 50 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, [i for i, *_ in rows if i % 50 == 0])
    assert hard_negatives(table.limit(0), F.lit(True)).isEmpty() and hard_negatives(table, F.lit(False)).isEmpty()


def test_embeddings_report(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet")
    steps = [(r["vec_id"], np.floor(np.array(r["embedding"], float) * 256).astype(int).tolist(), r["label"]) for r in rows.collect()]
    got = hard_negatives_report(rows.withColumn("id", F.lit("clash")))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert {tuple(r) for r in got.collect()} == plain(steps, [i for i, *_ in steps if i % 50 == 0])
