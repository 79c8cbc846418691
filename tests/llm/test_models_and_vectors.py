"""Language prediction on held-out texts, and vector searches against all pairs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from casewise.llm.curve_search import nearest_by_curves
from casewise.llm.exact_search import largest_products
from casewise.llm.hilbert import hilbert_keys
from casewise.llm.language import fit_languages, held_out, predict_language
from casewise.llm.storage import stored
from tests.llm.texts import documents


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = fit_languages(docs.where(~held_out("doc_id")))
    found = docs.where(held_out("doc_id")).select("lang", predict_language(F.col("text"), model).alias("p"))
    right = found.agg(F.avg((F.col("lang") == F.col("p.lang")).cast("int")), F.min("p.score"), F.max("p.score")).first()
    assert right[0] >= 0.97 and 0 <= right[1] <= right[2] <= 1


def test_texts_without_letters_have_no_language(spark):
    rows = spark.createDataFrame([("the cat and the dog", "en"), (None, "en"), ("12 !", None), ("", "en"), ("der Hund", "de")], "text string, lang string")
    model = fit_languages(rows)
    got = [r[0]["lang"] for r in rows.select(predict_language(F.col("text"), model)).collect()]
    assert got == ["en", "und", "und", "und", "de"]
    assert rows.select(predict_language(F.col("text"), fit_languages(rows.limit(0))).alias("p")).where("p.lang <> 'und'").isEmpty()


def test_languages_of_few_texts_with_many_copies(spark):
    """Made-up words: every language teaches its texts once, however often they are repeated."""
    rows = [(f"{name * 3} {name * 2}", name) for name in ("ab", "cd", "ef", "gh", "ij", "kl", "mn", "op")]
    table = spark.createDataFrame(rows, "text string, lang string")
    model = fit_languages(table.crossJoin(spark.range(500)).select("text", "lang"), texts_per_language=5)
    assert table.select("lang", predict_language(F.col("text"), model).alias("p")).where("lang <> p.lang").isEmpty()


def vectors(spark):
    """Made-up vectors with copies, ties, zeros, nulls, short ones and an id twice."""
    draw = np.random.default_rng(3)
    rows = [(i, draw.integers(-3, 4, 20).tolist()) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 430)] + [(500, [0] * 20), (501, [1, 2]), rows[9]]
    odd = [(502, None), (503, []), (504, [None] * 20), (None, rows[0][1])]
    return rows, spark.createDataFrame(rows + odd, "id long, vector array<long>")


def test_largest_products(spark):
    rows, table = vectors(spark)
    got = {tuple(r) for r in largest_products(table, table.where("id % 50 = 0 or id is null"), 5).collect()}
    unique = {i: np.array(v + [0] * (20 - len(v))) for i, v in rows}
    want = set()
    for q in (i for i in unique if i % 50 == 0):
        best = sorted((-int(unique[q] @ v), i) for i, v in unique.items() if i != q)[:5]
        want |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert got == want
    assert largest_products(table.limit(0), table).isEmpty() and largest_products(table, table.limit(0)).isEmpty()


def test_largest_products_of_repeated_ids(spark):
    """Made-up vectors: the ids with the largest products occur many times, unchanged or with others."""
    rows = [(0, [1] * 40)] + [(1, [9] * 40)] * 8 + [(2, [8 - i] * 40) for i in range(8)] + [(i, [-i] * 40) for i in range(3, 30)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    got = [tuple(r)[1:] for r in largest_products(table, table.where("id = 0"), 5).orderBy("rank").collect()]
    assert got == [(1, 1, 360), (2, 2, 320), (3, 3, -120), (4, 4, -160), (5, 5, -200)]


def test_neighbours_along_curves(spark):
    rows, table = vectors(spark)
    got = {(r["query_id"], r["vec_id"]): r["score"] for r in nearest_by_curves(table, F.col("id") % 10 == 0, share=0.3).collect()}
    unique = {i: np.array(v + [0] * (20 - len(v)), float) for i, v in rows if any(v)}
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    hits = 0
    for q in (i for i in unique if i % 10 == 0):
        best = sorted((-round(cosine(unique[q], v), 12), i) for i, v in unique.items() if i != q)[:5]
        hits += sum((q, i) in got for _, i in best)
    assert hits >= 0.9 * 5 * sum(i % 10 == 0 for i in unique)
    assert all(abs(score - cosine(unique[a], unique[b])) < 1e-12 for (a, b), score in got.items())
    assert nearest_by_curves(table.limit(0), F.lit(True)).isEmpty()


@pytest.mark.parametrize("spread", [0.01, 0.0001])
def test_neighbours_within_a_tight_cluster(spark, spread):
    """Made-up vectors, a third of them near copies of one."""
    draw = np.random.default_rng(4)
    values = draw.normal(size=(3000, 32))
    values[::3] = values[0] + spread * values[::3]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "id long, vector array<double>")
    got = {(r["query_id"], r["vec_id"]) for r in nearest_by_curves(table, F.col("id") % 60 == 0).collect()}
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    apart = lambda q: np.where(np.arange(3000) == q, 9, np.square(unit - unit[q]).sum(axis=1))
    best = {(q, int(i)) for q in range(0, 3000, 60) for i in np.argsort(apart(q))[:5]}
    assert len(got & best) >= 0.9 * len(best)


def test_neighbours_among_copies_that_occur_twice(spark):
    """Made-up vectors, ten of them equal, and every row twice."""
    values = np.random.default_rng(6).normal(size=(60, 8)).tolist()
    rows = [(i, values[max(i, 9)]) for i in range(60)] * 2
    got = nearest_by_curves(spark.createDataFrame(rows, "id long, vector array<double>"), F.col("id") == 9).orderBy("rank").collect()
    assert [(r["vec_id"], round(r["score"], 9)) for r in got] == [(i, 1) for i in range(5)]


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_pipeline_stages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, ""), name)
        assert kept.columns == corpus_pipeline.COLUMNS and 0 < kept.count() <= docs.count()
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").select("doc_id").distinct().count() == docs.count()
    none = documents(spark, []).select("doc_id", "text", "lang", F.lit("").alias("source"), F.lit(1).cast("long").alias("n_chars"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, "").isEmpty()


def test_one_row_of_each_group_of_near_copies_keeps_its_words(spark):
    """Made-up rows: one delivered twice, copies without an id, and ids used for two texts."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(80))
    rows = [(1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (2, text("c")), (3, text("c")), (3, text("d")),
            (None, text("c")), (4, text("e")), (4, text("f"))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs = stored(stage(spark, docs, ""), name)
    want = [(1, "a"), (None, "b"), (2, "c"), (3, "d"), (4, "e"), (4, "f")]
    assert Counter((r["doc_id"], r["text"]) for r in docs.collect()) == Counter((i, text(name)) for i, name in want)
