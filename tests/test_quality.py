"""Misspelt names, keys and level shifts against searches that try everything."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from casewise.operators.keys import minimal_keys
from casewise.operators.levels import level_shifts
from casewise.operators.names import suggest_names
from casewise.plans import quality
from casewise.sources.tables import read_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def suggestions(names: dict[str, int]) -> set[tuple]:
    out = set()
    for name, uses in names.items():
        near = [(-n, edits(name, other), other) for other, n in names.items() if n > uses and abs(len(name) - len(other)) <= 2]
        near = [x for x in near if x[1] <= 2]
        if near:
            n, distance, other = min(near)
            out.add((name, uses, other, -n, distance))
    return out


def test_suggestions_against_all_pairs(spark):
    # Made-up names: short ones over three letters, accents, characters beyond 16 bits, and long ones with errors in every place.
    draw = random.Random(5)
    names = {"".join(draw.choices("abé", k=draw.randint(1, 7))): draw.randint(1, 9) for _ in range(400)}
    long = "severe acute respiratory syndrome, not otherwise specified \U0001F600 " * 4
    for i in range(16):
        text = list(long)
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(text))
            text[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "\U0001F601"])
        names["".join(text)] = i
    table = spark.createDataFrame(list(names.items()), "name string, uses long")
    got = [tuple(r) for r in suggest_names(table).collect()]
    assert len(got) == len(set(got)) and set(got) == suggestions(names)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggested_disease_names(spark, data_root, folder):
    names = {}
    texts = [(r[0] or None) and r[0].split("|")[0] for r in read_table(spark, f"{data_root}/{folder}", "doctor_notes").select("diagnosis").collect()]
    for table in ("disease_counts", "staged_counts"):
        texts += [r[0] for r in read_table(spark, f"{data_root}/{folder}", table).select("disease").collect()]
    for text in texts:
        name = (text or "").lower().strip()
        if name:
            names[name] = names.get(name, 0) + 1
    assert {tuple(r) for r in quality.suggest_disease_names(spark, f"{data_root}/{folder}").collect()} == suggestions(names)


def all_keys(rows: set[tuple]) -> set[tuple[int, ...]]:
    width, found = len(next(iter(rows))), []
    for size in range(width + 1):
        for columns in itertools.combinations(range(width), size):
            if not any(set(k) <= set(columns) for k in found) and len({tuple(r[i] for i in columns) for r in rows}) == len(rows):
                found.append(columns)
    return set(found)


@pytest.mark.parametrize("sample", [0, 2000])
def test_keys_against_all_column_sets(spark, sample):
    # Made-up rows with nulls in alternate columns, which must not look alike, and repeated rows.
    draw = random.Random(sample)
    rows = [tuple(draw.choice([None, 1, 2, 3][:draw.randint(2, 4)]) for _ in range(6)) for _ in range(60)]
    table = spark.createDataFrame(rows * 2, "a int, b int, c int, d int, e int, f int")
    keys, n, empty = minimal_keys(table, sample_rows=sample)
    assert {tuple("abcdef".index(c) for c in k) for k in keys} == all_keys(set(rows)) and n == len(set(rows)) and empty == set("abcdef")
    assert minimal_keys(table.limit(0))[0] == [] and minimal_keys(table.where("false").union(table.limit(1)))[0] == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_discovered_keys(spark, data_root, folder):
    want = set()
    for name in quality.UNKEYED:
        table = read_table(spark, f"{data_root}/{folder}", name)
        rows = {tuple(r) for r in table.collect()}
        want |= {(name, tuple(table.columns[i] for i in k), len(rows), any(r[i] is None for r in rows for i in k)) for k in all_keys(rows)}
    got = quality.discover_keys(spark, f"{data_root}/{folder}").collect()
    assert {(r[0], tuple(r[1]), r[2], r[3]) for r in got} == want and len(got) == len(want)


def cheapest_split(x: list[float]) -> list[int]:
    """Every way to cut a series into runs of six months or more."""
    price = 3 * math.log(len(x)) * sum((a - b) ** 2 for a, b in zip(x, x[1:])) / (len(x) - 1) / 2

    def cost(run):
        mean = sum(run) / len(run)
        return sum((v - mean) ** 2 for v in run) + price

    def splits(start):
        if start == len(x):
            yield 0.0, []
        for end in range(start + 6, len(x) + 1):
            if end == len(x) or len(x) - end >= 6:
                first = cost(x[start:end])
                for rest, cuts in splits(end):
                    yield first + rest, [start, *cuts]
    every = list(splits(0))
    least = min(c for c, _ in every)
    return min((len(cuts), cuts) for c, cuts in every if c < least + 1e-6)[1]


def test_shifts_against_all_splits(spark):
    # Made-up series with no, one or two jumps; one that never changes; and one whose months have gaps.
    draw, rows = random.Random(2), []
    for i in range(12):
        length, jumps = draw.randint(36, 40), sorted(draw.sample(range(6, 36), i % 3))
        months = [(2020 + (m + i) // 12, (m + i) % 12 + 1) for m in range(length + 9 * (i == 5)) if i != 5 or m not in range(10, 19)]
        rows.append((i, [(y, m, 7 if i == 0 else draw.randint(0, 9) + 6 * sum(n >= j for j in jumps)) for n, (y, m) in enumerate(months)]))
    got = {}
    for r in level_shifts(spark.createDataFrame(rows, "id int, months array<struct<year:int,month_num:int,cases:long>>"), ["id"]).collect():
        got.setdefault(r["id"], []).append(tuple(r)[1:])
    for i, months in rows:
        mean = lambda values: sum(values) / len(values)
        x = [c - mean([d for _, n, d in months if n == m]) + mean([d for *_, d in months]) for _, m, c in months]
        cuts = cheapest_split(x)
        levels = [mean(x[a:b]) for a, b in zip(cuts, [*cuts[1:], len(x)])]
        want = [(*months[at][:2], a, b) for at, a, b in zip(cuts[1:], levels, levels[1:])]
        assert len(got.get(i, [])) == len(want) and all(g == pytest.approx(w) for g, w in zip(got.get(i, []), want))
    assert len(got) > 4 and 0 not in got


def test_series_of_level_shifts_are_filled_and_long(spark, sf001):
    shifts = quality.find_level_shifts(spark, sf001)
    months = read_table(spark, sf001, "disease_counts").groupBy("clinic_id").agg(F.count_distinct("year", "month_num").alias("n"))
    assert 0 < shifts.count() and shifts.join(months.where("n < 36"), "clinic_id").isEmpty()
