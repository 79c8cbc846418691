"""Find every minimal set of columns that identifies a row.

Two rows that agree in some columns rule out every key within those columns.
So a key holds, for each pair of rows, a column in which they differ.  The
smallest sets that do so for all pairs known so far are tested on all rows at
once; each that fails gives a new pair, until none fails.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.session import cut_lineage

Columns = frozenset[int]


def smallest_hitting(groups: Iterable[Columns]) -> set[Columns]:
    """The minimal sets that share a member with every one of ``groups``."""
    found = {frozenset()}
    for group in groups:
        extended = {s if s & group else s | {c} for s in found for c in (group if not s & group else [None])}
        found = {s for s in extended if not any(other < s for other in extended)}
    return found


def _differences_in_sample(sample: list[tuple], candidates: set[Columns]) -> set[Columns]:
    """For candidates that are no key of the sample, in which columns two of its rows differ."""
    found = set()
    for candidate in candidates:
        seen: dict[tuple, tuple] = {}
        for row in sample:
            other = seen.setdefault(tuple(row[i] for i in sorted(candidate)), row)
            if other is not row:
                found.add(frozenset(i for i, (a, b) in enumerate(zip(row, other)) if a != b))
                break
    return found


def _hashes(rows: DataFrame, candidates: list[Columns], seed: int) -> Column:
    """One row per candidate with its position and the hash of its values; nulls differ from all else."""
    def value(candidate: Columns) -> Column:
        parts = [p for i in sorted(candidate) for p in (F.col(rows.columns[i]), F.col(rows.columns[i]).isNull())]
        return F.xxhash64(F.lit(seed), *parts)
    return F.inline(F.array(*[F.struct(F.lit(n).alias("candidate"), value(c).alias("hash")) for n, c in enumerate(candidates)]))


def _differences(rows: DataFrame, candidates: list[Columns], seed: int) -> dict[Columns, set[Columns]]:
    """For candidates whose hashes repeat, in which columns some rows with equal hashes differ."""
    repeated = (rows.select(_hashes(rows, candidates, seed)).groupBy("candidate", "hash").agg(F.count("*").alias("n")).where("n > 1")
                .groupBy("candidate").agg(F.array_distinct(F.array(F.min("hash"), F.max("hash"))).alias("hashes")).collect())
    if not repeated:
        return {}
    failed = [candidates[r["candidate"]] for r in repeated]
    wanted = F.array(*[F.array(*[F.lit(h) for h in r["hashes"]]) for r in repeated])
    row = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(rows.columns)])
    pairs = (rows.select(row.alias("row"), _hashes(rows, failed, seed)).where(F.array_contains(F.get(wanted, "candidate"), F.col("hash")))
             .groupBy("candidate", "hash").agg(F.min("row").alias("a"), F.max("row").alias("b"))
             .select("candidate", F.array(*[~F.col(f"a.c{i}").eqNullSafe(F.col(f"b.c{i}")) for i in range(len(rows.columns))]).alias("differ")))
    found: dict[Columns, set[Columns]] = {c: set() for c in failed}
    for r in pairs.collect():
        found[failed[r["candidate"]]].add(frozenset(i for i, differs in enumerate(r["differ"]) if differs))
    return found


def minimal_keys(table: DataFrame, sample_rows: int = 2000) -> tuple[list[list[str]], int, set[str]]:
    """All minimal keys of a table's distinct rows, the number of these rows, and the columns with nulls.

    Values are compared exactly and null equals null.  A few rows are searched
    first, which only saves passes over the table: every key is confirmed on
    all rows.  A table with fewer than two distinct rows has no keys.  What
    reaches the driver is two rows' worth of differing columns per failed candidate.
    """
    rows = cut_lineage(table.distinct())
    counts = rows.agg(F.count("*"), *[F.count_if(F.col(c).isNull()) for c in rows.columns]).first()
    empty = {c for c, n in zip(rows.columns, counts[1:]) if n}
    if counts[0] < 2:
        return [], counts[0], empty
    differences: set[Columns] = {frozenset(range(len(rows.columns)))}
    sample = [tuple(r) for r in rows.limit(sample_rows).collect()]
    while new := _differences_in_sample(sample, smallest_hitting(differences)) - differences:
        differences |= new
    keys: set[Columns] = set()
    seed = 0
    while open_ := sorted(smallest_hitting(differences) - keys, key=sorted):
        failed = _differences(rows, open_, seed)
        keys |= set(open_) - set(failed)
        # Rows that differ within a candidate only share its hash; another seed tells them apart.
        differences |= {d for candidate, found in failed.items() for d in found if not d & candidate}
        seed += 1
    return [[rows.columns[i] for i in sorted(k)] for k in sorted(smallest_hitting(differences), key=sorted)], counts[0], empty
