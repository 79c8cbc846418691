"""Repeated bytes, repeated passages and near copies against plain versions that look at every pair or window."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from casewise.llm.byte_dedup import remove_repeated_bytes
from casewise.llm.components import connected_components
from casewise.llm.passage_dedup import remove_repeated_passages, repeated_factors
from casewise.llm.simhash import TILE, block_masks, near_duplicates, near_links
from casewise.llm.suffix_sort import repeated_strings, sort_suffixes
from casewise.llm.windows import repeated_windows
from tests.compare import normalized
from tests.llm.texts import documents, made_up_texts


def cut_plainly(texts, window):
    """What is left of each sequence without the windows that start more than once."""
    starts = Counter(tuple(t[i:i + window]) for t in texts for i in range(len(t) - window + 1))
    for t in texts:
        keep = [True] * len(t)
        for i in range(len(t) - window + 1):
            if starts[tuple(t[i:i + window])] > 1:
                keep[i:i + window] = [False] * window
        yield [x for x, k in zip(t, keep) if k]


@pytest.mark.parametrize("depth", [8, 50, 100])
def test_suffixes_are_sorted(depth):
    draw = np.random.default_rng(depth)
    text = draw.integers(97, 99, 700).astype(np.uint8)
    text[300:450] = text[20:170]
    starts = np.arange(700 - depth)
    order, again = sort_suffixes(text, starts, depth)
    strings = [text[i:i + depth].tobytes() for i in order]
    assert strings == sorted(text[i:i + depth].tobytes() for i in starts)
    assert again.tolist() == [n > 1 for n in map(Counter(strings).get, strings)]


@pytest.mark.parametrize("seed", range(40))
def test_factors_find_every_repeated_passage(seed):
    draw = np.random.default_rng(seed)
    lengths, window = draw.integers(0, 40, draw.integers(1, 8)), int(draw.integers(1, 9))
    offsets = np.append(0, np.cumsum(lengths))
    block = draw.integers(1, 2 + seed % 4, offsets[-1]).astype(np.uint64)
    block[len(block) // 2:len(block) // 2 * 2] = block[:len(block) // 2]
    windows = [block[i:i + window].tobytes() if i + window <= end else None
               for begin, end in zip(offsets[:-1], offsets[1:]) for i in range(begin, end)]
    seen = Counter(windows)
    assert repeated_factors(block, offsets, window).tolist() == [w is not None and seen[w] > 1 for w in windows]


def test_repeated_bytes(spark):
    got = remove_repeated_bytes(documents(spark), length=100).select("doc_id", "n_bytes", "kept").collect()
    texts = [(t or "").encode() for _, t in made_up_texts()]
    want = [(i, len(t), bytearray(k)) for (i, _), t, k in zip(made_up_texts(), texts, cut_plainly(texts, 100))]
    assert normalized(got) == normalized(want)


def test_repeated_passages(spark):
    got = remove_repeated_passages(documents(spark), length=20)
    assert got.columns[:4] == ["doc_id", "text", "id", "key"] and got.columns[-3:] == ["n_words", "kept", "spans"]
    words = [re.findall("[^\x20\x09-\x0D]+", t or "") for _, t in made_up_texts()]
    want = [(i, len(w), " ".join(k)) for (i, _), w, k in zip(made_up_texts(), words, cut_plainly(words, 20))]
    assert normalized(got.select("doc_id", "n_words", "kept").collect()) == normalized(want)


@pytest.mark.parametrize("words,window,matcher", [(False, 100, repeated_strings), (True, 20, repeated_factors)])
def test_crowded_anchors_change_nothing(spark, words, window, matcher):
    rows = documents(spark, made_up_texts() + [made_up_texts()[10]] * 5).select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"), "text")
    covered = lambda most: {(r["id"], r["digest"]): {i for run in r["runs"] for i in range(run["first"], run["last"])}
                            for r in repeated_windows(rows, window, words, matcher, most).collect()}
    assert covered(5000) == covered(1)


def test_near_copies(spark):
    got = near_duplicates(documents(spark)).collect()
    prints = []
    for i, text in made_up_texts():
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    ids = [i for i, _ in made_up_texts()]
    first = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    want = [(i, p - (1 << 64) if p >> 63 else p, first[g]) for i, p, g in zip(ids, prints, group)]
    assert normalized(got) == normalized(want)


def test_links_within_a_group_of_several_tiles(spark):
    """Fingerprints that differ in the lowest bits only share most blocks; all must end in one component."""
    n = TILE + 500
    links = near_links(spark.range(n).select(F.col("id").alias("fingerprint")), 3)
    assert links.count() < 40 * n
    roots = connected_components(links)
    assert roots.count() == n and roots.where("root <> 0").isEmpty()
    assert len(block_masks(3)) == 10


def test_components_of_chains_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 99), (5, 5), (7, None), (200, 200), (0, 1)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_empty_tables(spark):
    none = documents(spark, [])
    assert remove_repeated_bytes(none).isEmpty() and remove_repeated_passages(none).isEmpty() and near_duplicates(none).isEmpty()
