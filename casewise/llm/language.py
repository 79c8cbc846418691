"""Language identification with one Bloom filter whose slots hold a bit for every language.

The filter is sliced by bits: looking up an n-gram reads a few slots and ANDs
them, and the bits left are all languages whose frequent n-grams include it.
Counting those bits over a text gives each language's share of its n-grams;
the share expected from false positives is taken off before they are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.llm.arrays import flat_bytes, parts
from casewise.llm.storage import stored

PART = 1 << 20
SLOTS = 1 << 18
DRAWS = 1 << 40
HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)
UNKNOWN = "und"


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all 4-byte strings of each text, other bytes than letters read as spaces, and their offsets.

    Each text is followed by three spaces, so a text of one letter has n-grams too.
    """
    n = len(offsets) - 1
    spaced = np.full(len(data) + 3 * n + 3, 32, dtype=np.uint8)
    spaced[3 + np.arange(len(data)) + np.repeat(3 * np.arange(n), np.diff(offsets))] = LETTERS[data]
    wide = spaced.astype(np.uint32)
    codes = (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]
    return codes, offsets + 3 * np.arange(n + 1)


def slots(codes: np.ndarray) -> Iterator[np.ndarray]:
    for h in HASHES:
        yield ((codes.astype(np.uint64) + np.uint64(1)) * h >> np.uint64(46)).astype(np.int64)


@dataclass
class LanguageFilter:
    """Languages, most frequent first; per 64 of them, the slots; per language, its false-positive rate."""

    languages: list[str]
    planes: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        planes = np.zeros((max(1, -(-len(grams) // 64)), SLOTS), dtype=np.uint64)
        for i, codes in enumerate(grams.values()):
            for at in slots(codes):
                planes[i // 64][at] |= np.uint64(1 << i % 64)
        filled = [((planes[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(grams))]
        return cls(list(grams), planes, np.array(filled) ** len(HASHES))

    def shares(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and language, the share of n-grams that the language contains, free of false positives."""
        at = list(slots(codes))
        real = codes != 0x20202020
        total = np.maximum(1, np.add.reduceat(real, offsets[:-1], dtype=np.int64))
        found = np.zeros((len(offsets) - 1, len(self.languages)))
        for p, plane in enumerate(self.planes):
            masks = np.where(real, plane[at[0]] & plane[at[1]] & plane[at[2]], np.uint64(0))
            for i in range(64 * p, min(64 * p + 64, len(self.languages))):
                hits = np.add.reduceat((masks >> np.uint64(i % 64)) & np.uint64(1), offsets[:-1])
                found[:, i] = (hits / total - self.chance[i]) / (1 - self.chance[i])
        return np.clip(found, 0, 1)


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (lang, text) to the n-grams of each language with their number."""
    for batch in batches:
        langs = batch["lang"].to_pylist()
        for lang in sorted(set(langs)):
            data, offsets = flat_bytes(batch["text"].filter(pa.array([x == lang for x in langs])))
            for i, j in parts(offsets, PART):
                codes, n = np.unique(ngrams(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])[0], return_counts=True)
                yield pa.record_batch({"lang": pa.array([lang] * len(codes)), "gram": pa.array(codes.astype(np.int64)), "n": pa.array(n)})


def fit_languages(labelled: DataFrame, texts_per_language: int = 2000, grams_per_language: int = 5000) -> LanguageFilter:
    """Learn the filter from ``text`` and ``lang`` of a sample of labelled rows.

    About ``texts_per_language`` different texts of each language are used,
    chosen by a hash of the text, and each counts once, so neither more data
    nor more copies make the fit slower.  A language
    keeps the most frequent n-grams among those that it uses at least half as
    often as any other language does.  Rows with a null in either column
    teach nothing; without any labelled row no language is known.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    digest = F.xxhash64("text")
    counted = (labelled.groupBy("lang", digest.alias("digest")).agg(F.count("*").alias("n"))
               .groupBy("lang").agg(F.sum("n").alias("n"), F.count("*").alias("texts")).collect())
    if not counted:
        return LanguageFilter.build({})
    sizes = {r["lang"]: r["n"] for r in counted}
    rate = F.create_map(*(F.lit(x) for r in counted for x in (r["lang"], min(1.0, texts_per_language / r["texts"]))))
    chosen = labelled.where(F.pmod(digest, F.lit(DRAWS)) < F.element_at(rate, F.col("lang")) * DRAWS).distinct()
    grams = stored(chosen.select(F.col("lang"), F.lower("text").alias("text"))
                   .mapInArrow(count_ngrams, "lang string, gram long, n long").where(f"gram <> {0x20202020}")
                   .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "ngrams")
    rates = grams.join(grams.groupBy("lang").agg(F.sum("n").alias("all")), "lang").withColumn("rate", F.col("n") / F.col("all"))
    common = F.col("rate") >= 0.5 * F.max("rate").over(Window.partitionBy("gram"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("rate"), "gram"))
    kept = (rates.withColumn("common", common).where("common").withColumn("place", first).where(F.col("place") <= grams_per_language)
            .select("lang", "gram").toPandas())
    order = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    return LanguageFilter.build({lang: kept.loc[kept["lang"] == lang, "gram"].to_numpy(np.uint32) for lang in order})


def predict_language(text: Column, model: LanguageFilter) -> Column:
    """Struct of ``lang`` and ``score``: the language with the largest share of the text's n-grams, and that share.

    A null text, one without a letter, and any text under a model without
    languages get ``und`` and 0.  Equal shares go to the language with more
    labelled rows.
    """
    def work(texts: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(texts)
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for i, j in parts(offsets, PART):
            shares = model.shares(*ngrams(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]))
            best.append(shares.argmax(axis=1))
            score.append(shares.max(axis=1))
        return pa.StructArray.from_arrays(
            [pa.array(np.array(model.languages, dtype=object)[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score))],
            ["lang", "score"])
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)),
                  F.arrow_udf(work, "struct<lang:string,score:double>")(F.lower(text))).otherwise(unknown)


def held_out(id_col: str) -> Column:
    """Whether a row belongs to the fifth of all ids that the model may not learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def languages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that has not seen the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out("doc_id")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), predict_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
