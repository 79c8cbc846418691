"""Turn raw documents into packed training sequences.

Four stages, each working on everything the one before it kept: drop texts in
no known language, keep one of each group of near copies, cut passages that
repeat across the corpus, and pack what is left into sequences of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.language import UNKNOWN, fit_languages, predict_language
from casewise.llm.packing import pack_documents
from casewise.llm.passage_dedup import remove_repeated_passages
from casewise.llm.simhash import near_duplicates
from casewise.llm.storage import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_SHARE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts of which at least ``LEAST_SHARE`` of all n-grams belong to one of the labelled languages.

    Null texts and texts without a letter go.
    """
    found = docs.select(*COLUMNS, predict_language(F.col("text"), fit_languages(docs)).alias("found"))
    return found.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= LEAST_SHARE)).select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, rows without an id last.

    Of several texts under that id the one with the smallest digest stays, and
    of identical rows exactly one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*COLUMNS).alias("digest"))
    docs = docs.select(*COLUMNS, row.alias("row"))
    first = near_duplicates(docs, words=3, distance=3, id_col="row").select(F.col("component_id").alias("row")).distinct()
    return docs.dropDuplicates(["row"]).join(first, "row", "left_semi").select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 35 and more words that occur elsewhere; documents without one keep their text unchanged."""
    cut = remove_repeated_passages(docs.select(*COLUMNS), length=35)
    changed = F.size("spans") > 0
    return cut.withColumns({
        "text": F.when(changed, F.col("kept")).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.char_length("kept").cast("long")).otherwise(F.col("n_chars"))}).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 1024."""
    return pack_documents(docs, size=1024)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
