"""SentencePiece encoding and decoding by matching the whole vocabulary against a batch at once.

The distinct words of a batch are laid end to end and their suffixes sorted.
A binary search per piece then gives all places where the piece occurs.  These
occurrences are edges over the text; sorted by position, they are relaxed: in
each word the best-ranked edge that spans exactly two symbols joins them, until
no edge is left.  That is the order in which byte-pair merges are defined, so
the result equals the model's.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from casewise.llm.arrays import flat_bytes, gather
from casewise.llm.storage import stored
from casewise.llm.suffix_sort import sort_suffixes
from casewise.llm.tokens import WordEncoder, text_parts

PIECE_BPE = "piece_bpe_32k.model"
SPACE = "▁"
NONE = np.iinfo(np.int64).max


@dataclass
class Vocabulary:
    """Pieces of a byte-pair model as bytes with plain spaces.

    ``rank`` orders merges, best first.  ``alone`` marks pieces whose merge
    can make a better-ranked merge possible next to it.  ``raw`` is what each
    id stands for in decoded text, and ``bytes_from`` the id of byte 0.
    """

    pieces: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray
    rank: np.ndarray
    alone: np.ndarray
    raw: list[bytes]
    bytes_from: int

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        model = SentencePieceProcessor(model_file=path)
        everything = range(model.get_piece_size())
        names = [model.id_to_piece(i).replace(SPACE, " ") for i in everything]
        special = [model.is_control(i) or model.is_unknown(i) for i in everything]
        raw = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i)
               else bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.encode() for i, name in zip(everything, names)]
        score = {names[i]: model.get_score(i) for i in everything if not special[i] and not model.is_byte(i)}
        order = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        uses = Counter(score.values())
        alone = {name for name in score if uses[score[name]] > 1}
        for name in score:
            for cut in range(1, len(name)):
                halves = name[:cut], name[cut:]
                if all(h in score for h in halves):
                    alone.update(h for h in halves if score[h] <= score[name])
        ids = sorted((i for i in everything if names[i] in score and not special[i] and not model.is_byte(i)), key=lambda i: raw[i])
        return cls(np.array([raw[i] for i in ids]), np.array([len(raw[i]) for i in ids]), np.array(ids),
                   np.array([order[score[names[i]]] for i in ids]), np.array([names[i] in alone for i in ids]), raw,
                   next(i for i in everything if model.is_byte(i)))


def find_pieces(text: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """All occurrences of all pieces, by position: where each begins, and which piece it is."""
    depth = int(vocabulary.sizes.max()) + 1
    order, _ = sort_suffixes(text, starts, depth)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, depth)[order]).view(f"S{depth}").ravel()
    first = np.searchsorted(suffixes, vocabulary.pieces.astype(f"S{depth}"))
    last = np.searchsorted(suffixes, np.char.add(vocabulary.pieces, b"\xff").astype(f"S{depth}"))
    begin, _ = gather(order, first, last - first)
    piece = np.repeat(np.arange(len(first)), last - first)
    by = np.argsort(begin, kind="stable")
    return begin[by], piece[by]


def relax(begin: np.ndarray, piece: np.ndarray, word: np.ndarray, edge: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Merge symbols along the edges; ``edge`` marks symbol starts and is updated.  Returns the piece at each start, or -1."""
    at = np.full(len(edge), -1)
    end = begin + vocabulary.sizes[piece]
    reach = 4 * int(vocabulary.sizes.max())
    symbols = np.cumsum(edge)
    single = symbols[end - 1] == symbols[begin]
    at[begin[single]] = piece[single]
    begin, end, piece, word = (x[~single] for x in (begin, end, piece, word))
    while len(begin):
        inner = symbols[end - 1] - symbols[begin]
        ready = inner == 1
        rank = np.where(ready, vocabulary.rank[piece], NONE)
        heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(word))))
        chosen = np.flatnonzero(ready & (rank == best))
        b, e, w = begin[chosen], end[chosen], word[chosen]
        same = np.append(False, w[1:] == w[:-1])
        crowded = same & np.append(False, b[1:] - b[:-1] < reach) & vocabulary.alone[piece[chosen]]
        chain = same & np.append(False, b[1:] < e[:-1])
        place = np.arange(len(b))
        chosen = chosen[~crowded & ((place - np.maximum.accumulate(np.where(chain, 0, place))) % 2 == 0)]
        b = begin[chosen]
        edge[np.flatnonzero(edge)[symbols[b]]] = False
        at[b] = piece[chosen]
        symbols = np.cumsum(edge)
        keep = (best != NONE) & edge[begin] & edge[end] & (symbols[end - 1] > symbols[begin])
        begin, end, piece, word = begin[keep], end[keep], piece[keep], word[keep]
    return at


class PieceEncoder(WordEncoder):
    """Encodes with a SentencePiece byte-pair model that keeps all white space and puts a space before the text."""

    whole = "^ |  "
    before_text = " "

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [self.encode_part(words.slice(at, 30_000)) for at in range(0, len(words), 30_000)]
        return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2

    def encode_part(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        vocabulary = self.vocabulary
        data, offsets = flat_bytes(pc.binary_join_element_wise(words, *pa.array(["", "\0"], words.type)))
        edge = np.append((data & 0xC0) != 0x80, True)
        last = offsets[1:] - 1
        starts = np.flatnonzero(edge[:-1])
        starts = starts[~np.isin(starts, last)]
        begin, piece = find_pieces(data, starts, vocabulary)
        at = relax(begin, piece, np.searchsorted(offsets, begin, side="right"), edge, vocabulary)
        symbols = np.flatnonzero(edge)
        sizes = np.diff(symbols)
        symbols = symbols[:-1]
        real = ~np.isin(symbols, last)
        symbols, sizes = symbols[real], sizes[real]
        known = at[symbols] >= 0
        number = np.where(known, 1, sizes)
        ids, begins = gather(data.astype(np.int64) + vocabulary.bytes_from, symbols, number)
        ids[begins[:-1][known]] = vocabulary.ids[at[symbols[known]]]
        lengths = np.bincount(np.searchsorted(offsets, symbols, side="right") - 1, weights=number, minlength=len(words))
        return ids, lengths.astype(np.int64)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` of every text, equal to those of the SentencePiece library.

    A null or empty text has no ids.  A character without a piece becomes the
    ids of its bytes.  Repeated rows are encoded each; other columns are not
    read.
    """
    vocabulary = Vocabulary.read(model_path)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(vocabulary)
        for batch in batches:
            for i, texts in text_parts(batch["text"]):
                ids, offsets = encoder.encode(texts)
                yield pa.record_batch({"id": batch["id"].slice(i, len(texts)),
                                       "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_pieces(ids: F.Column, model_path: str) -> F.Column:
    """The text that a column of id lists stands for; a null list stays null."""
    raw = Vocabulary.read(model_path).raw

    def work(lists: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(pa.array(raw, pa.binary()))
        texts = []
        for own in lists:
            at = own.values.to_numpy() if own.is_valid else np.zeros(0, np.int64)
            text = gather(data, offsets[at], offsets[at + 1] - offsets[at])[0].tobytes().decode("utf-8", "replace")
            texts.append(text[1:] if text.startswith(" ") else text)
        return pa.array(texts, pa.string(), mask=~np.asarray(lists.is_valid()))
    return F.arrow_udf(work, "string")(ids)


def pieces_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids of every document, and a digest of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_BPE)
    encoded = stored(encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), path), "piece-ids", "zstd")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          F.sha2(decode_pieces(F.col("ids"), path), 256).alias("decoded_sha256"))
