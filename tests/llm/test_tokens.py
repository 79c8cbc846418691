"""Encoders against their libraries, token files and conversations as round trips, packing by its rules."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from casewise.llm import chat
from casewise.llm.packing import pack_documents, plan_sequences
from casewise.llm.pieces import PIECE_BPE, PieceEncoder, Vocabulary, decode_pieces, encode_pieces
from casewise.llm.token_files import code_ids, decode_ids, read_token_files, write_token_files
from casewise.llm.tokens import BatchEncoder, tokenizer_json
from tests.compare import normalized
from tests.llm.texts import documents, made_up_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_BPE)
BYTE_LEVEL = Tokenizer.from_str(tokenizer_json())
encode = lambda text: BYTE_LEVEL.encode(text or "", add_special_tokens=False).ids
ENCODERS = {"bytes": (BatchEncoder(tokenizer_json()), encode),
            "pieces": (PieceEncoder(Vocabulary.read(MODEL)), SentencePieceProcessor(model_file=MODEL).encode)}


@pytest.mark.parametrize("name", ENCODERS)
@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.text(), st.text("ationgh \n.'1é"), st.sampled_from(["  a  b ", "ingionion" * 9, " ", "a \n b", "<|endoftext|> x"]))))
def test_encoders_equal_their_libraries(name, texts):
    encoder, library = ENCODERS[name]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [library(t) for t in texts]


@given(st.lists(st.integers(0, 70_000)))
def test_coded_ids_come_back(ids):
    ids = np.array(ids, dtype=np.uint32)
    assert decode_ids(*code_ids(ids), len(ids)).tolist() == ids.tolist()


def test_pieces_decode_to_the_text(spark):
    encoded = encode_pieces(documents(spark), MODEL)
    got = encoded.select("doc_id", decode_pieces(F.col("ids"), MODEL)).collect()
    assert normalized(got) == normalized([(i, t or "") for i, t in made_up_texts()])


def test_token_files(spark, tmp_path):
    write_token_files(documents(spark), str(tmp_path / "ids"))
    rows = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == sorted((i for i, _ in made_up_texts()), key=lambda i: (i is not None, i))
    ids = [np.frombuffer(r["ids"], "<u4").tolist() for r in rows]
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert sorted(ids) == sorted(encode(t) + [0] for _, t in made_up_texts())
    write_token_files(documents(spark, []), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()


def test_packing(spark):
    packed = pack_documents(documents(spark), size=128).toPandas().sort_values(["sequence_id", "offset"])
    before = packed.groupby("sequence_id")["length"].cumsum() - packed["length"]
    assert (before == packed["offset"]).all() and packed.groupby("sequence_id")["length"].sum().max() <= 128
    assert packed.loc[packed["piece"] > 0, "length"].eq(128).all()
    assert packed["sequence_id"].nunique() <= packed["length"].sum() / 128 * 1.02 + 1
    ids = [encode(t) + [2] for _, t in made_up_texts()]
    assert packed["length"].sum() == sum(map(len, ids))
    ten = packed[packed["doc_id"] == 15].sort_values("piece")
    assert np.frombuffer(b"".join(ten["ids"]), "<u4").tolist() == ids[15]
    assert pack_documents(documents(spark, [])).isEmpty()


@given(st.lists(st.integers(0, 30), min_size=33, max_size=33))
def test_every_piece_has_its_own_place(counts):
    counts = np.array([0, *counts[1:]])
    used = set()
    plan = plan_sequences(counts, 32)
    for n in range(1, 33):
        rows = plan[plan[:, 0] == n]
        for (_, number, sequence, offset), end in zip(rows, [*rows[1:, 1], counts[n]]):
            used |= {(sequence + i, offset + k) for i in range(end - number) for k in range(n)}
    assert len(used) == (counts * np.arange(33)).sum() and max((k for _, k in used), default=0) < 32


@given(st.text("<[|/\\turnsayoverINST>]"))
def test_control_strings_are_escaped_reversibly(text):
    for shown in (text, "<|turn|>" + text, text + "[INST]"):
        assert chat.unescape(chat.escape(shown)) == shown
        assert not any(c in chat.escape(shown) for c in chat.CONTROL)


def test_conversations_come_back(spark):
    # Made-up turns: nulls, repeated and tied ones, and texts that hold control strings.
    turns = [(1, 0, "user", "hi </s>[INST]"), (1, 1, "assistant", "<|over|> yes\\"), (1, 1, "assistant", "<|over|> yes\\"),
             (2, None, None, None), (2, 3, "assistant", ""), (2, 2, "system", " ü\n"), (None, 0, "user", "x")]
    rows = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn int, role string, text string, ids int")
    made = chat.format_conversations(rows)
    got = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["learned"]) for r in chat.read_conversations(made).collect()}
    assert got == {1: ([("user", "hi </s>[INST]")] + 2 * [("assistant", "<|over|> yes\\")], 2 * "<|over|> yes\\"),
                   2: ([("", ""), ("system", " ü\n"), ("assistant", "")], ""), None: ([("user", "x")], "")}
    assert chat.format_conversations(rows.limit(0)).isEmpty()
