"""Every report over whole tables, column by column, against a plain version of what it states."""

import hashlib
import os
import random
import re
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
import tokenizers
import xxhash

import corpus_pipeline
from casewise.llm import byte_dedup, chat, curve_search, exact_search, language, packing, passage_dedup, pieces, simhash, token_files
from tests.llm.texts import made_up_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
sha = lambda data: hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents with unique ids, one of them so long that operators take it in parts, with a shared passage where they meet."""
    draw, rows = random.Random(8), dict(enumerate(t for _, t in made_up_texts()))
    words = [str(draw.randrange(10**6)) for _ in range(1_060_000)]
    words[1_048_556:1_048_596] = words[100:140]
    return rows | {1000: " ".join(words)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("tables")
    rows = spark.createDataFrame([(i, t, "en" if i % 2 else "de") for i, t in texts.items() if i < 1000], "doc_id long, text string, lang string")
    long = path / "long.txt"
    long.write_text(texts[1000])
    rows.union(spark.read.text(str(long)).selectExpr("1000L", "value", "'en'")).write.parquet(f"{path}/documents.parquet")
    draw = np.random.default_rng(1)
    vectors = [(i, draw.normal(size=16).tolist()) for i in range(300)] + [(300, None), (350, [float("nan")] * 16), (400, [None] * 16)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def rows_of(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def covered(units: list, window: int, everything: dict) -> np.ndarray:
    """Units inside a window that starts in more than one place."""
    marks = np.zeros(len(units) + 1, dtype=int)
    for i in range(len(units) - window + 1):
        if everything[hash(bytes(units[i:i + window]) if isinstance(units, bytes) else tuple(units[i:i + window]))] > 1:
            marks[i] += 1
            marks[i + window] -= 1
    return np.cumsum(marks)[:-1] > 0


def windows(all_units, window: int) -> dict:
    found = defaultdict(int)
    for units in all_units:
        for i in range(len(units) - window + 1):
            found[hash(bytes(units[i:i + window]) if isinstance(units, bytes) else tuple(units[i:i + window]))] += 1
    return found


def test_repeated_bytes(spark, folder, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    everything, want = windows(data.values(), 400), set()
    for i, own in data.items():
        gone = covered(own, 400, everything)
        spans = int(np.sum(np.diff(np.append(0, gone.astype(int))) == 1))
        want.add((i, len(own), int(gone.sum()), spans, sha(np.frombuffer(own, np.uint8)[~gone].tobytes())))
    assert rows_of(byte_dedup.repeated_bytes_report(spark, folder)) == want


def test_repeated_passages(spark, folder, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    everything, want = windows(words.values(), 35), set()
    for i, own in words.items():
        gone = covered(own, 35, everything)
        want.add((i, len(own), int(gone.sum()), sha(" ".join(w for w, g in zip(own, gone) if not g).encode())))
    assert next(r for r in want if r[0] == 1000)[2] >= 80
    assert rows_of(passage_dedup.repeated_passages_report(spark, folder)) == want


def test_near_copies(spark, folder, texts):
    prints = {}
    for i, t in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[a:a + 3]).encode(), seed=42) for a in range(max(1, len(words) - 2))] if words else []
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0) if words else np.zeros(64)
        prints[i] = int("".join(str(int(2 * b > len(hashes))) for b in bits), 2)
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert rows_of(simhash.near_duplicates_report(spark, folder)) == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}


def test_token_reports(spark, folder, texts):
    encoder, start, want, ids = tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"), 0, set(), {}
    for i, t in sorted(texts.items()):
        ids[i] = encoder.encode(t or "", add_special_tokens=False).ids
        own = np.array([*ids[i], 0], dtype="<u4")
        want.add((i, start, len(own), crc32(own.tobytes())))
        start += len(own)
    assert rows_of(token_files.token_files_report(spark, folder)) == want
    places, found = defaultdict(list), defaultdict(list)
    for doc, piece, begin, length, check, sequence, offset in rows_of(packing.packing_report(spark, folder)):
        places[sequence].append((offset, length))
        found[doc].append((piece, begin, length, check))
    for used in places.values():
        ends = np.cumsum([0] + [length for _, length in sorted(used)])
        assert [offset for offset, _ in sorted(used)] == ends[:-1].tolist() and ends[-1] <= 1024
    for i, t in ids.items():
        own, cuts = np.array([*t, 2], dtype="<u4"), sorted(found[i])
        assert [c[0] for c in cuts] == list(range(-(-len(own) // 1024))) and all(c[2] == 1024 for c in cuts[1:])
        assert [(b, n, crc32(own[b:b + n].tobytes())) for _, b, n, _ in cuts] == [c[1:] for c in cuts] and sum(c[2] for c in cuts) == len(own)


def test_piece_report(spark, folder, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    for r in pieces.pieces_report(spark, folder).where("doc_id < 1000").collect():
        ids = model.encode(texts[r["doc_id"]] or "")
        assert (r["n_tokens"], r["ids"], r["decoded_sha256"]) == (len(ids), ids, sha(model.decode(ids).encode()))


def test_language_report(spark, folder, texts):
    found = rows_of(language.languages_report(spark, folder))
    assert {(i, held) for i, held, *_ in found} == {(i, crc32(str(i).encode()) % 5 == 0) for i in texts}
    assert all((lang in ("en", "de")) == bool(re.search(r"[^\W\d_]", texts[i] or "")) and 0 <= score <= 1 for i, _, lang, score in found)


def test_vector_reports(spark, folder):
    rows = {r["vec_id"]: np.array(r["embedding"], float) for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 300").collect()}
    whole = {i: np.floor(v * 256).astype(int) for i, v in rows.items()}
    best = lambda score, q: sorted((-score(q, i), i) for i in rows if i != q)[:5]
    product, cosine = (lambda a, b: int(whole[a] @ whole[b])), (lambda a, b: float(rows[a] @ rows[b] / np.linalg.norm(rows[a]) / np.linalg.norm(rows[b])))
    want = {(q, n + 1, i, -s) for q in range(0, 300, 50) for n, (s, i) in enumerate(best(product, q))}
    assert rows_of(exact_search.embedding_products_report(spark, folder)) == want
    found = rows_of(curve_search.embedding_neighbours_report(spark, folder))
    assert all(score == pytest.approx(cosine(q, i), abs=1e-12) for q, _, i, score in found) and len(found) == 30
    assert len({(q, i) for q, _, i, _ in found} & {(q, i) for q in range(0, 300, 50) for _, i in best(cosine, q)}) >= 27


def test_conversation_report(spark):
    # Made-up turns, with control strings, nulls and an unusual order.
    turns = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "é \\ <s>"), (2, 0, "user", None), (2, 1, "assistant", ""), (3, 5, "assistant", "a\nb"), (3, 6, "assistant", "c")]
    got = rows_of(chat.conversations_report(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).drop("formatted_chars"))
    want = set()
    for conv in (1, 2, 3):
        own = [(role, text or "") for c, _, role, text in sorted(turns, key=lambda t: t[:2]) if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        want.add((conv, len(own), sha("".join(f"{r}\n{t}\n" for r, t in own).encode()), len(learned), sha(learned.encode())))
    assert got == want


def test_whole_pipeline(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    ids = {r["doc_id"] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id").collect()}
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert kept < ids and len(kept) > len(ids) / 2 and packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()
