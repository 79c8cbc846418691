"""Format conversations as token ids with a loss mask.

Every role and text is encoded by itself and the turn markers are spliced in
as reserved ids, so no text can turn into a marker.  The formatted string has
the markers as plain text; where a role or text contains a control string of
this or another common template, it is escaped, and reading removes that
again.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm.storage import stored
from casewise.llm.tokens import kept_encoder, tokenizer_json

PART = 500
#: Start of a turn, end of its role, end of the turn.
MARKERS = ("<|turn|>", "<|says|>", "<|over|>")
CONTROL = MARKERS + ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "<unk>",
                     "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
PLAIN = re.compile("({})({})".format("[<\\[]\\\\*", "|".join(re.escape(c[1:]) for c in CONTROL)))
ESCAPED = re.compile("([<\\[]\\\\*)\\\\({})".format("|".join(re.escape(c[1:]) for c in CONTROL)))


def escape(text: str) -> str:
    """Put one more backslash behind the first character of every control string."""
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return ESCAPED.sub(r"\1\2", text)


def assemble(turns: list[dict], shown: list[str], coded: list[np.ndarray], first: int, learn: str) -> tuple[str, np.ndarray, np.ndarray]:
    """One conversation as a string, ids, and a mask over the ids of all texts by the role ``learn``.

    ``shown`` and ``coded`` have each turn's escaped role and text, and their
    ids; ``first`` is the lowest of the three reserved ids.
    """
    string, ids, edges, at = [], [np.zeros(0, np.int32)], [], 0
    for turn, role, text, who, what in zip(turns, shown[::2], shown[1::2], coded[::2], coded[1::2]):
        string += [MARKERS[0], role, MARKERS[1], text, MARKERS[2]]
        ids += [[first], who, [first + 1], what, [first + 2]]
        begin = at + 2 + len(who)
        at = begin + len(what) + 1
        if turn["role"] == learn:
            edges += [(begin, 1), (begin + len(what), -1)]
    steps = np.zeros(at + 1, dtype=np.int64)
    for place, step in edges:
        steps[place] += step
    return "".join(string), np.concatenate(ids).astype(np.int32), np.cumsum(steps)[:-1] > 0


def format_conversations(turns: DataFrame, tokenizer_dir: str | None = None, learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``ids`` and ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read.  Turns follow each other by ``turn``, equal ones by role and
    text, null before all.  A null role or text is empty; repeated rows are
    repeated turns; rows with a null ``conv_id`` form one conversation.  The
    mask covers exactly the texts of the role ``learn``.
    """
    definition = tokenizer_json(tokenizer_dir)

    def work(conversations: pa.Array) -> pa.Array:
        encoder, done = kept_encoder(definition), []
        first = encoder.tokenizer.get_vocab_size()
        for at in range(0, len(conversations), PART):
            rows = conversations.slice(at, PART).to_pylist()
            shown = [escape(x or "") for turns in rows for t in turns for x in (t["role"], t["text"])]
            ids, offsets = encoder.encode(pa.array(shown, pa.string()))
            coded = np.split(ids, offsets[1:-1])
            ends = np.cumsum([2 * len(turns) for turns in rows]).tolist()
            made = [assemble(turns, shown[a:b], coded[a:b], first, learn) for turns, a, b in zip(rows, [0, *ends], ends)]
            done.append(pa.StructArray.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*made), (pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_())))],
                ["formatted", "ids", "loss_mask"]))
        return pa.concat_arrays(done)

    made = F.arrow_udf(work, "struct<formatted:string,ids:array<int>,loss_mask:array<boolean>>")
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
            .select("conv_id", made("turns").alias("made")).select("conv_id", "made.*"))


def read_conversations(formatted: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Read ``ids`` and ``loss_mask`` back: ``turns`` (role and text) and ``learned``, all text under the mask."""
    definition = tokenizer_json(tokenizer_dir)

    def work(ids: pa.Array, masks: pa.Array) -> pa.Array:
        tokenizer = kept_encoder(definition).tokenizer
        first = tokenizer.get_vocab_size()
        decode = lambda pieces: [unescape(x) for x in tokenizer.decode_batch([p.tolist() for p in pieces], skip_special_tokens=False)]
        out = []
        for own, mask in zip(ids, masks):
            own, mask = own.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(own >= first)
            said = decode([own[a + 1:b] for a, b in zip(cuts[:-1], cuts[1:])])
            turns = [{"role": a, "text": b} for a, b in zip(said[::3], said[1::3])]
            edge = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
            out.append({"turns": turns, "learned": "".join(decode([own[a:b] for a, b in zip(edge[::2], edge[1::2])]))})
        return pa.array(out, pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                                        ("learned", pa.string())]))

    read = F.arrow_udf(work, "struct<turns:array<struct<role:string,text:string>>,learned:string>")
    return formatted.select("conv_id", "formatted", read("ids", "loss_mask").alias("read")).select("conv_id", "formatted", "read.*")


def conversations_report(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and digest what came back."""
    back = read_conversations(stored(format_conversations(turns), "conversations", "zstd"))
    script = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(script, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
