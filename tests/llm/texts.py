"""Small made-up tables with the odd rows that every operator must take."""

from __future__ import annotations

import random

PASSAGE = " ".join(f"shared{i}" for i in range(60))


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Documents (id, text): copies, near copies, shared passages, repeated rows and ids, nulls, empty and long ones."""
    draw = random.Random(5)
    prose = lambda n: " ".join("".join(draw.choices("aeionrst", k=draw.randint(1, 8))) for _ in range(n))
    base = prose(300)
    texts = [None, "", " ", "a", "\t\n", "é ü ß", base, base, base.replace(" a", " b", 1), base[:700] + " changed " + base[700:],
             prose(50) + " " + PASSAGE + " " + prose(40), PASSAGE + "\n" + prose(90), prose(20) + "  " + PASSAGE, "ab " * 500,
             "x" * 3000, prose(9000), " ".join([PASSAGE] * 3), *(prose(draw.randint(1, 200)) for _ in range(20))]
    rows = list(enumerate(texts))
    return rows + [rows[6], rows[10], (None, base), (None, None), (3, "another text under a used id")]


def documents(spark, rows=None):
    """The texts as a table that also has columns named like those that operators make."""
    rows = made_up_texts() if rows is None else rows
    schema = ("doc_id long, text string, id long, key string, digest string, runs int, kept string, n_words int, spans int, "
              "fingerprint string, root int, lang string, score int")
    return spark.createDataFrame([(i, t, None, "k", None, 1, "k", 2, 3, "f", 4, "en", 5) for i, t in rows], schema)
