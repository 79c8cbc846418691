"""Fast batch encoding with a byte-level BPE tokenizer of the tokenizers library."""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from casewise.llm.arrays import flat_bytes, gather, parts

BYTE_BPE = "byte_bpe_50k.json"
WHITE = r"[\s\pZ\x{85}\x0B]"


def tokenizer_json(folder: str | None = None, name: str = BYTE_BPE) -> str:
    """Content of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def prefixed(prefix: str, words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(pa.scalar(prefix, words.type), words, pa.scalar("", words.type))


class WordEncoder:
    """Encodes texts word by word, each distinct word once; at most ``most`` words are remembered between calls.

    Texts are cut before every space, except those that match ``whole``.
    """

    whole: str
    before_text = ""

    def __init__(self, most: int = 800_000):
        self.most = most
        self.forget()

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and the number of ids of each."""
        raise NotImplementedError

    def forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def places(self, words: pa.Array) -> np.ndarray:
        """Where the ids of each word are kept; new words are encoded first."""
        at = pc.index_in(words, self.known)
        new = words.filter(at.is_null()).unique()
        if len(self.known) + len(new) > self.most and len(self.known):
            self.forget()
            return self.places(words)
        ids, lengths = self.encode_words(new)
        at = pc.coalesce(at, pc.add(pc.index_in(words, new), len(self.known)))
        self.known = pa.concat_arrays([self.known, new])
        self.ids = np.concatenate([self.ids, ids])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])
        return at.to_numpy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and the offset of each text; a null or empty text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, self.whole)
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        words, first = cut.flatten(), np.append(0, np.cumsum(cut.value_lengths().to_numpy()))
        heads = pc.if_else(whole, texts, words.take(pa.array(first[:-1])))
        heads = pc.if_else(pc.equal(texts, ""), "", prefixed(self.before_text, heads))
        later = np.ones(len(words), dtype=bool)
        later[first[:-1]] = False
        coded = words.filter(pa.array(later)).dictionary_encode()
        places = self.places(pa.concat_arrays([prefixed(" ", coded.dictionary), heads]))
        at = np.empty(len(words), dtype=np.int64)
        at[later] = places[coded.indices.to_numpy()]
        at[~later] = places[len(coded.dictionary):]
        ids, offsets = gather(self.ids, self.offsets[at], self.offsets[at + 1] - self.offsets[at])
        return ids, offsets[first]


class BatchEncoder(WordEncoder):
    """Byte-level BPE of the tokenizers library.

    Its tokens never go on across a space, unless that space has white space
    on both sides or ends the text after white space.
    """

    whole = rf"{WHITE} ({WHITE}|$)"

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.sizes[i] = len(token)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in long rows, which is faster, and part the ids by the bytes that they stand for.

        Only words of one space and a visible character can follow others.
        """
        follows = pc.match_substring_regex(words, f"^ {WHITE.replace('[', '[^', 1)}")
        order = np.argsort(~follows.to_numpy(zero_copy_only=False), kind="stable")
        data, offsets = flat_bytes(words.take(pa.array(order)))
        joined = int(pc.sum(follows).as_py() or 0)
        cuts = np.concatenate([np.arange(0, joined, 1000), np.arange(joined, len(words) + 1)])
        rows = [data[a:b].tobytes().decode() for a, b in zip(offsets[cuts[:-1]], offsets[cuts[1:]])]
        ids = np.fromiter(chain.from_iterable(
            e.ids for at in range(0, len(rows), 100) for e in self.tokenizer.encode_batch_fast(rows[at:at + 100], add_special_tokens=False)), np.uint32)
        lengths = np.empty(len(words), dtype=np.int64)
        lengths[order] = np.diff(np.searchsorted(np.cumsum(self.sizes[ids]), offsets, side="right"))
        back = np.empty(len(words), dtype=np.int64)
        back[order] = np.cumsum(lengths[order]) - lengths[order]
        return gather(ids, back, lengths)[0], lengths


def kept_encoder(definition: str) -> BatchEncoder:
    """The encoder of this worker process.

    A worker runs many tasks, but the functions sent with a task are gone
    after it.  A module stays, so the encoder and the words that it knows are
    kept in one.
    """
    kept = sys.modules.setdefault(f"{__name__}.kept", ModuleType("kept"))
    if getattr(kept, "definition", None) != definition:
        kept.definition, kept.encoder = definition, BatchEncoder(definition)
    return kept.encoder


def text_parts(texts: pa.Array, most: int = 1 << 22) -> Iterator[tuple[int, pa.Array]]:
    """Slices of neighbouring texts with at most ``most`` bytes each, or one longer text, and where each begins."""
    for i, j in parts(flat_bytes(texts)[1], most):
        yield i, texts.slice(i, j - i)


def with_last(ids: np.ndarray, offsets: np.ndarray, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Append the id ``last`` to every text."""
    return np.insert(ids, offsets[1:], np.uint32(last)), offsets + np.arange(len(offsets))
