"""Deep-shallow sorting of suffixes, and the repeated byte strings that it finds.

Suffixes are first sorted by eight bytes at a time (multikey quicksort with
eight-byte characters), but only to a shallow depth.  What is still tied then
shares a long prefix, where comparing byte by byte is slow.  Each tied group
goes into a blind trie instead: one suffix is the trie's path, every other is
compared with it once, and all that leave the path at the same depth with the
same byte form the next smaller group.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 32


def eight_bytes(text: np.ndarray, room: int) -> np.ndarray:
    """The big-endian number in the eight bytes from each position on; ``room`` zero bytes follow the text."""
    wide = np.concatenate([text, np.zeros(room + 8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        wide = (wide[:-step] << np.uint64(8 * step)) | wide[step:]
    return wide


def group_starts(*same: np.ndarray) -> np.ndarray:
    """For rows sorted by all given columns, the position where each row's group of equal rows begins."""
    new = np.ones(len(same[0]), dtype=bool)
    new[1:] = False
    for column in same:
        new[1:] |= column[1:] != column[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def tied(group: np.ndarray) -> np.ndarray:
    """Rows whose group has another row."""
    shared = np.zeros(len(group), dtype=bool)
    shared[1:] = group[1:] == group[:-1]
    shared[:-1] |= shared[1:]
    return shared


def common_prefix(chars: np.ndarray, a: np.ndarray, b: np.ndarray, known: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at a and b, at most ``depth``; the first ``known`` bytes are equal."""
    length = known.copy()
    open_, x, y, most = np.arange(len(a)), a + known, b + known, known.max(initial=0)
    while len(open_):
        differ = chars[x] ^ chars[y]
        same = differ == 0
        if not same.all():
            ended, differ = open_[~same], differ[~same]
            length[ended] = x[~same] - a[ended] + sum((differ >> np.uint64(bits)) == 0 for bits in range(8, 64, 8))
            open_, x, y = open_[same], x[same], y[same]
        x, y, most = x + 8, y + 8, most + 8
        if most >= depth:
            full = x - a[open_] >= depth
            length[open_[full]] = depth
            open_, x, y = open_[~full], x[~full], y[~full]
    return np.minimum(length, depth)


def sort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``text`` that begin at ``starts`` by their first ``depth`` bytes.

    Returns the starts in order and, for each place in that order, whether
    another suffix has the same first ``depth`` bytes.  A suffix that ends
    earlier counts as followed by zero bytes.
    """
    chars = eight_bytes(text, depth + 8)
    shallow = min(SHALLOW, depth // 8 * 8)
    order = starts[np.argsort(chars[starts], kind="stable")] if shallow else starts.copy()
    place = np.arange(len(order))
    group = group_starts(chars[order]) if shallow else np.zeros(len(order), np.int64)
    for at in range(8, shallow, 8):
        keep = tied(group)
        place, group = place[keep], group[keep]
        rows = order[place]
        char = chars[rows + at]
        by = np.lexsort((char, group))
        order[place] = rows[by]
        group = place[group_starts(group, char[by])] if len(place) else group
    again = np.zeros(len(order), dtype=bool)
    keep = tied(group)
    place, group, known = place[keep], group[keep], np.full(int(keep.sum()), shallow)
    while len(place):
        rows = order[place]
        head = group_starts(group)
        path = rows[head]
        shared = common_prefix(chars, rows, path, known, depth)
        shared[head] = depth
        mine, other = (chars[x + np.minimum(shared, depth - 1)] >> np.uint64(56) for x in (rows, path))
        side = np.where(shared == depth, 0, np.where(mine < other, -1, 1))
        away = np.where(side == 0, 0, -side * shared)
        branch = np.where(side == 0, 0, mine).astype(np.int64)
        by = np.lexsort((branch, away, side, group))
        order[place] = rows[by]
        side, shared = side[by], shared[by]
        smaller = place[group_starts(group, side, away[by], branch[by])]
        keep = tied(smaller)
        again[place[keep & (side == 0)]] = True
        keep &= side != 0
        place, group, known = place[keep], smaller[keep], shared[keep] + 1
    return order, again


def repeated_strings(text: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Mark every position of the texts where ``window`` bytes begin that also begin elsewhere."""
    inside = np.ones(len(text), dtype=bool)
    for begin, end in zip(offsets[:-1], offsets[1:]):
        inside[max(begin, end - window + 1):end] = False
    order, again = sort_suffixes(text, np.flatnonzero(inside), window)
    marks = np.zeros(len(text), dtype=bool)
    marks[order[again]] = True
    return marks
