"""Detection of periodic runs: stretches in which a document says the same words over and over.

A run is a maximal stretch of words that repeats with some period at least twice.
Every run ends in exactly one *branching* square: two equal neighbouring blocks
that different words (or the end of the text) follow.  An enhanced suffix array
finds these.  Each interval of suffixes with a longest common prefix of ``d``
words is tested for suffixes that start ``d`` words apart; only the suffixes of
the smaller child intervals are looked up, so the work stays in O(n log n) for n
words.  Each square found is then rotated to the left as far as its period holds,
which gives the run, and squares of a run's multiples merge into it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonstrata.llm.tables import schema_of
from jsonstrata.llm.words import run_hashes, texts_as_bytes, word_hashes, word_spans

# Words a run must have, at least.
MIN_WORDS = 12
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted suffixes of a word sequence, their inverse, and the common prefix of neighbours.

    Suffixes are ranked by their first word, then by 2, 4, 8 ... words.  The ranks
    of every step are kept: they tell the common prefix of two suffixes by halving.
    """
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int32)
    ranks, reach = [rank], 1
    while True:
        pair = rank.astype(np.int64) * (n + 1)
        pair[: n - reach] += rank[reach:] + 1
        order = np.argsort(pair, kind="stable")
        steps = np.diff(pair[order]) != 0
        rank = np.empty(n, np.int32)
        rank[order] = np.concatenate([np.zeros(1, np.int32), np.cumsum(steps, dtype=np.int32)])
        if steps.all():
            break
        ranks.append(rank)
        reach *= 2
        if reach >= n:
            break
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero((a < n) & (b < n))
        # Ranks of a step compare whole blocks; one that runs over the end equals no other.
        same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        a[same] += 1 << level
        b[same] += 1 << level
        common[same + 1] += 1 << level
    return order, rank, common


def _smaller_children(common: list[int]) -> tuple[np.ndarray, ...]:
    """All child intervals but the largest of each interval: first and end rank, then the parent's first, end and depth."""
    found: list[tuple[int, int, int, int, int]] = []
    depths, firsts, children = [0], [0], [[]]
    end_of_child = len(common)
    for at in range(1, end_of_child + 1):
        depth = common[at] if at < end_of_child else 0
        start = at - 1
        while depths[-1] > depth:
            own = children.pop()
            first, below = firsts.pop(), depths.pop()
            own.append((start, at))
            largest = max(range(len(own)), key=lambda i: own[i][1] - own[i][0])
            found.extend((*child, first, at, below) for i, child in enumerate(own) if i != largest)
            start = first
        if depths[-1] < depth:
            depths.append(depth)
            firsts.append(start)
            children.append([])
        if depth:
            children[-1].append((start, at))
    return tuple(np.array(found, np.int64).reshape(-1, 5).T)


def branching_squares(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and block length of every square whose two blocks are followed by different words."""
    n = len(words)
    order, place, common = suffix_array(words)
    first, end, low, high, depth = _smaller_children(common.tolist())
    sizes = end - first
    rank = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
    low, high, depth = (np.repeat(a, sizes) for a in (low, high, depth))
    starts, blocks = [], []
    for sign in (1, -1):
        here = order[rank]
        there = here + sign * depth
        near = np.flatnonzero((there >= 0) & (there < n))
        inside = near[(place[there[near]] >= low[near]) & (place[there[near]] < high[near])]
        start, block = np.minimum(here, there)[inside], depth[inside]
        after = start + 2 * block
        branching = (after == n) | (words[np.minimum(after, n - 1)] != words[start + block])
        starts.append(start[branching])
        blocks.append(block[branching])
    pairs = np.unique(np.stack([np.concatenate(blocks), np.concatenate(starts)]), axis=1)
    return pairs[1], pairs[0]


def _rotated(words: np.ndarray, start: int, period: int) -> int:
    """Where the period that holds from ``start`` on begins to hold; looks back in growing steps."""
    step = 16
    while start:
        low = max(0, start - step)
        unlike = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(unlike):
            return low + int(unlike[-1]) + 1
        start, step = low, step * 2
    return 0


def periodic_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run of at least ``min_words`` words, in this order."""
    half = min_words // 2
    n = len(words)
    if n < min_words or half == 0:
        return []
    # A run holds some piece of half its least length twice; most texts have no such piece.
    pieces = run_hashes(words, half)
    if len(np.unique(pieces)) == len(pieces):
        return []
    starts, periods = branching_squares(words)
    ends = starts + 2 * periods
    last = ends - half
    long = (last >= periods) & (pieces[np.maximum(last, 0)] == pieces[np.maximum(last - periods, 0)])
    known: dict[int, list[tuple[int, int]]] = {}
    for start, period, end in zip(starts[long].tolist(), periods[long].tolist(), ends[long].tolist()):
        # Squares come by growing period, so a run is known before those of its multiples.
        if any(period % p == 0 and s <= start for s, p in known.get(end, ())):
            continue
        known.setdefault(end, []).append((_rotated(words, start, period), period))
    runs = [(s, e - s, p) for e, found in known.items() for s, p in found if e - s >= min_words]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without ``text``, with ``n_words, runs, n_dropped, collapsed_text`` for every row.

    ``runs`` lists ``start, length, period`` in words, by start and period.  In
    ``collapsed_text`` each run keeps its first period only; a gap closes to one
    space and other white space stays.  A NULL or blank text has no words and no
    runs and collapses to the empty or blank text; repeated rows are treated alike,
    and columns named like the results are replaced.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, runs, n_dropped, collapsed = [], [], [], []
            for text in texts_as_bytes(batch.column(batch.num_columns - 1)):
                words = word_hashes(text)
                found = periodic_runs(words, min_words)
                raw, dropped = text.tobytes(), 0
                if found:
                    inside = np.zeros(len(words) + 1, np.int32)
                    for start, length, period in found:
                        inside[start + period] += 1
                        inside[start + length] -= 1
                    left = np.flatnonzero(np.cumsum(inside[:-1]) == 0)
                    dropped = len(words) - len(left)
                    starts, ends = word_spans(text)
                    first = left[np.diff(left, prepend=-2) > 1]
                    last = left[np.diff(left, append=len(words) + 1) > 1]
                    raw = b" ".join([raw[s:e] for s, e in zip(starts[first].tolist(), ends[last].tolist())])
                n_words.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                n_dropped.append(dropped)
                collapsed.append(raw.decode())
            found = [pa.array(n_words, pa.int64()), pa.array(runs, pa.list_(_RUN)), pa.array(n_dropped, pa.int64()), pa.array(collapsed, pa.string())]
            names = [*batch.schema.names[:-1], "n_words", "runs", "n_dropped", "collapsed_text"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], names=names)

    docs = docs.drop("n_words", "runs", "n_dropped", "collapsed_text")
    added = "n_words long, runs array<struct<start: long, length: long, period: long>>, n_dropped long, collapsed_text string"
    others = [c for c in docs.columns if c != "text"]
    return docs.select(*others, F.col("text").cast("string").alias("text")).mapInArrow(run, schema_of(docs, added))
