"""Find passages that repeat themselves (loops of words), with a suffix array of many documents at once.

A run is a stretch of words with a smallest period q, at least `least_exponent` times as long as q, that no
neighbouring word continues. Where a run ends lies a square, two equal halves of q words, that the next word breaks.
Its halves start in different children of one LCP interval of depth q. So for each interval, the suffixes of all
children but the largest are moved by the depth to both sides: a suffix that stays within the interval starts or ends
a square. Turning the square to the left finds the start of its run. All steps work on arrays of a whole batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.frames import map_texts

#: The shortest run in words, and the fewest times that it holds its period.
LEAST_LENGTH = 6
LEAST_EXPONENT = 4

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(
    documents: DataFrame, text_column: str = "text", runs_column: str = "runs", least_length: int = LEAST_LENGTH,
    least_exponent: int = LEAST_EXPONENT,
) -> DataFrame:
    """Replace each text by its words outside repetitions, and add the runs found, by start, then period.

    Words are parted by ASCII white space and numbered from 0; a word goes if it lies in a run after the run's first
    period. The words left are joined by single spaces. A null or blank text becomes empty and has no runs. Other
    columns stay; one that is already named `runs_column` is replaced.
    """
    rows = documents.withColumn(text_column, F.coalesce(text_column, F.lit(""))).drop(runs_column)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.split() for t in batch[text_column].cast(pa.binary()).to_pylist()]
            found = runs_of_texts(texts, least_length, least_exponent)
            columns = {n: batch[n] for n in batch.schema.names}
            columns[text_column] = pa.array([_without_repeats(t, f) for t, f in zip(texts, found, strict=True)], pa.binary()).cast(pa.string())
            columns[runs_column] = pa.array([[{"start": s, "length": n, "period": q} for s, n, q in f] for f in found], _RUNS)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return map_texts(rows, collapse, rows.withColumn(runs_column, F.lit(None).cast(RUNS)).schema)


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        return b" ".join(compress(words, keep))
    return b" ".join(words)


def runs_of_texts(texts: list[list[bytes]], least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT) -> list[list[tuple[int, int, int]]]:
    """The runs of each list of words as (start, length, period), by start, then period."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if sizes.sum() == 0:
        return found
    said = list(chain.from_iterable(texts))
    numbers = {w: n for n, w in enumerate(dict.fromkeys(said))}
    words = np.fromiter(map(numbers.__getitem__, said), np.int64, len(said))
    # equal words of different texts differ, and a word of its own ends each text
    text = np.repeat(np.arange(len(texts)), sizes)
    symbols = np.arange(-len(words) - len(texts), 0)
    symbols[np.arange(len(words)) + text] = text * len(numbers) + words
    first = np.cumsum(sizes + 1) - sizes - 1
    start, end, period = _runs(symbols, least_length, max(2, least_exponent))
    home = np.searchsorted(first, start, side="right") - 1
    for t, s, n, q in zip(home.tolist(), (start - first[home]).tolist(), (end - start).tolist(), period.tolist(), strict=True):
        found[t].append((s, n, q))
    return found


def _runs(symbols: np.ndarray, least_length: int, least_exponent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs, by start, then period. The last symbol must be the only one of its kind."""
    suffixes, ranks, slots = _suffix_array(symbols, least_exponent)
    place = ranks[-1]
    depth, left, size, moved = _smaller_children(_common_prefixes(suffixes, ranks, slots), slots, least_exponent)
    at = suffixes[moved]
    after = place[at + depth]
    before = place[np.maximum(at - depth, 0)]
    starts = (after >= left) & (after < left + size)
    ends = (at >= depth) & (before >= left) & (before < left + size)
    at = np.concatenate([at[starts], at[ends] - depth[ends]])
    period = np.concatenate([depth[starts], depth[ends]])
    broken = symbols[at + period] != symbols[at + 2 * period]
    start, period = at[broken], period[broken]
    end = start + 2 * period
    for k in range(len(ranks) - 1, -1, -1):
        step = 1 << k
        earlier = np.maximum(start - step, 0)
        start = np.where((start >= step) & (ranks[k][earlier] == ranks[k][earlier + period]), earlier, start)
    long = end - start >= np.maximum(least_length, least_exponent * period)
    start, end, period = start[long], end[long], period[long]
    # a multiple of the period finds the same stretch again
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    once = np.ones(len(start), dtype=bool)
    once[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[once], end[once], period[once]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _suffix_array(symbols: np.ndarray, fewest: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Sort all suffixes by doubling the number of symbols compared.

    Returns the suffix array, for each k the rank of every suffix by its first 2**k symbols (the last are all
    different), and the slots of suffixes that start with a symbol found `fewest` times or more. Rarer symbols can't
    lie in a run and count as different each time.
    """
    count = len(symbols)
    suffixes = np.argsort(symbols, kind="stable")
    first = _group_starts(symbols[suffixes])
    sizes = np.diff(np.append(first, count))
    often = np.repeat(sizes >= fewest, sizes)
    rank = np.empty(count, dtype=np.int64)
    rank[suffixes] = np.where(often, np.repeat(first, sizes), np.arange(count))
    ranks, slots = [rank], np.flatnonzero(often)
    active, width = slots, 1
    while len(active):
        moving = suffixes[active]
        key = rank[moving] * count + rank[moving + width]
        order = np.argsort(key, kind="stable")
        key, moving = key[order], moving[order]
        suffixes[active] = moving
        first = _group_starts(key)
        sizes = np.diff(np.append(first, len(key)))
        rank = rank.copy()
        rank[moving] = np.repeat(active[first], sizes)
        ranks.append(rank)
        active, width = active[np.repeat(sizes > 1, sizes)], 2 * width
    return suffixes, ranks, slots


def _group_starts(ordered: np.ndarray) -> np.ndarray:
    fresh = np.ones(len(ordered), dtype=bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(fresh)


def _common_prefixes(suffixes: np.ndarray, ranks: list[np.ndarray], slots: np.ndarray) -> np.ndarray:
    """For each of `slots`, how many symbols its suffix shares with the one sorted before it."""
    shared = np.zeros(len(slots), dtype=np.int64)
    if len(slots) == 0:
        return shared
    a, b = suffixes[np.maximum(slots - 1, 0)], suffixes[slots]
    alike = np.flatnonzero((slots > 0) & (ranks[0][a] == ranks[0][b]))
    reach = [alike]
    for rank in ranks[1:]:
        reach.append(reach[-1][rank[a[reach[-1]]] == rank[b[reach[-1]]]])
    for k in range(len(ranks) - 1, -1, -1):
        # pairs that share 2**k symbols from their start; others share fewer
        pairs = reach[k]
        done = shared[pairs]
        same = ranks[k][a[pairs] + done] == ranks[k][b[pairs] + done]
        shared[pairs] = done + (same.astype(np.int64) << k)
    return shared


def _nearest_smaller(values: np.ndarray, towards: int) -> np.ndarray:
    """The nearest place on one side with a smaller value, for each value above 0; a 0 must lie on that side."""
    near = np.arange(len(values)) + towards
    open_ = np.flatnonzero(values > 0)
    while len(open_):
        open_ = open_[values[near[open_]] >= values[open_]]
        near[open_] = near[near[open_]]
    return near


def _smaller_children(shared: np.ndarray, slots: np.ndarray, fewest: int) -> tuple[np.ndarray, ...]:
    """Every suffix of all children but the largest, for each LCP interval of `fewest` suffixes or more.

    Returns arrays of the interval's depth, first slot and size, and of the suffix's slot.
    """
    shared = np.append(shared, 0)
    slots = np.append(slots, 0)
    left, right = _nearest_smaller(shared, -1), _nearest_smaller(shared, 1)
    # places where the common prefix is as long as the interval's depth part its children
    parts = np.flatnonzero((shared > 0) & (right - left >= fewest))
    parts = parts[np.argsort(left[parts] * len(shared) + right[parts], kind="stable")]
    interval = left[parts] * len(shared) + right[parts]
    opens = np.ones(len(parts), dtype=bool)
    opens[1:] = interval[1:] != interval[:-1]
    closes = np.append(opens[1:], True)[: len(parts)]
    # one child starts at each part, and one more at the start of each interval
    until = np.where(closes, right[parts], np.append(parts[1:], 0)[: len(parts)])
    begin = np.concatenate([parts, left[parts[opens]]])
    size = np.concatenate([until - parts, parts[opens] - left[parts[opens]]])
    owner = np.concatenate([np.cumsum(opens) - 1, np.arange(np.count_nonzero(opens))])
    largest_last = np.lexsort((size, owner))
    owner_sorted = owner[largest_last]
    small = largest_last[np.flatnonzero(owner_sorted[:-1] == owner_sorted[1:])]
    head = parts[opens][owner[small]]
    times = size[small]
    within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    moved = np.repeat(begin[small], times) + within
    return (
        np.repeat(shared[head], times), np.repeat(slots[left[head]], times), np.repeat(right[head] - left[head], times), slots[moved],
    )
