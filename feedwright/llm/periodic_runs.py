"""Passages in which the same words repeat over and over, by convolution of blocks.

A run is a stretch of words that repeats with its smallest period ``q`` at least four times. At each
dyadic scale the words are cut into blocks of ``b`` words. A run whose period belongs to the scale,
``(2b - 1) / 3 <= q <= (4b - 2) / 3``, holds a whole block that occurs again ``q`` words later. The
squared differences of each block and the window that follows it, computed exactly by
number-theoretic transforms, are zero where the block occurs, and the distances found are extended
to both sides as far as the words repeat.

Blocks that cannot lie in a new run are left out first: those with a word that doesn't come back
within the longest period of the scale, and those deep inside a run already found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.batches import slices_by_size
from feedwright.llm.number_transform import squared_distances

LEAST_REPEATS = 4
LEAST_WORDS = 6
BYTES_AT_ONCE = 1 << 21
NUMBERS_AT_ONCE = 1 << 20
# Up to this block width a distance is compared over all words at once; there are few of them.
DENSE_WIDTH = 32


def find_periodic_runs(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Find all periodic runs of every text, and the text without their repeats.

    Words are separated by space and tab to carriage return and compared exactly. Returns ``id``,
    ``runs`` (array of ``start``, ``length``, ``period`` in words from 0, by start and period) and
    ``collapsed``: the words joined by single spaces, of each run only the first period. NULL and
    empty texts have no runs and collapse to the empty text. Every input row gives one row.
    """
    id_type = df.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(batches, 1, BYTES_AT_ONCE):
            runs, collapsed = _search(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), runs, collapsed], ["id", "runs", "collapsed"])

    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(search, schema)


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of each of several texts, searched as one sequence of words."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    words, text_of = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.not_equal(words, "")
    words, text_of = words.filter(real), text_of[real.to_numpy(zero_copy_only=False)]
    first = np.searchsorted(text_of, np.arange(len(texts) + 1))
    # A number of its own stands between two texts, so that no run crosses from one to the next.
    symbols = np.empty(len(words) + len(texts), np.int64)
    symbols[np.arange(len(words)) + text_of] = words.dictionary_encode().indices.to_numpy()
    symbols[first[1:] + np.arange(len(texts))] = len(words) + np.arange(len(texts))
    starts, lengths, periods = periodic_runs(symbols)

    owner = np.searchsorted(first[1:] + np.arange(len(texts)), starts, "right")
    change = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(change, starts + periods, 1)
    np.add.at(change, starts + lengths, -1)
    kept = (np.cumsum(change)[:-1] == 0)[np.arange(len(words)) + text_of]
    ends = np.concatenate(([0], np.cumsum(np.bincount(text_of[kept], minlength=len(texts)))))
    left = pa.LargeListArray.from_arrays(ends, words.filter(pa.array(kept)))
    columns = (starts - first[owner] - owner, lengths, periods)
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, rows), pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())


def periodic_runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in a sequence, by start and period."""
    found: dict[tuple[int, int], int] = {}
    far = _next_distance(symbols)
    width, blocks = 2, far[: len(far) // 2 * 2].reshape(-1, 2).max(axis=1)
    while len(blocks) and LEAST_REPEATS * _periods(width)[0] <= len(symbols):
        least, most = _periods(width)
        at = np.flatnonzero(blocks <= most) * width
        at = at[at + width + least <= len(symbols)]
        at = at[~_inside(found, at, at + width + most)]
        seeds = [_recurrences(symbols, part, width, least, most) for part in _parts(at, width)]
        if seeds:
            places, distances = (np.concatenate(column) for column in zip(*seeds))
            fresh = ~_inside(found, places, places + width + distances)
            _extend(symbols, places[fresh], distances[fresh], width, found)
        blocks = blocks[: len(blocks) // 2 * 2].reshape(-1, 2).max(axis=1)
        width *= 2
    runs = np.array(sorted((start, q, end - start) for (start, end), q in found.items()), np.int64).reshape(-1, 3)
    return runs[:, 0], runs[:, 2], runs[:, 1]


def _periods(width: int) -> tuple[int, int]:
    """Shortest and longest period that blocks of this width look for."""
    return -(-(2 * width - 1) // 3), (4 * width - 2) // 3


def _next_distance(symbols: np.ndarray) -> np.ndarray:
    """How far each symbol is from its next occurrence; the length of the sequence if there is none."""
    order = np.argsort(symbols, kind="stable")
    again = symbols[order[1:]] == symbols[order[:-1]]
    far = np.full(len(symbols), len(symbols), np.int64)
    far[order[:-1][again]] = (order[1:] - order[:-1])[again]
    return far


def _inside(found: dict[tuple[int, int], int], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether a single run found before covers each stretch."""
    if not found:
        return np.zeros(len(starts), bool)
    runs = np.array(sorted(found), np.int64)
    reach = np.concatenate(([0], np.maximum.accumulate(runs[:, 1])))
    return reach[np.searchsorted(runs[:, 0], starts, "right")] >= ends


def _parts(at: np.ndarray, width: int) -> Iterator[np.ndarray]:
    size = max(1, NUMBERS_AT_ONCE // (2 * width))
    return (at[i : i + size] for i in range(0, len(at), size))


def _recurrences(
    symbols: np.ndarray, at: np.ndarray, width: int, least: int, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks occur again ``least`` to ``most`` symbols later: block starts and distances."""
    window = np.arange(width + most - least) + least
    places = at[:, None] + window
    windows = np.where(places < len(symbols), symbols[np.minimum(places, len(symbols) - 1)], -1) + 1
    zero = squared_distances(symbols[at[:, None] + np.arange(width)] + 1, windows) == 0
    block, shift = np.nonzero(zero)
    return at[block], shift + least


def _extend(
    symbols: np.ndarray, places: np.ndarray, distances: np.ndarray, width: int, found: dict[tuple[int, int], int]
) -> None:
    """Extend recurrences to whole runs and add those that are long enough to ``found``.

    Shorter periods come first, so a stretch found before has a period that divides this one.
    """
    order = np.lexsort((places, distances))
    places, distances = places[order], distances[order]
    for q in np.unique(distances).tolist():
        at = places[np.searchsorted(distances, q) : np.searchsorted(distances, q, "right")]
        for start, end in _dense_stretches(symbols, q) if width <= DENSE_WIDTH else _stretches(symbols, at, width, q):
            if end - start >= max(LEAST_WORDS, LEAST_REPEATS * q):
                found.setdefault((start, end), q)


def _dense_stretches(symbols: np.ndarray, q: int) -> Iterator[tuple[int, int]]:
    """All stretches in which symbols ``q`` apart are equal for at least three periods."""
    same = np.concatenate(([False], symbols[q:] == symbols[:-q], [False]))
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= (LEAST_REPEATS - 1) * q
    return zip(starts[long].tolist(), (ends[long] + q).tolist())


def _stretches(symbols: np.ndarray, at: np.ndarray, width: int, q: int) -> Iterator[tuple[int, int]]:
    """The stretches around the given blocks in which symbols ``q`` apart are equal."""
    i = 0
    while i < len(at):
        place = int(at[i])
        end = place + _equal(symbols[place:], symbols[place + q :])
        start = place - _equal(symbols[:place][::-1], symbols[: place + q][::-1])
        yield start, end + q
        i = max(i + 1, int(np.searchsorted(at, end - width, "right")))


def _equal(one: np.ndarray, other: np.ndarray) -> int:
    """How many symbols two sequences have in common from their start."""
    size, at, step = min(len(one), len(other)), 0, 64
    while at < size:
        stop = min(size, at + step)
        differ = one[at:stop] != other[at:stop]
        if differ.any():
            return at + int(differ.argmax())
        at, step = stop, step * 2
    return size
