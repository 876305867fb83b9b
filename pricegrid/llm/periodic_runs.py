"""Periodic runs: stretches of words that a text repeats back to back.

Generated and scraped texts often loop: the same few words, or the same
paragraph, over and over. A run is such a stretch with its smallest period; it
is at least twice as long as the period and can't be extended.

All texts of a batch share one enhanced suffix array (suffixes of different texts have
nothing in common). A run ends in a square, two equal halves, whose two
suffixes part exactly after ``period`` words. So at each place where an LCP
interval of depth d splits, the suffixes of the smaller part are looked up d
words further on and d words back: squares are the pairs whose other half, by
the inverse suffix array, lies in the other part. Rotating a square to the left as far as it goes gives its run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.store import python_ready
from pricegrid.llm.suffix_array import SuffixRanks
from pricegrid.llm.word_hashes import BLANK, mix, substring_hashes, text_bytes, text_slices

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def exact_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, letter case included, and where the words of each text begin (one entry more than texts)."""
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = BLANK[data[1:]] | BLANK[data[:-1]]
    edge[offsets] = True
    bounds = np.flatnonzero(edge)
    begin, end = bounds[:-1], bounds[1:]
    word = ~BLANK[data[begin]]
    begin, end = begin[word], end[word]
    return substring_hashes(data, begin, end), np.searchsorted(begin, offsets)


def _nearest_lower(depth: np.ndarray, step: int, ties: bool) -> np.ndarray:
    """For each place of a depth above 0 the nearest one in direction ``step`` whose depth is lower (or, with ``ties``, equal)."""
    to = np.arange(len(depth)) + step
    active = np.flatnonzero(depth > 0)
    while len(active):
        there = depth[to[active]]
        active = active[(there > depth[active]) if ties else (there >= depth[active])]
        to[active] = to[to[active]]
    return to


def find_runs(words: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs of at least ``least`` words, in order; text t has the words first[t] to first[t + 1]."""
    none = np.zeros(0, np.int64)
    n = len(words)
    if n < 2:
        return none, none, none
    lengths = np.diff(first)
    text = np.repeat(np.arange(1, len(first), dtype=np.uint64), lengths)
    ranks = SuffixRanks(mix(words ^ mix(text)), np.repeat(first[1:], lengths) - np.arange(n))
    order, place = ranks.order, ranks.levels[-1]
    depth = np.full(n + 1, -1)
    depth[1:n] = ranks.common_after(order[:-1], order[1:])
    low, high = _nearest_lower(depth, -1, ties=True), _nearest_lower(depth, 1, ties=False)

    split = np.flatnonzero(depth > 0)
    low, high, depth = low[split], high[split], depth[split]
    left = split - low <= high - split  # the smaller part
    begin, size = np.where(left, low, split), np.where(left, split - low, high - split)
    other, other_end = np.where(left, split, low), np.where(left, high, split)
    which = np.repeat(np.arange(len(split)), size)
    at = order[np.arange(len(which)) + np.repeat(begin - np.cumsum(size) + size, size)]
    starts, periods = [], []
    for way in (1, -1):
        half = at + way * depth[which]
        inside = (half >= 0) & (half < n)
        rank = place[np.where(inside, half, n)]
        square = inside & (rank >= other[which]) & (rank < other_end[which])
        starts.append(np.minimum(at, half)[square])
        periods.append(depth[which[square]])
    start, period = np.concatenate(starts), np.concatenate(periods)
    end = start + 2 * period
    start = start - ranks.common_before(start, start + period)
    long = end - start >= least
    start, end, period = start[long], end[long], period[long]
    # A multiple of a run's period gives the same stretch once more.
    turn = np.lexsort((period, end, start))
    start, end, period = start[turn], end[turn], period[turn]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    turn = np.lexsort((period, start))
    return start[turn], end[turn], period[turn]


def _collapse(least: int):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            data, offsets = text_bytes(batch.column(1))
            words, first = exact_words(data, offsets)
            start, end, period = find_runs(words, first, least)
            change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
            kept = np.cumsum(change)[:-1] == 0
            text = np.searchsorted(first, start, side="right") - 1
            ends = np.searchsorted(start, first)
            raw, texts = data.tobytes(), []
            for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                own = raw[offsets[i] : offsets[i + 1]].split()
                texts.append(b" ".join(own if ends[i] == ends[i + 1] else compress(own, kept[a:b].tolist())))
            runs = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in (start - first[text], end - start, period)], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "runs", "collapsed"]
            )

    return collapse


def collapse_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, its ``runs`` and its text with each run cut down to one period.

    Words are what ASCII white space separates; letter case counts. ``runs``
    lists (start, length, period) in words, from 0, for all runs of at least ``least``
    words. ``collapsed`` has the words that are left, joined by one space: those of no run, and the
    first period of each run unless another run covers it. A null or blank text has no runs and collapses to an empty
    one. Rows are treated one by one, so ids may be null or repeat.
    """
    texts = python_ready(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_collapse(least), f"id {kind}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)


def digest_runs(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The longest run of each text (of equally long ones the first, then that of the smallest period), and digests of all its runs and of the collapsed text."""
    order = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    best = collapsed.withColumn("best", F.array_max(order))
    return best.select(
        id_col,
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
