"""Find text that repeats itself without a break, such as a sentence said ten times over.

A run is a stretch of words with a period: every word equals the one a fixed
number of words before it.  Suffix trees of the text and of its reversal tell
in constant time how far two places agree to the right and to the left.  Each
run holds a Lyndon root, a stretch smaller than all its own endings, so the
roots are found first and then extended both ways.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.rows import in_small_batches
from shopstream.llm.words import hash_words, mix, rolling, slices

#: Words of a run at least, and how often its period fits at least.
LEAST_WORDS, LEAST_TIMES = 24, 3
#: A run of at least that size holds all its stretches of this many words twice or more.
SEED_WORDS = 8

RUNS = "array<struct<start:long,length:long,period:long>>"


class SuffixTree:
    """Ukkonen's suffix tree of a list of codes from 0; -1, the end, is smaller than all."""

    def __init__(self, codes: list[int]) -> None:
        codes = [*codes, -1]
        size = len(codes)
        first, last, link, suffix = [0], [0], [0], [-1]
        below: list[dict[int, int] | None] = [{}]

        def add(start: int, end: int, children: dict[int, int] | None, number: int) -> int:
            first.append(start)
            last.append(end)
            link.append(0)
            below.append(children)
            suffix.append(number)
            return len(first) - 1

        node = edge = length = number = 0
        for at, code in enumerate(codes):
            waiting = 0  # the inner node made last, which still lacks its link
            while number <= at:
                if not length:
                    edge = at
                child = below[node].get(codes[edge])
                if child is None:
                    below[node][code] = add(at, size, None, number)
                    link[waiting] = node if waiting else 0
                    waiting = 0
                else:
                    start = first[child]
                    span = last[child] - start
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if codes[start + length] == code:
                        length += 1
                        link[waiting] = node if waiting else 0
                        break
                    middle = add(start, start + length, {codes[start + length]: child}, -1)
                    below[middle][code] = add(at, size, None, number)
                    below[node][codes[edge]] = middle
                    first[child] = start + length
                    link[waiting] = middle if waiting else 0
                    waiting = middle
                number += 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, number
        self.first, self.last, self.below, self.suffix = first, last, below, suffix

    def tour(self, flipped: bool = False) -> tuple[list[int], list[int]]:
        """Suffixes in ascending order, and how long the start is that each shares with the one before it.

        That is the depth of the highest node that an Euler tour meets on its
        way between the two leaves.  ``flipped`` turns the order of all codes
        but the end.
        """
        suffixes, shared = [], []
        low, stack = 0, [(0, 0)]
        while stack:
            node, above = stack.pop()
            low = min(low, above)
            children = self.below[node]
            if children is None:
                suffixes.append(self.suffix[node])
                shared.append(low)
                low = len(self.first)
            else:
                depth = above + self.last[node] - self.first[node]
                codes = sorted(children, reverse=not flipped)
                if flipped and codes[0] < 0:
                    codes.append(codes.pop(0))
                stack += [(children[code], depth) for code in codes]
        return suffixes, shared


class CommonStarts:
    """How far two suffixes agree: the lowest depth of a tour between their leaves, from a table of minima."""

    def __init__(self, suffixes: list[int], shared: list[int]) -> None:
        self.rank = np.empty(len(suffixes), dtype=np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.least = np.empty((len(suffixes).bit_length(), len(suffixes)), dtype=np.int32)
        self.least[0] = shared
        for level in range(1, len(self.least)):
            reach = 1 << level - 1
            self.least[level] = self.least[level - 1]
            self.least[level, :-reach] = np.minimum(self.least[level - 1, :-reach], self.least[level - 1, reach:])

    def __call__(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        one, two = self.rank[one], self.rank[two]
        low, high = np.minimum(one, two) + 1, np.maximum(one, two) + 1
        level = np.frexp(high - low)[1] - 1
        return np.minimum(self.least[level, low], self.least[level, high - (1 << level)])


def _lyndon_ends(suffixes: list[int]) -> np.ndarray:
    """Where the longest Lyndon word from each place ends: at the next smaller suffix."""
    rank = [0] * len(suffixes)
    for place, suffix in enumerate(suffixes):
        rank[suffix] = place
    ends = [0] * len(suffixes)
    for at in range(len(suffixes) - 2, -1, -1):
        end = at + 1
        while rank[end] > rank[at]:
            end = ends[end]
        ends[at] = end
    return np.array(ends[:-1], dtype=np.int64)


def find_runs(codes: np.ndarray) -> np.ndarray:
    """All runs (start, length, period) of a sequence of codes from 0, sorted; each has its smallest period."""
    size, listed = len(codes), codes.tolist()
    tree = SuffixTree(listed)
    ahead = tree.tour()
    ends = np.concatenate([_lyndon_ends(ahead[0]), _lyndon_ends(tree.tour(flipped=True)[0])])
    del tree
    to_right = CommonStarts(*ahead)
    to_left = CommonStarts(*SuffixTree(listed[::-1]).tour())
    starts = np.tile(np.arange(size), 2)
    left, right = to_left(size - starts, size - ends), to_right(starts, ends)
    period = ends - starts
    found = np.stack([starts - left, left + period + right, period], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)], axis=0)


def _stretches(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each stretch of consecutive places."""
    breaks = np.flatnonzero(np.diff(places) > 1)
    return places[np.concatenate([[0], breaks + 1])], places[np.concatenate([breaks, [len(places) - 1]])]


def candidate_stretches(hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
    """First word and end of the stretches in which runs can lie; no run reaches out of them.

    Within a run every few words occur again.  Words that don't do so in
    their stretch cut it, until all stretches stay as they are.
    """
    seeds = rolling(hashes, SEED_WORDS)
    inside = np.ones(len(seeds), dtype=bool)
    for back in range(1, SEED_WORDS):
        cut = rows[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(seeds))]] = False
    places = np.flatnonzero(inside)
    part = np.searchsorted(rows, places, side="right")
    while len(places):
        keys = seeds[places] ^ mix(part.astype(np.uint64))
        ranked = np.sort(keys)
        again = ranked[1:][ranked[1:] == ranked[:-1]]
        at = np.searchsorted(again, keys)
        kept = places[(at < len(again)) & (np.append(again, np.uint64(0))[at] == keys)]
        if not len(kept):
            return
        first, last = _stretches(kept)
        long = last - first + SEED_WORDS >= LEAST_WORDS
        first, last = first[long], last[long]
        sizes = last - first + 1
        if sizes.sum() == len(places):
            yield from zip(first.tolist(), (last + SEED_WORDS).tolist())
            return
        part = np.repeat(np.arange(len(first)), sizes)
        places = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)


def text_runs(texts: pa.Array) -> dict[int, np.ndarray]:
    """The runs of each text that has any, by row."""
    found: dict[int, list[np.ndarray]] = {}
    for first, data, offsets in slices(texts):
        hashes, rows, _, _ = hash_words(data, offsets, lower=False)
        for start, end in candidate_stretches(hashes, rows):
            runs = find_runs(np.unique(hashes[start:end], return_inverse=True)[1])
            if len(runs):
                row = int(np.searchsorted(rows, start, side="right")) - 1
                found.setdefault(first + row, []).append(runs + [start - rows[row], 0, 0])
    return {row: np.concatenate(runs) for row, runs in found.items()}


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find all runs of each text and keep only the first period of each.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Words are runs
    of characters other than ASCII white space, numbered from 0 and compared
    as they are.  A run has LEAST_WORDS words and LEAST_TIMES periods at
    least, and no neighbouring word extends it.  Returns one row per row:
    doc_id, text (the words that no run holds behind its first period, joined
    by one space), n_words and runs (start, length and smallest period, sorted).
    Null and empty texts have no words and no runs.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            runs = text_runs(texts)
            kept, counts = [], []
            for row, text in enumerate(texts):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                counts.append(len(words))
                if row in runs:
                    stays = np.ones(len(words), dtype=bool)
                    for start, length, period in runs[row]:
                        stays[start + period : start + length] = False
                    words = [words[at] for at in np.flatnonzero(stays)]
                kept.append(b" ".join(words))
            ends = np.cumsum([0, *(len(runs.get(row, ())) for row in range(len(texts)))])
            flat = np.concatenate([np.zeros((0, 3), dtype=np.int64), *(runs[row] for row in sorted(runs))])
            parts = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], names=["start", "length", "period"])
            columns = [
                batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_words", "runs"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        collapse, f"doc_id long, text string, n_words long, runs {RUNS}"
    )


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Sum up each document's runs: their number, the one with most periods, and digests of the runs and of the text left.

    Of runs with equally many periods the first one counts, then the one with
    the smaller period.
    """
    most = F.aggregate(
        "runs", F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    line = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapsed.withColumns({"most": most, "lines": F.array_join(line, "")}).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.col("most.length") * 1000 / F.col("most.period")).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
