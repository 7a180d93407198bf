"""Stretches of words that repeat with a fixed period, such as stuck generators and
copied table rows leave in texts.

A run is a stretch of consecutive words that equal the words one period earlier, at least
``REPEATS`` periods and ``SHORTEST`` words long, that neither neighbour extends. Short
periods are found by comparing the words with themselves at every lag. For longer ones
each scale hashes all phrases of one length and keeps the smallest hash of every window. Inside
a run the windows repeat, so their minima do too, one period apart; such pairs are then
extended word by word as far as the period holds. Hashes only propose places: what is
returned has been compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.llm.arrow import rows

SHORTEST = 24
REPEATS = 3
_LOW = np.uint64(2**32 - 1)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(1)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of every ``window`` neighbours, ascending, each once."""
    # The place in the low bits lets the leftmost of equal hashes win.
    least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    places = (least & _LOW).astype(np.int64)
    return places[np.append(True, places[1:] != places[:-1])]


def _matching(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` whose words all recur ``lag`` words later."""
    ends = []
    for ahead, behind in ((words[at + lag :], words[at:]), (words[: at + lag][::-1], words[:at][::-1])):
        length, step = min(len(ahead), len(behind)), 64
        end = 0
        while end < length:
            same = ahead[end : min(end + step, length)] == behind[end : min(end + step, length)]
            if not same.all():
                end += int(same.argmin())
                break
            end += len(same)
            step *= 2
        ends.append(end)
    return at - ends[1], at + ends[0]


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers, in order."""
    n, found = len(words), {}

    def keep(start: int, end: int, period: int) -> None:
        """Note a stretch under its smallest period: multiples of it match there as well."""
        length = end - start + period
        if length >= max(SHORTEST, REPEATS * period):
            found[start, length] = min(period, found.get((start, length), period))

    scanned = SHORTEST // REPEATS
    for lag in range(1, scanned + 1):
        if n >= SHORTEST:
            same = np.concatenate(([False], words[lag:] == words[:-lag], [False]))
            edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
            for start, end in edges[edges[:, 1] - edges[:, 0] >= SHORTEST - lag].tolist():
                keep(start, end, lag)

    shortest, size = scanned + 1, 1
    hashes = _mix(words.astype(np.uint64), np.zeros(n, np.uint64))  # of every phrase of ``size`` words
    while REPEATS * shortest <= n:
        # A phrase as long as the longest period of the scale recurs in a run at multiples of
        # the period only. Two windows of them, a period apart, fit into the shortest run.
        longest = shortest * 3 // 2
        while 2 * size <= longest:
            hashes = _mix(hashes[:-size], hashes[size:])
            size *= 2
        phrases = _mix(hashes[: n - longest + 1], hashes[longest - size :])
        places = window_minima(phrases, (REPEATS - 1) * shortest - longest + 1)
        order = places[np.argsort(phrases[places], kind="stable")]
        same = phrases[order[1:]] == phrases[order[:-1]]
        if not same.any():
            break  # longer periods would repeat these minima, too
        lags = order[1:] - order[:-1]
        fits = same & (lags >= shortest) & (lags <= longest)
        last, reach = 0, -1
        for lag, at in sorted(zip(lags[fits].tolist(), order[:-1][fits].tolist())):
            if lag != last or at >= reach:
                start, reach = _matching(words, at, lag)
                last = lag
                keep(start, reach, lag)
        shortest = longest + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def repeated(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words only repeat the first period of a run."""
    change = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) > 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``runs`` (start, length and period in
    words, by start, then period) and ``collapsed``, the words that remain when every run
    keeps its first period only, joined by spaces.

    Words are separated by ASCII white space. Null and empty texts have no words, no runs
    and an empty ``collapsed``. Repeated rows stay repeated, null ids stay, and other
    columns are ignored. Texts are independent of each other; a task holds one Arrow batch.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, texts = [], [], []
            for (text,) in rows(batch.select(["text"])):
                words = (text or "").encode().split()
                numbers = defaultdict()
                numbers.default_factory = numbers.__len__
                found = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                sizes.append(len(words))
                if found:
                    words = [word for word, drop in zip(words, repeated(len(words), found).tolist()) if not drop]
                runs.append([dict(zip(("start", "length", "period"), one)) for one in found])
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, schema)
