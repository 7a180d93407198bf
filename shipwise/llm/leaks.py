"""Passages of a benchmark in documents, exact or edited.

Windows of a document are compared with the benchmark's items by locality-sensitive
hashing for the edit distance. A window's words are walked by the random-walk embedding of
Chakraborty, Goldenberg and Koucky: at each step the current word is put out, and a random
bit that depends on the step and the word tells whether to go on to the next one. Windows
a few insertions, deletions or changes apart fall in step again after each edit, so their
outputs agree in most positions. A hash is the output at a few sampled positions; items
and windows that agree in any of ``REPEATS`` independent hashes are candidates, and their
exact edit distance decides.

A hash always samples the first position, where nothing has to be walked. So only
document positions whose word starts some item window are walked at all. In each repeat an
item's window starts at another of its words, the rarest in the benchmark first, so that an
edit at one place does not hide the item.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.llm.arrow import batch_of
from shipwise.llm.bpe import groups

WORDS = re.compile(r"\w+")
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
"""Thai, Lao, Burmese, Khmer, kana and Chinese characters, whose words have no spaces between."""
ANY_UNSPACED = re.compile(f"[{UNSPACED}]")
MIXED_WORDS = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
REPEATS = 24
SAMPLES = 3
"""Positions in a hash, the first included. With a fifth of the words edited, one hash
agrees about every third time, and one of 24 nearly always."""
STARTS = 6
"""Words of an item at which its windows start."""
MIN_WORDS = 5
"""Shorter items are searched for as they are, without edits."""
MAX_EDITS = 0.2
"""Edits allowed, as a share of the item's words."""
BLOCK_BYTES = 32_000_000
"""Benchmark text compared in one pass over the documents; more text takes more passes."""


def words_of(text: str) -> list[str]:
    """Lower-case words of letters and digits. Scripts without spaces give a word for each character."""
    text = text.lower()
    return (MIXED_WORDS if ANY_UNSPACED.search(text) else WORDS).findall(text)


class ItemIndex:
    """Hashes of the windows of some items."""

    def __init__(self, items: list[tuple[int, str]], min_words: int = 1):
        words = defaultdict(list)
        for item, text in items:
            found = tuple(words_of(text or ""))
            if len(found) >= max(min_words, 1):
                words[found].append(item)
        self.item_ids = list(words.values())  # items that read the same are compared once
        frequency = Counter(w for item in words for w in set(item))
        self.numbers = {w: i + 1 for i, w in enumerate(frequency)}  # 0: in no item
        self.items = [np.array([self.numbers[w] for w in item], np.int32) for item in words]
        rng = np.random.default_rng(7)
        # The rarest words first; of equally rare ones, the longest.
        common = np.array([0, *(n * 1_000 - min(len(w), 999) for w, n in frequency.items())])
        self.short: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
        for i, item in enumerate(self.items):
            if len(item) < MIN_WORDS:
                self.short[len(item)][tuple(item.tolist())] = i
        self.sizes = sorted({self.window(len(item)) for item in self.items if len(item) >= MIN_WORDS})
        # A word's random bit at a step of a repeat; the walk of a window takes two steps a word.
        self.bits = rng.integers(0, 2, (REPEATS, 2 * max(self.sizes, default=1), 1024), np.int8)
        self.sampled = {
            (r, size): np.sort(rng.choice(np.arange(1, 2 * size), SAMPLES - 1, replace=False))
            for r in range(REPEATS)
            for size in self.sizes
        }
        self.starts = np.zeros((len(self.sizes), len(self.numbers) + 1), np.uint32)
        self.hashes: dict[tuple[int, int], dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        begun = defaultdict(list)
        for i, item in enumerate(self.items):
            if len(item) < MIN_WORDS:
                continue
            size = self.window(len(item))
            rarest = np.argsort(common[item[: len(item) - size + 1]], kind="stable")[:STARTS]
            for r in range(REPEATS):
                start = int(rarest[r % len(rarest)])
                codes = [int(code[0]) for _, code in self.walk(item, np.array([start]), r, size)]
                self.hashes[r, size][codes[-1]].append((i, start))
                begun[r, size].append(codes)
                self.starts[self.sizes.index(size), item[start]] |= np.uint32(1 << r)
        self.hashes = {key: dict(own) for key, own in self.hashes.items()}
        self.codes = {key: [np.unique(codes) for codes in zip(*own)] for key, own in begun.items()}

    @staticmethod
    def window(words: int) -> int:
        """The window of an item: the power of two that is at most three quarters of it."""
        return 1 << int(np.log2(max(4, 0.75 * words)))

    def walk(self, words: np.ndarray, starts: np.ndarray, r: int, size: int, codes=None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Walk from ``starts``. After each sampled output, give the starts and their hashes
        so far; with ``codes``, walk on only from those with a hash in there."""
        sampled = self.sampled[r, size].tolist()
        at, code = starts, words[starts].astype(np.int64)
        for step in range(sampled[-1] + 1):
            here = np.where(at < len(words), words[np.minimum(at, len(words) - 1)], 0)
            at = at + self.bits[r, step, here & 1023]
            if step in sampled:
                code = code * 1_000_003 + here
                if codes is not None:
                    known = np.isin(code, codes[sampled.index(step)])
                    starts, at, code = starts[known], at[known], code[known]
                yield starts, code
            if not len(at):
                return

    def candidates(self, words: np.ndarray) -> list[tuple[int, int]]:
        """Where items would start in ``words``, and which; sorted."""
        found = set()
        for size, starts in zip(self.sizes, self.starts):
            flags = starts[words]
            at = np.flatnonzero(flags)
            flags = flags[at]
            for r in range(REPEATS):
                own = at[flags >> r & 1 > 0]
                if len(own):
                    *_, (hits, codes) = self.walk(words, own, r, size, self.codes[r, size])
                    for position, code in zip(hits.tolist(), codes.tolist()):
                        found.update((position - start, item) for item, start in self.hashes[r, size].get(code, ()))
        return sorted(found)

    def exact(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Where short items stand in ``words``, and which."""
        for size, items in self.short.items():
            starts = np.flatnonzero(np.isin(words[: len(words) - size + 1], [item[0] for item in items]))
            for start in starts.tolist():
                item = items.get(tuple(words[start : start + size].tolist()))
                if item is not None:
                    yield start, item

    def matches(self, texts: list[np.ndarray]) -> list[tuple[int, int, int, int, int]]:
        """Items in texts: text, item, first word, number of words and edits, with the
        closest place for each text and item."""
        gap = np.zeros(1, np.int32)
        words = np.concatenate([x for text in texts for x in (text, gap)])
        ends = np.cumsum([len(text) + 1 for text in texts])
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for start, item in self.exact(words):
            text = int(np.searchsorted(ends, start, "right"))
            place = (0, start - int(ends[text]) + len(texts[text]) + 1, len(self.items[item]))
            best[text, item] = min(best.get((text, item), place), place)
        for start, item in self.candidates(words):
            own = self.items[item]
            # The window's middle tells the text; a start may lie before it.
            text = int(np.searchsorted(ends, max(0, start + len(own) // 2), "right"))
            if text == len(texts) or best.get((text, item), (1,))[0] == 0:
                continue
            most = int(MAX_EDITS * len(own))
            first = int(ends[text]) - len(texts[text]) - 1
            low = max(first, start - most)
            around = words[low : min(int(ends[text]) - 1, start + len(own) + most)]
            if len(set(own.tolist()) - set(around.tolist())) > most:
                continue  # every missing word is an edit
            edits, begin, end = closest(own, around)
            if edits <= most:
                place = (edits, low - first + begin, end - begin)
                best[text, item] = min(best.get((text, item), place), place)
        return [(text, item, first, n, edits) for (text, item), (edits, first, n) in best.items()]


def closest(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The fewest edits between ``item`` and any run of ``text``, and that run's bounds."""
    n = len(item)
    for start in np.flatnonzero(text[: len(text) - n + 1] == item[0]) if len(text) >= n else ():
        if np.array_equal(text[start : start + n], item):
            return 0, int(start), int(start) + n
    # Costs of matching the item's first words with a run that ends here; a cost carries
    # where its run started in its lower part, so the least cost takes it along.
    unit = len(text) + 1
    places = np.arange(len(text) + 1)
    cost = places.copy()
    for word in item:
        step = cost + unit  # leave this word out
        step[1:] = np.minimum(step[1:], cost[:-1] + unit * (text != word))
        cost = np.minimum.accumulate(step - unit * places) + unit * places  # or take in more text
    end = int(cost.argmin())
    return int(cost[end] // unit), int(cost[end] % unit), end


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 1) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, the passage's
    ``first_word`` and ``n_words`` (words of letters and digits, from 0), ``edits`` and
    ``similarity`` (1 less the share of the item's words edited).

    One row for each document and item, for the closest passage. Case and punctuation do
    not count, and scripts without spaces are compared by characters. Items of fewer than five
    words are found only as they are; those below ``min_words`` are left out, as a word or two
    may stand in any text. Null items and texts match nothing; repeated rows give repeated results. The benchmark is read in blocks of bounded size.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    schema = "doc_id long, item_id long, first_word long, n_words long, edits long, similarity double"
    names = [field.split()[0] for field in schema.split(", ")]
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    result = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in own.collect()], min_words))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                doc_ids, texts = batch.column(0).to_pylist(), [text or "" for text in batch.column(1).to_pylist()]
                for part in groups(texts) if index.items else ():
                    cut = [words_of(text) for text in texts[part]]
                    read = [np.fromiter(map(index.numbers.get, own, repeat(0)), np.int32, len(own)) for own in cut]
                    out = [
                        (doc_ids[part.start + text], item_id, first, n, edits, 1 - edits / len(index.items[item]))
                        for text, item, first, n, edits in index.matches(read)
                        for item_id in index.item_ids[item]
                    ]
                    if out:
                        kinds = [pa.float64() if name == "similarity" else pa.int64() for name in names]
                        yield batch_of([pa.array(c, kind) for c, kind in zip(zip(*out), kinds)], names)

        found = texts.mapInArrow(search, schema)
        result = found if result is None else result.union(found)
    return result
