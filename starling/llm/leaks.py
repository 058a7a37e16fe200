"""Benchmark passages inside training documents, found despite replaced words.

A run of equal words breaks at every replaced word. Spaced seeds do not: each
mask reads five words at fixed places and skips those between them, so a
passage is found when one placement of one mask meets no replaced word. Words
under the masks are hashed for benchmark and documents alike, and equal hashes
are hits. Around each hit the two texts are laid side by side, and a leak is
confirmed when at least four fifths of the words in some window agree.

Items of fewer than eight words have masks of their own: all words, and from
five words on, all but one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.texts import read_table, slices, texts

#: Places of the words that each mask reads. Together they meet every way to replace 4 of 20 words.
MASKS = ((0, 1, 2, 3, 5), (0, 1, 4, 5, 6), (0, 1, 6, 7, 8))
WINDOW = 20
MIN_AGREEMENT = 0.8
#: Items with fewer words than this are looked up by (nearly) all their words.
SHORT_WORDS = 8
#: Benchmark characters held by a task at a time; a larger benchmark is searched block by block.
BLOCK_CHARS = 20_000_000
#: ASCII punctuation and symbols as spaces; all else as it is.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
FACTORS = np.array([xxhash.xxh64_intdigest(b"place %d" % i) | 1 for i in range(SHORT_WORDS)], "u8")


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words in lower case, without punctuation."""
    words = text.lower().encode().translate(PLAIN).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))


def masks_for(n_words: int) -> tuple[tuple[int, ...], ...]:
    """The masks that find every item of so many words in which at most one word in five is replaced."""
    if n_words >= SHORT_WORDS:
        return MASKS
    whole = tuple(range(n_words))
    if n_words - 1 < MIN_AGREEMENT * n_words:
        return (whole,) if whole else ()
    # Placed twice, the mask without the last word also finds items without their first.
    return whole, whole[:-1], *(whole[:k] + whole[k + 1:] for k in whole[1:-1])


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """One hash for every placement of the mask on the words."""
    n = max(0, len(words) - mask[-1])
    total = np.full(n, hash(mask) & 0xFFFFFFFF, "u8")
    for factor, place in zip(FACTORS, mask):
        total += words[place:place + n] * factor
    return total ^ total >> np.uint64(31)


class SeedIndex:
    """Seeds of a block of benchmark items, with the words to verify hits."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.words = [word_hashes(text) for _, text in items]
        own = [(seeds(words, mask), item) for item, words in enumerate(self.words) for mask in masks_for(len(words))]
        self.masks = sorted({mask for words in self.words for mask in masks_for(len(words))})
        found = np.concatenate([np.empty(0, "u8"), *(s for s, _ in own)])
        item = np.concatenate([np.empty(0, "i8"), *(np.full(len(s), i) for s, i in own)])
        at = np.concatenate([np.empty(0, "i8"), *(np.arange(len(s)) for s, _ in own)])
        order = np.argsort(found, kind="stable")
        self.seeds, self.item, self.at = found[order], item[order], at[order]
        self.known = np.zeros(1 << 22, bool)
        self.known[self.seeds >> np.uint64(42)] = True

    def leaks(self, words: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """Per leaked item its best agreement in a window, the window's first word in the text and its length."""
        lined_up = set()
        for mask in self.masks:
            latest = {}  # all hits of a short item agree alike, so one is enough
            own = seeds(words, mask)
            places = np.flatnonzero(self.known[own >> np.uint64(42)])
            first, last = (np.searchsorted(self.seeds, own[places], side) for side in ("left", "right"))
            for place, a, b in zip(places[last > first].tolist(), first[last > first].tolist(), last[last > first].tolist()):
                hits = zip(self.item[a:b].tolist(), self.at[a:b].tolist())
                if mask in MASKS:
                    lined_up.update((item, place - at) for item, at in hits)
                else:
                    latest.update((hit, place) for hit in hits)
            lined_up.update((item, place - at) for (item, at), place in latest.items())
        best: dict[int, tuple[float, int, int]] = {}
        for item, shift in lined_up:
            of = self.words[item]
            low, high = max(0, -shift), min(len(of), len(words) - shift)
            agree = np.zeros(len(of) + 1, "i8")
            agree[low + 1:high + 1] = of[low:high] == words[low + shift:high + shift]
            total, window = np.cumsum(agree), min(WINDOW, len(of))
            shares = (total[window:] - total[:-window]) / window
            k = int(shares.argmax())
            if shares[k] >= MIN_AGREEMENT:
                found = (float(shares[k]), max(0, k + shift), window)
                best[item] = max(best.get(item, found), found)
        return best


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, agreement, first_word, n_words) for every benchmark item found in a row of ``docs`` (doc_id, text).

    ``benchmark`` has item_id and text. Items shorter than a window must agree
    as a whole, those of fewer than five words exactly. NULL texts and texts
    without words are never found. A repeated item_id counts as one item
    per row. No result row is repeated for one row of ``docs`` and one of ``benchmark``.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    n_blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    kinds = "doc_id long, item_id long, agreement double, first_word long, n_words long"
    found = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        held = spark.sparkContext.broadcast(SeedIndex([(r["item_id"], r["text"]) for r in rows]))  # about BLOCK_CHARS

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            index = held.value
            for batch in slices(batches):
                out = [(doc_id, index.ids[item], *leak) for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch))
                       for item, leak in index.leaks(word_hashes(text)).items()]
                if out:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), ["doc_id", "item_id", "agreement", "first_word", "n_words"])

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, kinds)
        found = part if found is None else found.unionByName(part)
    return found


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
