"""Finding and removing benchmark text in training documents with FM-indexes.

Each shard of training text gets its own FM-index: a suffix array of its words, their
Burrows-Wheeler transform in a wavelet matrix, and every ``SAMPLE``-th suffix position. All test
phrases are searched backwards at once, and their occurrences become spans to remove. Words that
no test phrase contains can't be part of an occurrence; each run of them is one separator.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.textarrays import ALPHANUMERIC, Chunk, Words, add_columns, chunks, documents, windows

PHRASE_WORDS = 10
PHRASE_BYTES = 8_000_000  # of benchmark text that tasks search at a time
SAMPLE = 8


class FMIndex:
    """An index of a row of symbols; 0 separates texts, stands at both ends, and occurs in no phrase."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])  # symbols smaller than each
        suffixes = np.zeros(n, dtype=np.int64)
        suffixes[self._ranks(symbols)] = np.arange(n)
        last = symbols[suffixes - 1]
        sampled = (suffixes % SAMPLE == 0) | (last == 0)
        self.samples, self.places = _Bits(sampled), suffixes[sampled]
        self.levels = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit) & 1 == 1
            self.levels.append((bit, _Bits(ones), int(n - ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        self.first = self._descend(np.arange(len(self.before) - 1), np.zeros(len(self.before) - 1, dtype=np.int64))

    def _ranks(self, symbols: np.ndarray) -> np.ndarray:
        """The place of every suffix in their order, by doubling the compared length. Separators differ by place."""
        ranks = self.before[symbols]
        ranks[symbols == 0] = np.arange(self.before[1])
        tied, length = np.flatnonzero(symbols), 1
        while len(tied):
            keys = ranks[tied] << 32 | ranks[tied + length]
            order = np.argsort(keys)
            tied, keys = tied[order], keys[order]
            at = np.arange(len(tied))
            group = np.concatenate([[True], keys[1:] >> 32 != keys[:-1] >> 32])
            part = np.concatenate([[True], keys[1:] != keys[:-1]])
            begin = np.maximum.accumulate(np.where(part, at, 0))
            ranks[tied] = (keys >> 32) + begin - np.maximum.accumulate(np.where(group, at, 0))
            tied = tied[~part | ~np.concatenate([part[1:], [True]])]
            length *= 2
        return ranks

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            before = ones.rank(place)
            place = np.where((symbol >> bit) & 1 == 1, zeros + before, place - before)
        return place

    def step(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where the suffixes before ``place`` stand when ``symbol`` is put in front of them."""
        return self.before[symbol] + self._descend(symbol, place) - self.first[symbol]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The phrase and the place of each occurrence; phrases end in the last column."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.before[-1])
        live = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            on = live[lengths[live] >= back]
            symbol = phrases[on, -back]
            low[on], high[on] = self.step(symbol, low[on]), self.step(symbol, high[on])
            live = live[low[live] < high[live]]
        counts = (high - low)[live]
        rows = np.repeat(low[live], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(live, counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        places, walking, steps = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows)), 0
        while len(walking):
            known = self.samples.get(rows)
            places[walking[known]] = self.places[self.samples.rank(rows[known])] + steps
            walking, rows = walking[~known], rows[~known]
            at, symbol = rows, np.zeros(len(rows), dtype=np.int64)
            for bit, ones, zeros in self.levels:
                one, before = ones.get(at), ones.rank(at)
                symbol |= one.astype(np.int64) << bit
                at = np.where(one, zeros + before, at - before)
            rows, steps = self.before[symbol] + at - self.first[symbol], steps + 1
        return places


class _Bits:
    """A row of bits that counts the ones before a place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, dtype=np.uint8)]).view(np.uint64)
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones[at >> 6] + np.bitwise_count(self.words[at >> 6] & low)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


class Phrases(NamedTuple):
    """Distinct test phrases as rows of numbers of ``vocabulary`` (from 1), and the items that hold each."""
    vocabulary: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    item: np.ndarray    # by phrase, see ``first``
    first: np.ndarray
    names: list[str]


def test_phrases(items: list[tuple], size: int = PHRASE_WORDS) -> Phrases:
    """All runs of ``size`` words of the items (id, text); an item of fewer words, but not none, is one phrase."""
    names = sorted({str(i) for i, _ in items if i is not None})
    places = {name: i for i, name in enumerate(names)}
    numbers = np.array([places.get(str(i), -1) if i is not None else -1 for i, _ in items], dtype=np.int64)
    batch = pa.record_batch([pa.array([t for _, t in items], pa.string())], ["text"])
    hashes, lengths, item = [np.zeros((0, size), dtype=np.uint64)], [], []
    for chunk in chunks([batch], lambda b: b.column(0)):
        words = chunk.words(ALPHANUMERIC, lower=True)
        starts = np.flatnonzero(windows(words, size)[1])
        hashes.append(words.hashes[starts[:, None] + np.arange(size)].reshape(-1, size))
        lengths += [size] * len(starts)
        item += (words.text[starts] + chunk.first).tolist()
        ends = np.cumsum(words.counts)
        for i in np.flatnonzero((words.counts > 0) & (words.counts < size)):
            row = np.zeros((1, size), dtype=np.uint64)
            row[0, size - words.counts[i]:] = words.hashes[ends[i] - words.counts[i]:ends[i]]
            hashes.append(row)
            lengths.append(words.counts[i])
            item.append(chunk.first + i)
    table = np.column_stack([np.concatenate(hashes), np.array(lengths, dtype=np.uint64)])
    unique, at = np.unique(table, axis=0, return_inverse=True)
    at, lengths = at.ravel(), unique[:, size].astype(np.int64)
    used = np.arange(size) >= size - lengths[:, None]
    vocabulary = np.unique(unique[:, :size][used])
    rows = np.where(used, np.searchsorted(vocabulary, unique[:, :size]) + 1, 0)
    order = np.argsort(at, kind="stable")
    owners = numbers[np.array(item, dtype=np.int64)[order]] if item else numbers[:0]
    return Phrases(vocabulary, rows, lengths, owners, np.searchsorted(at[order], np.arange(len(unique) + 1)), names)


def occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """The phrase and first word of every occurrence in a chunk of texts."""
    none = np.zeros(0, dtype=np.int64)
    if not len(words.hashes) or not len(phrases.rows):
        return none, none
    at = np.searchsorted(phrases.vocabulary, words.hashes)
    at[at == len(phrases.vocabulary)] = 0
    # a separator before every text, and one for each run of other words
    into = np.arange(len(at)) + words.text + 1
    symbols, word = np.zeros(into[-1] + 2, dtype=np.int64), np.zeros(into[-1] + 2, dtype=np.int64)
    symbols[into] = np.where(phrases.vocabulary[at] == words.hashes, at + 1, 0)
    word[into] = np.arange(len(at))
    keep = np.concatenate([[True], (symbols[1:] > 0) | (symbols[:-1] > 0)])
    symbols, word = symbols[keep], word[keep]
    if symbols[-1]:
        symbols, word = np.append(symbols, 0), np.append(word, 0)
    if not symbols.any():
        return none, none
    known = phrases.rows.max(axis=1) <= symbols.max()  # the index knows no larger symbols
    found, place = FMIndex(symbols).search(phrases.rows[known], phrases.lengths[known])
    return np.flatnonzero(known)[found], word[place]


def _lists(owner: np.ndarray, values: pa.Array, texts: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(texts + 1)), pa.int32()), values)


def _search(chunk: Chunk, phrases: Phrases, before: bool):
    """Words, merged spans to remove, and the items found, by text; with ``before``, joined with those that the
    rows have from an earlier part of the benchmark."""
    words, texts = chunk.words(ALPHANUMERIC, lower=True), len(chunk.offsets) - 1
    phrase, start = occurrences(words, phrases)
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + phrases.lengths[phrase], -1)
    if before:
        earlier = chunk.rows.column(0).field("spans")
        first = np.repeat(chunk.offsets[:-1], pc.list_value_length(earlier).to_numpy()) + earlier.flatten().field("start").to_numpy()
        first = np.searchsorted(words.start, first)
        np.add.at(change, first, 1)
        np.add.at(change, first + earlier.flatten().field("words").to_numpy(), -1)
    hit = np.cumsum(change)[:-1] > 0
    new = np.concatenate([[True], words.text[1:] != words.text[:-1]]) if len(hit) else hit
    begins = np.flatnonzero(hit & (new | ~np.concatenate([[False], hit[:-1]])))
    ends = np.flatnonzero(hit & np.concatenate([new[1:] | ~hit[1:], [True]])) + 1 if len(hit) else begins
    # bytes of the text, from the span's first word to the next word that stays
    base = chunk.offsets[words.text[begins]]
    spans = pa.StructArray.from_arrays([pa.array(words.start[begins] - base), pa.array(words.end[ends - 1] - base),
                                        pa.array(ends - begins)], ["start", "end", "words"])
    counts = phrases.first[phrase + 1] - phrases.first[phrase]
    at = np.repeat(phrases.first[phrase], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    item, owner = phrases.item[at], np.repeat(words.text[start], counts)
    pairs = np.unique((owner << 32 | item)[item >= 0])
    names = pa.array(phrases.names, pa.string()).take(pa.array(pairs & 0xFFFFFFFF))
    items = _lists(pairs >> 32, names, texts)
    if before:
        both = zip(items.to_pylist(), chunk.rows.column(0).field("item_ids").to_pylist())
        items = pa.array([sorted({*new, *old}) for new, old in both], pa.list_(pa.string()))
    return pa.array(words.counts.astype(np.int64)), _lists(words.text[begins], spans, texts), items


_SPANS = "array<struct<start: long, end: long, words: long>>"


def find_benchmark_text(df: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", size: int = PHRASE_WORDS) -> DataFrame:
    """Add ``n_words``, ``item_ids`` (of the items found, as sorted strings) and ``spans`` to remove: their first
    and last byte in the text's UTF-8 and their number of words.

    Words are runs of ASCII letters, digits and characters beyond ASCII, without regard to the case of A-Z. A null
    text has none. Items without an id are removed but not listed. The benchmark is searched in parts of
    ``PHRASE_BYTES``, so its size is not limited by a task's memory.
    """
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // PHRASE_BYTES)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        phrases = test_phrases([(r.id, r.text) for r in rows], size)
        df = add_columns(df, text, f"n_words long, spans {_SPANS}, item_ids array<string>",
                         lambda chunk, phrases=phrases, part=part: _search(chunk, phrases, part > 0))
    return df


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds, and of which items."""
    found = find_benchmark_text(documents(spark, folder).select("doc_id", "text"), documents(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
