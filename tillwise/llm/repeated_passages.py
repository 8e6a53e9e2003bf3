"""Removal of passages that recur anywhere in a corpus.

A window is ``size`` consecutive words of one text. Every word that a recurring window covers
is removed. The texts are dealt into blocks of bounded size, and three passes look at them:

1. Every window keeps its smallest phrase of ``PHRASE_WORDS`` words as a mark. Equal windows have
   equal marks, so only windows whose mark recurs can recur.
2. Those windows are counted over all blocks, which confirms the recurring ones.
3. Each block builds Aho-Corasick automata of the recurring passages that its texts contain, and
   streams its texts through them to find every occurrence.

Marks and windows are counted within a block first, so that the most frequent passage of the
corpus is a single row of each block.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.textarrays import (NOT_SPACE, Chunk, Words, chunks, documents, member, whole_row, windows,
                                     with_results)

WINDOW_WORDS = 35
PHRASE_WORDS = 16
BLOCK_BYTES = 8_000_000
AUTOMATON_PASSAGES = 8_000  # of one automaton, which bounds its memory
_RESULTS = "n_words long, n_removed long, kept_text string"


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest (``pick``) of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def marks(words: Words, size: int, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The mark of each window, whether the window lies in one text, and all phrases that are marks, each
    as often as it occurs."""
    _, whole = windows(words, size)
    if not whole.any():
        return np.zeros(len(whole), dtype=np.uint64), whole, np.zeros(0, dtype=np.uint64)
    phrases, _ = windows(words, phrase)
    phrases |= np.uint64(1)
    width = size - phrase + 1
    smallest = _sliding(phrases, width, np.minimum)
    padded = np.zeros(len(phrases) + width - 1, dtype=np.uint64)
    padded[width - 1:][:len(smallest)] = np.where(whole, smallest, 0)
    chosen = _sliding(padded, width, np.maximum) == phrases  # in some window it is the smallest
    return smallest, whole, phrases[chosen]


def _counted(found: list[np.ndarray], block: int, names: list[str]) -> pa.Table:
    values, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0))
    return pa.table([pa.array(values.view(np.int64)), pa.array(np.full(len(values), block, dtype=np.int64)),
                     pa.array(counts.astype(np.int64))], names)


def recurring(counts: DataFrame) -> DataFrame:
    """The ``hash`` and ``block`` of all hashes that occur twice or more over all blocks."""
    total = F.sum("n").over(Window.partitionBy("hash"))
    return counts.withColumn("total", total).where("total > 1").select("block", "hash")


def passages(words: Words, starts: np.ndarray, size: int) -> np.ndarray:
    """Some of the recurring windows (by the place of their first words) that cover the same words as all."""
    if not len(starts):
        return starts
    new = np.concatenate([[True], np.diff(starts) > 1])
    first = np.maximum.accumulate(np.where(new, starts, 0))
    last = np.concatenate([new[1:], [True]])
    return starts[((starts - first) % size == 0) | last]


def occurrences(texts: list[Words], patterns: list[np.ndarray], size: int) -> list[np.ndarray]:
    """Where the passages begin in each chunk of texts, found by automata of a bounded number of passages each.
    A passage is a row of word hashes; automata read texts whose every word is one character."""
    found = [[] for _ in texts]
    unique = np.unique(np.concatenate(patterns), axis=0) if patterns else np.zeros((0, size), dtype=np.uint64)
    for i in range(0, len(unique), AUTOMATON_PASSAGES):
        part = unique[i:i + AUTOMATON_PASSAGES]
        known = np.unique(part)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for passage in _as_characters(part.ravel(), known, size):
            automaton.add_word(passage)
        automaton.make_automaton()
        for j, words in enumerate(texts):
            (line,) = _as_characters(words.hashes, known, len(words.hashes))
            ends = np.fromiter((end for end, _ in automaton.iter(line)), dtype=np.int64)
            found[j].append(ends - size + 1)
    return [np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in found]


def _as_characters(hashes: np.ndarray, known: np.ndarray, length: int) -> list[str]:
    """Words as characters, cut into strings of ``length``; one character stands for all unknown words."""
    at = np.searchsorted(known, hashes)
    at[at == len(known)] = 0
    codes = np.where(known[at] == hashes, at + 2, 1)
    codes += np.where(codes >= 0xD800, 0x800, 0)  # no surrogates
    line = codes.astype(np.uint32).tobytes().decode("utf-32-le")
    return [line[i:i + length] for i in range(0, len(line), length)] if line else [""]


def _clean(chunk: Chunk, words: Words, starts: np.ndarray, size: int) -> pa.Table:
    """The chunk's rows with what is left of their texts."""
    n = len(words.hashes)
    inside = words.text[np.minimum(starts + size - 1, n - 1)] == words.text[starts] if n else starts > 0
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, starts[inside], 1)
    np.add.at(change, starts[inside] + size, -1)
    removed = np.cumsum(change)[:n] > 0
    # the bytes of kept words, and a space after each but a text's last
    kept = ~removed
    start, end, text = words.start[kept], words.end[kept], words.text[kept]
    lengths = end - start
    line = np.full(int(lengths.sum()) + len(lengths), 0x20, dtype=np.uint8)
    into = np.cumsum(lengths + 1) - lengths - 1
    offset = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    line[np.repeat(into, lengths) + offset] = chunk.data[np.repeat(start, lengths) + offset]
    texts = len(chunk.offsets) - 1
    sizes = np.bincount(text, lengths + 1, texts).astype(np.int64)
    ends = np.cumsum(sizes)
    raw = line.tobytes()
    left = [raw[e - s:e - 1] if s else b"" for s, e in zip(sizes.tolist(), ends.tolist())]
    rows = chunk.rows.column("row")
    return pa.table([rows, pa.array(words.counts.astype(np.int64)),
                     pa.array(np.bincount(words.text, removed, texts).astype(np.int64)),
                     pa.array(left, pa.binary()).cast(pa.string())], ["row", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(df: DataFrame, text: str = "text", size: int = WINDOW_WORDS,
                             phrase: int = PHRASE_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``, the words that no recurring window covers, joined by spaces.

    Words are runs of anything but ASCII white space, as written. Windows are judged on the input, and the
    first occurrence counts like any other. Null has no words; a text of fewer than ``size`` words keeps all.
    """
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, round(total / block_bytes))
    spread = F.xxhash64(*[F.col(f"`{c}`") for c, kind in df.dtypes if "map<" not in kind])  # maps can't be hashed
    dealt = df.select(whole_row(df), F.pmod(spread, F.lit(blocks)).alias("block"))
    by_block = dealt.groupBy("block")
    counts = "hash long, block long, n long"
    names = ["hash", "block", "n"]

    def texts(table: pa.Table):
        for chunk in chunks(table.to_batches(), lambda b: b.column("row").field(text)):
            yield chunk, chunk.words(NOT_SPACE)

    def hashes(table: pa.Table) -> np.ndarray:
        return np.sort(table.column("hash").to_numpy().view(np.uint64))

    def count_marks(key, table):
        return _counted([marks(words, size, phrase)[2] for _, words in texts(table)], key[0].as_py(), names)

    def count_windows(key, table, marked):
        wanted, found = hashes(marked), []
        for _, words in texts(table) if len(wanted) else ():
            mark, whole, _ = marks(words, size, phrase)
            found.append(windows(words, size)[0][whole & member(mark, wanted)])
        return _counted(found, key[0].as_py(), names)

    def clean(table, confirmed):
        wanted, parts, patterns = hashes(confirmed), list(texts(table)), []
        for _, words in parts if len(wanted) else ():
            found, whole = windows(words, size)
            starts = passages(words, np.flatnonzero(whole & member(found, wanted)), size)
            patterns.append(words.hashes[starts[:, None] + np.arange(size)])
        places = occurrences([words for _, words in parts], patterns, size)
        cleaned = [_clean(chunk, words, starts, size) for (chunk, words), starts in zip(parts, places)]
        return pa.concat_tables(cleaned)

    marked = recurring(by_block.applyInArrow(count_marks, counts))
    confirmed = recurring(by_block.cogroup(marked.groupBy("block")).applyInArrow(count_windows, counts))
    schema = T.StructType([dealt.schema["row"], *T.StructType.fromDDL(_RESULTS).fields])
    cleaned = by_block.cogroup(confirmed.groupBy("block")).applyInArrow(clean, schema)
    return with_results(cleaned, df.columns, ["n_words", "n_removed", "kept_text"])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document recur elsewhere, and a digest of what is left of it."""
    docs = documents(spark, folder).select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
