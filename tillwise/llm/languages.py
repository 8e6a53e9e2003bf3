"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three characters by
rank. A text gets the language whose profile its own ranks differ from least: each of
its n-grams adds the distance between the two ranks, or the profile's length where the
profile lacks it. Words are lower-cased and padded with blanks; everything that is not
a letter separates words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.textarrays import Chunk, add_columns, chunks, code_points, documents

PROFILE_SIZE = 300
UNKNOWN = "und"
_TEXTS = 1 << 10  # texts of one chunk, so that text, count and position fit into one sortable number
_BLANK = 1
_letters: list[np.ndarray] = []


class Profiles(NamedTuple):
    """``ranks[i, j]`` is the rank of n-gram ``grams[i]`` in language ``j``, ``size`` where it has none."""
    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def _letter_table() -> np.ndarray:
    """Lower case of every letter, a blank for every other character."""
    if not _letters:
        table = np.full(0x110000, _BLANK, dtype=np.uint32)
        for c in range(0x110000):
            if (char := chr(c)).isalpha():
                table[c] = ord(low) if len(low := char.lower()) == 1 else c
        _letters.append(table)
    return _letters[0]


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=int)


def gram_counts(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, n-gram and count of all n-grams of a chunk's texts, shorter n-grams first, then by code point."""
    points, offsets = code_points(chunk)
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    # every text gets a blank before and after it; of neighbouring blanks one stays
    padded = np.full(len(points) + 2 * texts, _BLANK, dtype=np.uint32)
    padded[np.arange(len(points)) + 2 * owner + 1] = _letter_table()[points]
    text = np.repeat(np.arange(texts), np.diff(offsets) + 2)
    keep = np.ones(len(padded), dtype=bool)
    keep[1:] = (padded[1:] != _BLANK) | (padded[:-1] != _BLANK) | (text[1:] != text[:-1])
    padded, text = padded[keep], text[keep]
    if len(padded) < 2:
        return (np.zeros(0, dtype=np.int64),) * 3
    seen = np.zeros(0x110000, dtype=bool)
    seen[padded] = True
    chars = np.concatenate([[0], np.flatnonzero(seen)]).astype(np.uint64)  # 0: no character
    number = np.cumsum(seen).astype(np.uint64)[padded]
    bits = np.uint64(int(len(chars)).bit_length())
    second = number[1:]
    third = np.zeros(len(second), dtype=np.uint64)
    third[:-1] = np.where((padded[1:-1] != _BLANK) & (text[2:] == text[1:-1]), number[2:], 0)
    keys = ((text[:-1].astype(np.uint64) << bits | number[:-1]) << bits | second) << bits | third
    keys = np.sort(keys[text[:-1] == text[1:]])
    if not len(keys):
        return (np.zeros(0, dtype=np.int64),) * 3
    first = _runs(keys)
    keys, counts = keys[first], np.diff(np.append(first, len(keys)))
    found = []
    mask = (np.uint64(1) << bits) - np.uint64(1)
    for length in (1, 2, 3):  # a shorter n-gram occurs as often as the longer ones that it begins
        left_out = np.uint64(3 - length) * bits
        short = keys >> left_out
        first = _runs(short)
        short, total = short[first] << left_out, np.add.reduceat(counts, first)
        one, two, three = (short >> (bits + bits)) & mask, (short >> bits) & mask, short & mask
        real = (chars[one] != _BLANK) if length == 1 else (three > 0) if length == 3 else np.ones(len(short), bool)
        gram = (chars[one] << np.uint64(42)) | (chars[two] << np.uint64(21)) | chars[three]
        found.append(((short >> (bits * np.uint64(3)))[real].astype(np.int64), gram[real].astype(np.int64), total[real]))
    return tuple(np.concatenate(x) for x in zip(*found))


def top_grams(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, n-gram and rank of each text's ``size`` most frequent n-grams."""
    text, gram, count = gram_counts(chunk)
    counts = np.unique(count)  # far fewer than 2^24, however often an n-gram occurs
    order = np.sort((text << 53) | (len(counts) - 1 - np.searchsorted(counts, count)) << 29 | np.arange(len(text)))
    at = order & ((1 << 29) - 1)
    text = text[at]
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    return text[rank < size], gram[at][rank < size], rank[rank < size]


def fit_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """Learn a profile of ``size`` n-grams for each language of ``lang`` from all rows where it is not null.
    The profiles that reach the driver hold ``size`` numbers a language, whatever the table's size."""
    def count(batches):
        for chunk in chunks(batches, lambda b: b.column("text"), max_rows=_TEXTS):
            names = chunk.rows.column("lang").dictionary_encode()
            owner, gram, counts = gram_counts(chunk)
            owner = names.indices.to_numpy(zero_copy_only=False)[owner]
            for i, name in enumerate(names.dictionary.to_pylist()):
                grams, at = np.unique(gram[owner == i], return_inverse=True)
                sums = np.bincount(at, counts[owner == i], len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(sums)],
                                                 ["lang", "gram", "n"])

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
    totals = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1)
    top = ranked.where(F.col("rank") < size).select("lang", "gram", "rank").collect()
    languages, grams = sorted({r.lang for r in top}), np.array(sorted({r.gram for r in top}), dtype=np.int64)
    ranks = np.full((len(grams) + 1, len(languages)), size, dtype=np.int64)
    for r in top:
        ranks[np.searchsorted(grams, r.gram), languages.index(r.lang)] = r.rank
    return Profiles(languages, grams, ranks, size)


def identify_languages(df: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, read from the whole text alone.

    ``score`` is 1 where the text's ranks equal the profile's and 0 where the profile has none of its
    n-grams. Null, a text without letters and a run without any profile give ``und`` and 0. Of equally
    near languages the first by name wins.
    """
    def nearest(chunk: Chunk):
        texts = len(chunk.offsets) - 1
        if not profiles.languages:
            return [UNKNOWN] * texts, np.zeros(texts)
        owner, gram, rank = top_grams(chunk, profiles.size)
        at = np.searchsorted(profiles.grams, gram)
        at[at == len(profiles.grams)] = 0
        theirs = profiles.ranks[np.where(profiles.grams[at] == gram, at, len(profiles.grams))]
        apart = np.where(theirs == profiles.size, profiles.size, np.abs(theirs - rank[:, None]))
        sums = np.stack([np.bincount(owner, apart[:, j], texts) for j in range(apart.shape[1])], axis=1)
        own = np.bincount(owner, minlength=texts)
        best = sums.argmin(axis=1)
        score = np.where(own > 0, 1 - sums[np.arange(texts), best] / np.maximum(own * profiles.size, 1), 0.0)
        return [profiles.languages[b] if n else UNKNOWN for b, n in zip(best, own)], score

    return add_columns(df, text, "lang_pred string, score double", nearest, max_rows=_TEXTS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = documents(spark, folder)
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    profiles = fit_profiles(docs.where(~F.coalesce("held_out", F.lit(False))))
    return identify_languages(docs.select("doc_id", "held_out", "text"), profiles).select(
        "doc_id", "held_out", "lang_pred", "score")
