"""Near duplicates by weighted MinHash of word shingles.

A text is a bag of five-word shingles with their counts. Signatures come from Poisson
processes: every shingle has one process for each level of weight (0-1, 1-2, 2-4, 4-8, ...),
whose points carry a time, a register and a place within the level. A shingle of weight w
owns the points below w, and each register keeps the earliest point of the whole bag. Two
bags agree in a register with the probability of their weighted Jaccard similarity, and a
text needs few points, since none after the latest register's time counts.

Texts that share a band of registers meet in a bucket. There the best connected text leads: it
is compared with all others, and retires. Buckets whose texts do not all belong together yet go
on with the next leader, for as long as a round still finds links. So a group of copies costs a
comparison for each copy and round, never one for each pair.

Texts that no leader resembles can still resemble each other, such as two letters from one form.
What the leaders leave apart is joined by its rarest shingles: two similar texts share so many
shingles that one of them is among the first of both, in any common order. With the rarest
first, what a whole family of texts has in common comes too late to make a pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.components import connected_components
from tillwise.llm.textarrays import (ALPHANUMERIC, Chunk, add_columns, chunks, documents, keep_table, mix,
                                     span_hashes, whole_row, windows)
from tillwise.llm.vectors import join_totals

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SIZE = 25, 5
#: Shingles are counted in so many slots, to tell common ones from rare ones.
SLOTS = 1 << 20
#: Texts are joined by steps of size, each so much larger than the one before.
SIZE_STEP = 1.05


def shingle_counts(chunk: Chunk, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each text's distinct shingles of lower-case words. A text of fewer words,
    but not none, is one shingle."""
    words = chunk.words(ALPHANUMERIC, lower=True)
    hashes, whole = windows(words, size)
    last = np.cumsum(words.counts)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    text = np.concatenate([words.text[:len(hashes)][whole], short])
    hashes = np.concatenate([hashes[whole], span_hashes(words.hashes, (last - words.counts)[short], last[short])])
    keys = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return text[order][first], hashes[order][first], np.diff(np.append(first, len(keys)))


def signatures(chunk: Chunk, registers: int) -> np.ndarray:
    """The earliest point's time by text and register; infinite for texts without words."""
    text, hashes, weight = shingle_counts(chunk)
    texts = len(chunk.offsets) - 1
    earliest = np.full(texts * registers, np.inf)
    levels = [(text, mix(hashes), np.ones(len(text), dtype=np.int64), np.zeros(len(text), dtype=np.int64), weight)]
    width, level = 1, 1
    while len(heavy := np.flatnonzero(weight > width)):  # the level of weights from width to 2 * width
        levels.append((text[heavy], mix(hashes[heavy] + np.uint64(level)), np.full(len(heavy), width),
                       np.full(len(heavy), width), weight[heavy]))
        width, level = 2 * width, level + 1
    text, seed, rate, floor, weight = map(np.concatenate, zip(*levels))
    time, drawn = np.zeros(len(text)), 0
    while len(text):
        n = max(1, min(64, 30_000 // len(text)))  # points a process draws at once
        draws = np.arange(drawn, drawn + n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        bits = mix(seed[:, None] + draws)
        waits = -np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / rate[:, None]
        waits[:, 0] += time
        times = np.cumsum(waits, axis=1)
        bits = mix(bits)
        place = floor[:, None] + (((bits >> np.uint64(32)) * rate[:, None].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        register = text[:, None] * registers + ((bits & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)
        owned = place < weight[:, None]
        np.minimum.at(earliest, register[owned], times[owned])
        latest = earliest.reshape(texts, registers).max(axis=1)
        drawn, time = drawn + n, times[:, -1]
        on = time < latest[text]
        text, seed, rate, floor, weight, time = (x[on] for x in (text, seed, rate, floor, weight, time))
    return earliest.reshape(texts, registers)


def band_hashes(chunk: Chunk, bands: int, size: int) -> tuple[pa.Array]:
    """One hash for each band of registers; null for texts without words."""
    found = signatures(chunk, bands * size)
    values = found.view(np.uint64).reshape(len(found), bands, size)
    hashes = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), values.shape[:2])
    for i in range(size):
        hashes = mix(hashes * np.uint64(31) + values[:, :, i])
    ends = pa.array(np.arange(len(found) + 1) * bands, pa.int32())
    return (pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64).ravel()), mask=pa.array(np.isinf(found[:, 0]))),)


def similarities(pairs: pa.RecordBatch) -> np.ndarray:
    """Shared over united shingles, counted with their weights, of the columns ``text_a`` and ``text_b``."""
    found = []
    for chunk in chunks([pairs], lambda b: b.column("text_a")):
        (other,) = chunks([chunk.rows], lambda b: b.column("text_b"), max_bytes=1 << 62)
        sides = [shingle_counts(x) for x in (chunk, other)]
        text, hashes, count = map(np.concatenate, zip(*sides))
        keys = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        keys, text, count = keys[order], text[order], count[order]
        twice = np.flatnonzero(keys[1:] == keys[:-1])
        shared = np.bincount(text[twice], np.minimum(count[twice], count[twice + 1]), chunk.rows.num_rows)
        total = np.bincount(text, count, chunk.rows.num_rows)
        found.append(shared / np.maximum(total - shared, 1))
    return np.concatenate(found) if found else np.zeros(0)


def similar_pairs(pairs: DataFrame, texts: DataFrame, at_least: float) -> DataFrame:
    """Those pairs of keys (``a``, ``b``) whose texts reach the similarity."""
    def compare(batches):
        for batch in batches:
            near = pa.array(similarities(batch) >= at_least)
            yield batch.select(["a", "b"]).filter(near)

    sides = [texts.select(F.col("key").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(
        compare, pairs.select("a", "b").schema)


def single_shingles(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of all shingles. The copies of a shingle within a text have different hashes, the same in every text."""
    text, hashes, count = shingle_counts(chunk)
    copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(text, count), mix(np.repeat(hashes, count) + copy.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingle_frequencies(texts: DataFrame) -> np.ndarray:
    """How many shingles of the column ``text`` fall into each slot."""
    def count(batches):
        total = np.zeros(SLOTS, dtype=np.int64)
        for chunk in chunks(batches, lambda b: b.column("text")):
            total += np.bincount((single_shingles(chunk)[1] % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    found = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(SLOTS, dtype=np.int64)
    total[found["slot"].to_numpy()] = found["n"].to_numpy()
    return total


def first_shingles(texts: DataFrame, at_least: float) -> DataFrame:
    """The rarest shingles of each text (``key``, ``root``, ``text``), by which it must meet every similar one.

    ``size`` counts the text's shingles. A shingle can be the first that two similar texts share only if enough
    others follow it, so each holds for texts of up to ``most`` shingles.
    """
    frequencies = shingle_frequencies(texts)

    def cut(batches):
        for chunk in chunks(batches, lambda b: b.column("text")):
            text, shingle = single_shingles(chunk)
            order = np.lexsort((shingle, frequencies[(shingle % np.uint64(SLOTS)).astype(np.int64)], text))
            text, shingle = text[order], shingle[order]
            ends = np.cumsum(np.bincount(text, minlength=chunk.rows.num_rows))
            size = np.diff(ends, prepend=0)[text]
            most = np.floor((ends[text] - np.arange(len(text))) * (1 + at_least) / at_least - size + 1e-6).astype(np.int64)
            first = most >= at_least * size - 1e-6
            rows = chunk.rows.select(["key", "root"]).take(pa.array(text[first]))
            yield pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(x[first]) for x in (shingle.view(np.int64), size, most))],
                                             ["key", "root", "shingle", "size", "most"])

    schema = texts.select("key", "root", F.lit(0).cast("long").alias("shingle"), F.lit(0).cast("long").alias("size"),
                          F.lit(0).cast("long").alias("most")).schema
    return texts.select("key", "root", "text").mapInArrow(cut, schema)


def likely_pairs(texts: DataFrame, at_least: float) -> DataFrame:
    """Pairs of keys (``a``, ``b``) with different roots, among them all whose texts reach the similarity.

    In each group of texts that a shingle brings together, those of the most frequent root are only paired
    with the others. So copies that are linked already cost no pairs.
    """
    def step(size: Column) -> Column:
        return F.floor(F.log(size.cast("double")) / math.log(SIZE_STEP))

    rows = keep_table(first_shingles(texts, at_least), "shingles")
    mixed = rows.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    rows = rows.join(mixed.select("shingle"), "shingle")
    size, most = F.col("size"), F.col("most")
    largest, smallest = F.floor(size / at_least + 1e-6), F.greatest(F.ceil(size * at_least - 1e-6), F.lit(1))
    as_smaller = rows.where("most >= size").select("*", F.lit(True).alias("smaller"), step(size).alias("low"), F.explode(
        F.sequence(step(size), step(F.least(most, largest)))).alias("high"))
    as_larger = rows.where(most >= smallest).select("*", F.lit(False).alias("smaller"), F.explode(
        F.sequence(step(smallest), step(F.least(most, size)))).alias("low"), step(size).alias("high"))
    group = ["shingle", "low", "high"]
    rows = keep_table(as_smaller.unionByName(as_larger), "shingles")
    roots = rows.groupBy(*group, "root").agg(F.count("*").alias("n")).groupBy(group).agg(
        F.max(F.struct("n", "root")).alias("top"), F.count("*").alias("roots")).where("roots > 1")
    rows = rows.join(roots.select(*group, F.col("top.root").alias("top")), group).withColumn("main", F.col("root") == F.col("top"))
    one = rows.where("smaller").select(*group, F.explode(F.when(F.col("main"), F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True)))).alias("main"), F.struct("key", "root", "size", "most").alias("x"))
    other = rows.where("not smaller").select(*group, "main", F.struct("key", "root", "size", "most").alias("y"))
    return one.join(other, [*group, "main"]).where("x.root <> y.root and x.size <= y.most and y.size <= x.most").select(
        F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()


def link_texts(signed: DataFrame, texts: DataFrame, at_least: float) -> DataFrame:
    """``node`` and ``root`` of all texts (``key``, ``bands``) that links of the similarity connect."""
    rows = signed.select("key", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    rows = rows.join(sizes, "band")
    degree = rows.groupBy("key").agg(F.sum("n").alias("degree"))
    members = keep_table(rows.select("key", "band").join(degree, "key").select(
        "band", "key", F.struct("degree", "key").alias("place")), "buckets")
    met = members.select("key").distinct()
    texts = keep_table(texts.join(met, "key", "left_semi").dropDuplicates(["key"]).select("key", "text"), "texts")
    links = texts.select(F.col("key").alias("a"), F.col("key").alias("b")).where("false")
    members = members.withColumn("root", F.col("key"))
    while True:
        leaders = members.groupBy("band").agg(F.max(F.struct("place", "root")).alias("top"), F.min("root").alias("low"),
                                              F.max("root").alias("high")).where("low <> high")
        members = keep_table(members.join(leaders.select("band", "top"), "band"), "buckets")
        pairs = members.where("root <> top.root").select(F.least("key", "top.place.key").alias("a"),
                                                         F.greatest("key", "top.place.key").alias("b")).distinct()
        new = keep_table(similar_pairs(pairs, texts, at_least), "near")
        members = members.where("place < top.place")
        if new.isEmpty():
            break
        links = links.unionByName(new)
        members = members.select("band", "key", "place").join(connected_components(links), F.col("key") == F.col("node"), "left").select(
            "band", "key", "place", F.coalesce("root", "key").alias("root"))
    apart = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    apart = members.join(apart, "band", "left_semi").select("key", "root").distinct()
    pairs = likely_pairs(keep_table(texts.join(apart, "key"), "apart"), at_least)
    return connected_components(links.unionByName(similar_pairs(pairs, texts, at_least)))


def _text_key(id: str, text: str) -> Column:
    """One key for equal texts; a null text has its id's."""
    alone = F.concat(F.lit("null "), F.coalesce(F.col(id).cast("string"), F.lit(""))).cast("binary")
    return F.when(F.col(text).isNull(), alone).otherwise(F.unhex(F.md5(text)))


def duplicate_classes(df: DataFrame, id: str = "doc_id", text: str = "text", at_least: float = SIMILARITY,
                      bands: int = BANDS, band_size: int = BAND_SIZE) -> DataFrame:
    """The class of every row: ``id``, ``key`` (of its text), ``class_id`` and ``class_key``.

    Equal texts are in one class, and so are texts that a chain of similarities of at least ``at_least``
    connects. ``class_id`` is the smallest id of the class and ``class_key`` the key of a text that has it.
    A null text is in a class of its own id; texts without any word are only equal or not.
    """
    keyed = df.select(F.col(id).alias("id"), F.col(text).alias("text"), _text_key(id, text).alias("key"))
    signed = keep_table(add_columns(keyed, "text", "bands array<long>", lambda c: band_hashes(c, bands, band_size))
                        .select("id", "key", "bands"), "signatures")
    distinct = signed.where("bands is not null").groupBy("key").agg(F.first("bands").alias("bands"))
    roots = link_texts(distinct, keyed.select("key", "text"), at_least)
    found = keep_table(signed.select("id", "key").join(roots, F.col("key") == F.col("node"), "left").select(
        "id", "key", F.coalesce("root", "key").alias("root")), "classes")
    smallest = found.groupBy("root").agg(F.min(F.struct("id", "key")).alias("first"), F.count("*").alias("n"))
    return join_totals(found, "root", found.count(), smallest).select(
        "id", "key", F.col("first.id").alias("class_id"), F.col("first.key").alias("class_key"))


def keep_one_of_each_class(df: DataFrame, id: str = "doc_id", text: str = "text", at_least: float = SIMILARITY) -> DataFrame:
    """One row of each class, with the smallest id; of repeated rows, one."""
    classes = duplicate_classes(df, id, text, at_least)
    firsts = classes.select(F.col("class_id").alias("_id"), F.col("class_key").alias("_key")).distinct()
    rows = df.select(whole_row(df), F.col(id).alias("_id"), _text_key(id, text).alias("_key"))
    kept = rows.join(firsts, rows["_id"].eqNullSafe(firsts["_id"]) & (rows["_key"] == firsts["_key"]), "left_semi")
    return kept.dropDuplicates(["_id", "_key"]).select("row.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among its near and exact copies."""
    return duplicate_classes(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))
