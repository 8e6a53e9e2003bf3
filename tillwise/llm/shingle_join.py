"""Links between texts that share most of their word n-grams, by a sparse matrix product.

Texts are rows and n-grams (shingles) are columns of an incidence matrix, and the product of the matrix with
its transpose counts what two texts share. Two texts can only be similar enough if they share so much that one
of the first columns of both is the same, in any common order of columns. So the product is taken in blocks:

1. Rows meet in their first columns. The rarest come first, so that what many texts share seldom brings rows
   together. Only the cells between rows of fitting sizes go on.
2. For these cells, the rest of the product is added up column block by column block, and a cell is discarded
   as soon as what is left of both rows can't reach the bound that follows from their sizes.

Rows are only compared while they are not yet linked. The row that shares most of its columns with others leads
each column and is compared with all its rows, so a group of copies costs a cell for each copy, not for each pair.
Then rows that are still apart meet each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.components import connected_components
from tillwise.llm.textarrays import NOT_SPACE, Chunk, add_columns, chunks, documents, keep_buckets, keep_table, mix, span_hashes, windows
from tillwise.llm.vectors import join_totals

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: Columns are counted in so many slots, to tell common ones from rare ones. Whatever is counted together only
#: changes the order of columns, which any two rows share.
SLOTS = 1 << 18
#: The product of a cell is added up in so many blocks of columns.
COLUMN_BLOCKS = 8
#: Rows of a column that one task pairs with others.
CROWD = 2_000


def shingle_sets(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each text's distinct shingles, by text. A text of fewer words, but not none, is one shingle."""
    words = chunk.words(NOT_SPACE, lower=True)
    hashes, whole = windows(words, size)
    last = np.cumsum(words.counts)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    text = np.concatenate([words.text[:len(hashes)][whole], short])
    hashes = np.concatenate([hashes[whole], span_hashes(words.hashes, (last - words.counts)[short], last[short])])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SLOTS)).astype(np.int64)


def column_counts(df: DataFrame, text: str, size: int) -> np.ndarray:
    """How many cells of the incidence matrix fall into each slot of columns."""
    def count(batches):
        total = np.zeros(SLOTS, dtype=np.int64)
        for chunk in chunks(batches, lambda b: b.column(0)):
            total += np.bincount(_slots(shingle_sets(chunk, size)[1]), minlength=SLOTS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["slot", "n"])

    found = df.select(text).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(SLOTS, dtype=np.int64)
    total[found["slot"].to_numpy()] = found["n"].to_numpy()
    return total


def first_columns(df: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """Add to each row ``n_shingles``, ``key``, which equal sets share, ``common``, how frequent its shingles are on average,
    and ``first``: so many of its rarest columns that any similar row has one of them among its own first ones."""
    counts = column_counts(df, text, size)

    def rows(chunk: Chunk):
        owner, hashes = shingle_sets(chunk, size)
        texts = len(chunk.offsets) - 1
        frequency = counts[_slots(hashes)]
        order = np.lexsort((hashes, frequency, owner))
        ends = np.searchsorted(owner, np.arange(texts + 1))
        n = np.diff(ends)
        sums = [np.concatenate([[0], np.cumsum(x, dtype=x.dtype)]) for x in (
            mix(hashes), mix(hashes ^ np.uint64(0x9E3779B97F4A7C15)), np.log1p(frequency))]
        *key, common = (x[ends[1:]] - x[ends[:-1]] for x in sums)
        keys = pa.array([x.tobytes() for x in np.column_stack(key)], pa.binary())
        length = np.where(n > 0, n - -(-n * percent // 100) + 1, 0)
        kept = order[np.arange(len(owner)) - ends[owner] < length[owner]]
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), pa.array(hashes[kept].view(np.int64)))
        return pa.array(n), keys, pa.array(common / np.maximum(n, 1)), lists

    return add_columns(df, text, "n_shingles long, key binary, common double, first array<long>", rows)


def reaches(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], pairs: int, percent: int,
            blocks: int = COLUMN_BLOCKS) -> np.ndarray:
    """Whether 100 * shared >= percent * united columns, for each pair of rows, given as (pair, column) of both sides. The shared
    columns are added up block by block, and a pair leaves once it can't get there."""
    block = [(mix(column.copy()) % np.uint64(blocks)).astype(np.int64) for _, column in (a, b)]
    left = [np.bincount(pair * blocks + k, minlength=pairs * blocks).reshape(-1, blocks) for (pair, _), k in zip((a, b), block)]
    need = -(-percent * sum(x.sum(axis=1) for x in left) // (100 + percent))  # shared columns that the sizes ask for
    shared, alive = np.zeros(pairs, dtype=np.int64), np.ones(pairs, dtype=bool)
    for k in range(blocks):
        alive &= shared + np.minimum(*[x[:, k:].sum(axis=1) for x in left]) >= need
        cells = [(pair[own], column[own]) for (pair, column), g in zip((a, b), block) for own in [(g == k) & alive[pair]]]
        pair, column = map(np.concatenate, zip(*cells))
        order = np.lexsort((column, pair))
        pair, column = pair[order], column[order]
        shared += np.bincount(pair[1:][(pair[1:] == pair[:-1]) & (column[1:] == column[:-1])], minlength=pairs)
    return alive & (shared >= need) & (shared > 0)


def similar_cells(cells: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The keys (``a``, ``b``) of those cells (``row_a``, ``row_b``) whose texts are similar. ``texts`` stay in their buckets; only
    the texts of cells move. A row in many cells (``row_b``) is dealt to several tasks."""
    def compare(batches):
        for chunk in chunks(batches, lambda b: b.column("text_a")):
            (other,) = chunks([chunk.rows], lambda b: b.column("text_b"), max_bytes=1 << 62)
            near = reaches(shingle_sets(chunk, size), shingle_sets(other, size), chunk.rows.num_rows, percent)
            yield chunk.rows.select(["a", "b"]).filter(pa.array(near))

    place_a, place_b = (sets.select(F.col("row").alias(f"row_{x}"), F.col("place").alias(f"place_{x}")) for x in "ab")
    cells = keep_table(cells.join(place_a, "row_a").join(place_b, "row_b").select("place_a", "place_b"), "cells")
    deals = cells.groupBy("place_b").agg(F.ceil(F.count("*") / CROWD).cast("int").alias("deals"))
    dealt = cells.join(deals, "place_b").select("place_a", "place_b", F.pmod(F.xxhash64("place_a"), "deals").cast("int").alias("deal"))
    text_a, text_b = (texts.select(F.col("place").alias(f"place_{x}"), F.col("key").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    one = text_a.join(dealt, "place_a").drop("place_a")
    other = text_b.join(deals, "place_b").withColumn("deal", F.explode(F.sequence(F.lit(0), F.col("deals") - 1))).drop("deals")
    return one.join(other, ["place_b", "deal"]).select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary")


def _can_reach(a: str, b: str, percent: int):
    """Whether two rows (each with its ``size`` and the column's position ``at`` in the common order) can be similar if this column
    is the first that both have: then all that they share is from here on, and their sizes say how much it must be."""
    size_a, size_b, at_a, at_b = (F.col(f"{x}{name}") for name in ("size", "at") for x in (a, b))
    need = F.ceil((size_a + size_b) * percent / (100 + percent))
    return (at_a + need <= size_a) & (at_b + need <= size_b)


def cells_apart(met: DataFrame, percent: int) -> DataFrame:
    """All cells between rows with different roots that meet in a column. The rows of a column's most frequent root
    are only paired with the others, and crowded columns are dealt to several tasks."""
    roots = met.groupBy("column", "root").agg(F.count("*").alias("n")).groupBy("column").agg(
        F.max(F.struct("n", "root")).alias("top"), F.count("*").alias("roots"), F.sum("n").alias("rows")).where("roots > 1")
    rows = met.join(roots.select("column", "top.root", F.ceil(F.col("rows") / CROWD).cast("int").alias("deals")).withColumnRenamed(
        "root", "top"), "column").withColumn("main", F.col("root") == F.col("top"))
    row = F.struct("row", "root", "size", "at")
    one = rows.select("column", row.alias("x"), "main", F.pmod(F.xxhash64("row"), "deals").cast("int").alias("deal"))
    other = rows.where("not main").select("column", row.alias("y"), F.explode(F.sequence(F.lit(0), F.col("deals") - 1)).alias("deal"))
    return one.join(other, ["column", "deal"]).where(
        (F.col("x.root") != F.col("y.root")) & (F.col("main") | (F.col("x.row") < F.col("y.row"))) & _can_reach("x.", "y.", percent)
    ).select(F.least("x.row", "y.row").alias("row_a"), F.greatest("x.row", "y.row").alias("row_b")).distinct()


def link_rows(rows: DataFrame, source: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``root`` of all keys that similarities connect with others. ``rows`` are those of :func:`first_columns`, and
    ``source`` has their texts by ``place``."""
    row = F.xxhash64("key").alias("row")  # short, to meet by; keys themselves are linked
    first = rows.select(row, F.posexplode("first").alias("at", "column"))
    shared = first.groupBy("column").agg(F.count("*").alias("n")).where("n > 1").select("column")
    met = keep_table(first.join(shared, "column", "left_semi").distinct(), "columns")
    sets = keep_table(rows.groupBy("key").agg(F.min("place").alias("place"), F.first("common").alias("common"), F.first("n_shingles").alias(
        "size")).withColumn("row", row).join(met.select("row").distinct(), "row", "left_semi"), "sets")
    texts = keep_buckets(source.select("place", "text").join(sets.select("place", "key"), "place").dropDuplicates(["place", "key"]), "place", "texts")
    met = met.join(sets.select("row", "common", "size"), "row").withColumn("root", F.col("row"))
    links = []
    while True:
        leaders = met.groupBy("column").agg(F.max(F.struct("common", "row", "root", "size", "at")).alias("top"), F.min("root").alias("low"),
                                            F.max("root").alias("high")).where("low <> high").select("column", "top")
        met = keep_table(met.join(leaders, "column"), "columns")  # columns whose rows are all linked need no more work
        cells = met.where((F.col("root") != F.col("top.root")) & _can_reach("", "top.", percent)).select(
            F.col("row").alias("row_a"), F.col("top.row").alias("row_b")).distinct()
        met = met.drop("top")
        new = keep_table(similar_cells(cells, sets, texts, size, percent), "links")
        if new.isEmpty():
            break
        links.append(new)
        linked = connected_components(_together(links)).select(F.xxhash64("node").alias("row"), F.xxhash64("root").alias("into"))
        met = met.join(linked, "row", "left").select("column", "at", "row", "size", "common", F.coalesce("into", "root").alias("root"))
    links.append(similar_cells(cells_apart(met, percent), sets, texts, size, percent))
    return connected_components(_together(links))


def _together(tables: list[DataFrame]) -> DataFrame:
    found = tables[0]
    for table in tables[1:]:
        found = found.unionByName(table)
    return found


def linked_texts(df: DataFrame, id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                 percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every row. A text is the set of its distinct runs of ``size`` words, or its
    one run if it has fewer words. Two texts are linked when they share at least ``percent`` of all shingles that either
    has, and ``component_id`` is the smallest id that links lead to. Texts that are null or without words have no
    shingles and are linked with nothing, not even with each other; repeated rows are linked like other equal texts.
    """
    source = df.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(id, text).alias("place"))
    rows = keep_table(first_columns(source, "text", size, percent).drop("text"), "rows")
    filled = rows.where("n_shingles > 0")
    roots = link_rows(filled, source, size, percent)
    named = keep_table(filled.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).join(
        roots, F.col("key") == F.col("node"), "left").select("key", "first", "n", F.coalesce("root", "key").alias("root")), "components")
    classes = named.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("n"))
    named = join_totals(named.select("key", "root", F.col("n").alias("copies")), "root", named.count(), classes).select(
        "key", "component_id", F.col("copies").alias("n"))
    found = join_totals(filled.select("id", "n_shingles", "key"), "key", filled.count(), named)
    return found.select("id", "n_shingles", "component_id").unionByName(
        rows.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id")))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id that similar documents connect it with."""
    return linked_texts(documents(spark, folder)).withColumnRenamed("id", "doc_id")
