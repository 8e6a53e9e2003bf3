"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters has a rolling hash, and every ``WINDOW`` neighbouring hashes keep
their smallest, the rightmost of equal ones. So two texts that share ``GRAM + WINDOW - 1``
characters in a row share a fingerprint hash, and the kept positions tell where.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.textarrays import Chunk, add_columns, chunks, code_points, documents, mix, span_hashes

GRAM, WINDOW = 10, 30
BLOCKS = 4  # for each shuffle partition


def winnow(points: np.ndarray, offsets: np.ndarray, gram: int = GRAM, window: int = WINDOW):
    """Text, hash and position of the kept grams, by text and position. A text with fewer characters than a gram,
    but not none, is one gram; one with fewer grams than a window keeps its smallest."""
    lengths = np.diff(offsets)
    values = mix(points.astype(np.uint64) + np.uint64(1))
    size = np.where(lengths > 0, np.maximum(lengths - gram + 1, 1), 0)  # grams of each text
    text = np.repeat(np.arange(len(lengths)), size)
    first = np.cumsum(size) - size
    place = np.arange(len(text)) - first[text]
    start = offsets[:-1][text] + place
    hashes = span_hashes(values, start, np.minimum(start + gram, offsets[1:][text])) >> np.uint64(32)
    # one number orders by hash, then the rightmost first; windows at a text's end are cut short there
    keys = hashes << np.uint64(31) | (np.uint64((1 << 31) - 1) - place.astype(np.uint64) % np.uint64(1 << 31))
    best, width = keys.copy(), 1
    left = size[text] - place  # grams from here to the text's end
    while width < window:
        step = min(width, window - width)
        best[:-step] = np.where(left[:-step] > step, np.minimum(best[:-step], best[step:]), best[:-step])
        width += step
    full = (left >= window) | (place == 0)
    place = (1 << 31) - 1 - (best[full] & np.uint64((1 << 31) - 1)).astype(np.int64)
    kept = np.unique(first[text[full]] + place)
    return text[kept], hashes[kept].astype(np.int64), kept - first[text[kept]]


def add_fingerprints(df: DataFrame, text: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Add ``grams``, the kept hashes of each text with their positions in characters. Null counts as empty
    and has none."""
    def compute(chunk: Chunk):
        owner, hashes, place = winnow(*code_points(chunk), gram, window)
        pairs = pa.StructArray.from_arrays([pa.array(hashes), pa.array(place)], ["hash", "position"])
        ends = np.searchsorted(owner, np.arange(len(chunk.offsets)))
        return (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs),)

    return add_columns(df, text, "grams array<struct<hash: long, position: long>>", compute)


def _fingerprints(texts: list[str], gram: int, window: int) -> list[np.ndarray]:
    """The distinct kept hashes of each text, sorted."""
    found = []
    for chunk in chunks([pa.record_batch([pa.array(texts, pa.string())], ["text"])], lambda b: b.column(0)):
        owner, hashes, _ = winnow(*code_points(chunk), gram, window)
        keys = np.unique(owner << 32 | hashes)
        found += np.split(keys & 0xFFFFFFFF, np.searchsorted(keys >> 32, np.arange(1, len(chunk.offsets) - 1)))
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over united hashes; two empty fingerprints are equal."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def beside_next(df: DataFrame, id: str, blocks: int) -> DataFrame:
    """Deal rows into about ``blocks`` blocks of neighbouring ids, which are numbers; null ids are a last ``block``. A block
    also gets the row that ``follows`` it: the next block's first, and for the last block the first of all. Blocks begin at
    ids of the table, so a block's first row is known by its id alone and rows move once. Only those ids reach the driver."""
    seen = df.agg(F.count("*").alias("rows"), F.count(id).alias("known"), F.min(F.col(id).cast("double")).alias("least")).first()
    parts = max(1, min(blocks, seen.known))
    edges = df.agg(F.percentile_approx(id, [i / parts for i in range(1, parts)], 10 * parts)).first()[0] if parts > 1 else []
    edges = sorted({float(e) for e in edges if e > seen.least})
    last = len(edges) + (seen.rows > seen.known > 0)

    def block(begins: list[float], name: str) -> Bucketizer:
        return Bucketizer(splits=[-math.inf, *begins, math.inf], inputCol="place", outputCol=name, handleInvalid="keep")

    placed = df.withColumn("place", F.col(id).cast("double"))
    if edges:
        # where blocks begin just after their first id, that id falls into the block before
        placed = block([math.nextafter(e, math.inf) for e in edges], "before").transform(block(edges, "own").transform(placed))
    else:
        placed = placed.withColumns({"own": F.lit(0.0), "before": F.lit(0.0)})
    own = F.when(F.col("place").isNull(), F.lit(float(last))).otherwise(F.col("own"))
    before = F.when(F.col("place").isNull(), F.lit(float(max(last - 1, 0)))).when(
        F.col("place") == F.lit(seen.least), F.lit(float(last))).when(F.col("before") < F.col("own"), F.col("before"))
    places = F.array_compact(F.array(F.struct(own.alias("block"), F.lit(False).alias("follows")),
                                     F.when(before.isNotNull(), F.struct(before.alias("block"), F.lit(True).alias("follows")))))
    return placed.select(*df.columns, F.inline(places))


def compare_with_edits(df: DataFrame, id: str = "doc_id", text: str = "text", gram: int = GRAM, window: int = WINDOW,
                       blocks: int | None = None) -> DataFrame:
    """Fingerprint every text (null counts as empty) and an edited copy, whose last quarter is replaced by as many
    characters from the start of the next text by ``id``, and say how near the fingerprints are.

    Ids are whole numbers. Rows that share one count as neighbours in any order. By default there are a few ``blocks`` for each
    shuffle partition; each is read in order, a chunk of texts at a time."""
    def compare(batches):
        waiting = pa.table({"id": pa.array([], pa.int64()), "text": pa.array([], pa.string()), "follows": pa.array([], pa.bool_())})
        for chunk in chunks(batches, lambda b: b.column(1)):
            # a text waits for the one after it; what follows a block comes last in it and is only looked at
            table = pa.concat_tables([waiting, pa.Table.from_batches([chunk.rows]).cast(waiting.schema)])
            waiting = table.slice(table.num_rows - 1)
            texts = [x or "" for x in table.column("text").to_pylist()]
            prints = _fingerprints(texts, gram, window)
            own = [i for i, follows in enumerate(table.column("follows").to_pylist()[:-1]) if not follows]
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 4] + texts[i + 1][:len(texts[i]) // 4] for i in own]
            other = _fingerprints(edited, gram, window)
            yield pa.record_batch([
                table.column("id").take(pa.array(own, pa.int64())).combine_chunks(), pa.array([len(texts[i]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited], pa.string()),
                *(pa.array([x.astype(">u4").tobytes().hex() for x in side], pa.string()) for side in ([prints[i] for i in own], other)),
                pa.array([likeness(prints[i], x) for i, x in zip(own, other)], pa.float64()),
                pa.array([likeness(prints[i], prints[i + 1]) for i in own], pa.float64())],
                ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    blocks = blocks or BLOCKS * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = beside_next(df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")), "id", blocks)
    return rows.repartition("block").sortWithinPartitions("block", "follows", "id").select("id", "text", "follows").mapInArrow(
        compare, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how near it is to an edited copy and to the next document."""
    return compare_with_edits(documents(spark, folder)).withColumnRenamed("id", "doc_id")
