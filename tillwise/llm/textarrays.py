"""Text columns as numpy arrays: words, word hashes and word windows of whole batches.

Tasks read Arrow batches and work on the UTF-8 bytes of many texts at once, in
chunks of bounded size, so that a task's memory does not depend on how many rows
Spark puts into a batch. All hashes are 64-bit and depend on the words alone, so
equal word sequences have equal hashes in every task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.session import scratch_path

CHUNK_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span, which depends on the values and their order only."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power(_BASE_INVERSE, len(values) + 1)[start])


def byte_class(*ranges: tuple[int, int], but: bool = False) -> np.ndarray:
    """Which of the 256 byte values are in the ranges (with ``but``: outside them)."""
    found = np.zeros(256, dtype=bool)
    for first, last in ranges:
        found[first:last + 1] = True
    return ~found if but else found


#: Every byte but ASCII white space.
NOT_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D), but=True)
#: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class Words(NamedTuple):
    """The words of a chunk of texts, in order."""
    hashes: np.ndarray
    text: np.ndarray    # which text of the chunk a word belongs to
    start: np.ndarray   # its bytes in the chunk's data
    end: np.ndarray
    counts: np.ndarray  # words by text


class Chunk(NamedTuple):
    """Some neighbouring rows of a batch with their texts' bytes."""
    first: int
    rows: pa.RecordBatch | pa.Table
    data: np.ndarray
    offsets: np.ndarray

    def words(self, letters: np.ndarray, lower: bool = False) -> Words:
        """Runs of bytes of the class ``letters``; with ``lower``, A-Z count as a-z."""
        data, texts = self.data, len(self.offsets) - 1
        if not len(data):
            none = np.zeros(0, dtype=np.int64)
            return Words(none.astype(np.uint64), none, none, none, np.zeros(texts, dtype=np.int64))
        inside = letters[data]
        before = np.zeros(len(data), dtype=bool)
        before[1:] = inside[:-1]
        before[self.offsets[:-1][self.offsets[:-1] < len(data)]] = False
        after = np.zeros(len(data), dtype=bool)
        after[:-1] = inside[1:]
        after[self.offsets[1:] - 1] = False
        start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        values = _BYTE_VALUES
        if lower:
            values = values.copy()
            values[0x41:0x5B] = values[0x61:0x7B]
        text = np.searchsorted(self.offsets, start, side="right") - 1
        return Words(span_hashes(values[data], start, end), text, start, end, np.bincount(text, minlength=texts))


def chunks(batches: Iterable[pa.RecordBatch | pa.Table], text, max_bytes: int = CHUNK_BYTES,
           max_rows: int = 1 << 30) -> Iterator[Chunk]:
    """Cut batches into runs of rows with about ``max_bytes`` of text; a longer text is a chunk of its own.
    ``text`` gives a batch's column of texts; null counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = text(batch)
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
            column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
        column = column.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
        first = 0
        while first < len(column):
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), first + max_rows, len(column))
            yield Chunk(first, batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
            first = last


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and which of them lie in one text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=bool)
    start = np.arange(n)
    return span_hashes(words.hashes, start, start + size), words.text[:n] == words.text[size - 1:]


def member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``of``."""
    if not len(of):
        return np.zeros(len(values), dtype=bool)
    at = np.searchsorted(of, values)
    at[at == len(of)] = 0
    return of[at] == values


def whole_row(df: DataFrame) -> Column:
    """All columns as one, so that results can take any name beside them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")


def with_results(df: DataFrame, columns: list[str], names: list[str]) -> DataFrame:
    """Undo :func:`whole_row`; results replace input columns of the same name."""
    kept = [F.col("row").getField(c).alias(c) for c in columns if c not in names]
    return df.select(*kept, *[F.col(n) for n in names])


def keep_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared scratch folder and read it back: later steps
    neither recompute it nor depend on the executors that made it."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_buckets(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """As :func:`keep_table`, in buckets by ``key``: joins on it don't move the table's rows again."""
    spark, name = df.sparkSession, f"{purpose}_{uuid.uuid4().hex}"
    df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).option("path", scratch_path(spark, purpose)).saveAsTable(name)
    table = spark.table(name)
    table.schema  # resolved before the name goes; the files stay
    spark.sql(f"DROP TABLE {name}")
    return table


def documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def add_columns(df: DataFrame, text: str, fields: str, compute, max_rows: int = 1 << 30) -> DataFrame:
    """Add the columns ``fields`` (DDL) that ``compute(chunk)`` returns as arrays for each chunk of texts.
    They replace input columns of the same name; every other column and every row stays."""
    names = T.StructType.fromDDL(fields).names
    packed = df.select(whole_row(df))
    schema = T.StructType([*packed.schema.fields, *T.StructType.fromDDL(fields).fields])

    def run(batches):
        for chunk in chunks(batches, lambda b: b.column(0).field(text), max_rows=max_rows):
            yield pa.RecordBatch.from_arrays([chunk.rows.column(0), *(x if isinstance(x, pa.Array) else pa.array(x) for x in compute(chunk))], ["row", *names])

    return with_results(packed.mapInArrow(run, schema), df.columns, names)


def code_points(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The chunk's characters as numbers, and where each text begins and ends among them."""
    raw = chunk.data.tobytes()
    points = np.frombuffer(raw.decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    begun = np.zeros(len(raw) + 1, dtype=np.int64)
    np.cumsum((chunk.data & 0xC0) != 0x80, out=begun[1:])
    if begun[-1] == len(points):
        return points, begun[chunk.offsets]
    texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(chunk.offsets[:-1], chunk.offsets[1:])]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return points, np.cumsum([0, *map(len, texts)])


def cut_spans(text: Column, spans: Column) -> Column:
    """A text without the spans (``start`` and ``end`` in its UTF-8, in order), each replaced by one space."""
    raw = text.cast("binary")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").cast("binary").alias("kept"))

    def further(state: Column, span: Column) -> Column:
        before = F.substring(raw, state["at"].cast("int") + 1, (span["start"] - state["at"]).cast("int"))
        return F.struct(span["end"].alias("at"), F.concat(state["kept"], before, F.lit(" ").cast("binary")).alias("kept"))

    return F.aggregate(spans, start, further, lambda s: F.trim(F.concat(
        s["kept"], F.substring(raw, s["at"].cast("int") + 1, F.octet_length(text))).cast("string")))
