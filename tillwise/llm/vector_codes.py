"""Product-quantised codes of vectors, with codebooks fitted through anchors-hierarchy trees.

Vectors are cut into parts, and each part position has a codebook, fitted by rounds of assigning every
part to its nearest entry and moving each entry to the mean of its parts. Blocks of vectors get one metric
tree for each part position, built from the middle out: about as many anchors as the root of the number of
points take over the points nearest to them, neighbouring anchors merge into larger balls up to the root,
and crowded anchors are divided again in the same way. Every ball keeps the sum and number of its points.

A round sends the codebook down each tree. A ball hands on to its children only those entries that can
still be nearest to some point in it. Once one entry is left, it owns the ball, and the kept sum and number
stand for all points in it. Everything is whole numbers, so the result is that of comparing every part with
every entry.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.textarrays import documents, keep_table
from tillwise.llm.vectors import join_totals, matrix, summed, whole_vectors

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Vectors that share their trees, and the most points of a ball that is not divided.
BLOCK_ROWS, LEAF = 4096, 64


class Tree(NamedTuple):
    """Balls over points that are sorted so that each ball's are neighbours. The last ball holds all points."""
    order: np.ndarray    # the points' places before they were sorted
    points: np.ndarray
    first: np.ndarray    # by ball: its points,
    last: np.ndarray
    left: np.ndarray     # its two children, or -1,
    right: np.ndarray
    centre: np.ndarray
    radius: np.ndarray   # squared,
    total: np.ndarray    # and the sum of its points


def _squared(difference: np.ndarray) -> np.ndarray:
    return np.square(difference).sum(axis=-1)


def _anchors(points: np.ndarray, count: int) -> np.ndarray:
    """The anchor that owns each point. Each new anchor is the point farthest from its own, and takes over what is nearer
    to it; only points at least half as far from their anchor as the new one is can be."""
    owner = np.zeros(len(points), dtype=np.int64)
    apart = _squared(points - points[0])
    pivots = points[:1]
    while len(pivots) < count and apart.any():
        new = points[apart.argmax()]
        between = _squared(pivots - new)
        near = np.flatnonzero(4 * apart > between[owner])
        distance = _squared(points[near] - new)
        taken = distance < apart[near]
        owner[near[taken]], apart[near[taken]] = len(pivots), distance[taken]
        pivots = np.vstack([pivots, new])
    return owner


def build_tree(points: np.ndarray) -> Tree:
    """The tree over at least one point."""
    balls = []  # first, last, left, right
    order = np.arange(len(points))

    def divide(first: int, last: int) -> int:
        """Add the balls of the points from ``first`` to ``last``; returns the largest."""
        own = order[first:last]
        owner = _anchors(points[own], int(np.sqrt(len(own)))) if len(own) > LEAF else np.zeros(len(own), dtype=np.int64)
        if not owner.any():
            balls.append((first, last, -1, -1))
            return len(balls) - 1
        count = np.bincount(owner)
        sums = np.stack([np.bincount(owner, x) for x in points[own].T], axis=1)
        centre = sums / count[:, None]
        radius = np.sqrt(np.array([_squared(points[own[owner == a]] - c).max() for a, c in enumerate(centre)]))
        merged = _merge(centre, radius, count)
        order[first:last] = own[np.argsort(merged.rank[owner], kind="stable")]
        ends = first + np.cumsum(count[np.argsort(merged.rank)])
        built = {}
        for a in np.argsort(merged.rank):
            end = int(ends[merged.rank[a]])
            built[int(a)] = divide(end - int(count[a]), end)
        for parent, (a, b) in enumerate(merged.pairs, len(count)):
            balls.append((balls[built[a]][0], balls[built[b]][1], built[a], built[b]))
            built[parent] = len(balls) - 1
        return len(balls) - 1

    divide(0, len(points))
    first, last, left, right = np.array(balls).T
    points = points[order]
    sums = np.vstack([np.zeros((1, points.shape[1]), dtype=np.int64), np.cumsum(points, axis=0)])
    total = sums[last] - sums[first]
    centre = total // (last - first)[:, None]
    radius = np.array([_squared(points[a:b] - c).max() for a, b, c in zip(first, last, centre)])
    return Tree(order, points, first, last, left, right, centre, radius, total)


class Merges(NamedTuple):
    pairs: list         # the balls that each merge joins, numbered on from the anchors
    rank: np.ndarray    # the anchors' order from left to right below the root


def _merge(centre: np.ndarray, radius: np.ndarray, count: np.ndarray) -> Merges:
    """Join two balls at a time, always those that fit into the smallest ball together."""
    n = len(count)
    centre, radius, count = list(centre), list(radius), list(count)
    active = np.arange(n)
    between = np.linalg.norm(np.array(centre)[:, None] - np.array(centre), axis=2)
    cost = between + np.array(radius)[:, None] + np.array(radius)
    np.fill_diagonal(cost, np.inf)
    pairs, below = [], {a: [a] for a in range(n)}
    while len(active) > 1:
        i, j = sorted(np.unravel_index(cost.argmin(), cost.shape))
        a, b = int(active[i]), int(active[j])
        weight = count[a] + count[b]
        middle = (centre[a] * count[a] + centre[b] * count[b]) / weight
        reach = max(np.linalg.norm(centre[x] - middle) + radius[x] for x in (a, b))
        below[len(centre)] = below.pop(a) + below.pop(b)
        pairs.append((a, b))
        centre.append(middle), radius.append(reach), count.append(weight)
        active = np.delete(active, j)
        active[i] = len(centre) - 1
        cost = np.delete(np.delete(cost, j, axis=0), j, axis=1)
        cost[i] = cost[:, i] = (np.linalg.norm(np.array([centre[x] for x in active]) - middle, axis=1)
                                + np.array([radius[x] for x in active]) + reach)
        cost[i, i] = np.inf
    rank = np.empty(n, dtype=np.int64)
    rank[below[int(active[0])]] = np.arange(n)
    return Merges(pairs, rank)


def owners(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry (the first of equally near ones) of all points: of whole balls (ball, entry), and of the points
    in balls where several entries are nearest to some (point, entry)."""
    apart = _squared(entries[:, None] - entries)
    balls, open = np.array([len(tree.first) - 1]), np.ones((1, len(entries)), dtype=bool)
    whole, single = [], []
    while len(balls):
        distance = np.where(open, _squared(tree.centre[balls][:, None] - entries), np.iinfo(np.int64).max)
        best = distance.argmin(axis=1)
        rows = np.arange(len(balls))
        more = (distance - distance[rows, best][:, None]).astype(float)
        radius = tree.radius[balls].astype(float)[:, None]
        # farther than ``best`` from every point of the ball; the margin covers rounding
        open &= (more * more * (1 - 1e-12) <= 4 * radius * apart[best]) & (radius > 0)
        open[rows, best] = True
        owned = open.sum(axis=1) == 1
        whole.append((balls[owned], best[owned]))
        balls, open = balls[~owned], open[~owned]
        leaf = tree.left[balls] < 0
        sizes = (tree.last - tree.first)[balls[leaf]]
        points = np.arange(sizes.sum()) + np.repeat(tree.first[balls[leaf]] - np.cumsum(sizes) + sizes, sizes)
        distance = _squared(tree.points[points][:, None] - entries)
        distance[~np.repeat(open[leaf], sizes, axis=0)] = np.iinfo(np.int64).max
        single.append((points, distance.argmin(axis=1)))
        balls, open = balls[~leaf], open[~leaf]
        balls, open = np.concatenate([tree.left[balls], tree.right[balls]]), np.concatenate([open, open])
    return *map(np.concatenate, zip(*whole)), *map(np.concatenate, zip(*single))


def sums_by_entry(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """For each entry, the sum of the points it is nearest to, and their number."""
    ball, ball_entry, point, point_entry = owners(tree, entries)
    found = np.zeros((len(entries), entries.shape[1] + 1), dtype=np.int64)
    np.add.at(found, ball_entry, np.column_stack([tree.total[ball], (tree.last - tree.first)[ball]]))
    np.add.at(found, point_entry, np.column_stack([tree.points[point], np.ones(len(point), dtype=np.int64)]))
    return found


def assign(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry and squared distance, in the order before the points were sorted."""
    ball, ball_entry, point, point_entry = owners(tree, entries)
    entry = np.empty(len(tree.points), dtype=np.int64)
    for first, last, e in zip(tree.first[ball], tree.last[ball], ball_entry):
        entry[first:last] = e
    entry[point] = point_entry
    back = np.empty_like(entry)
    back[tree.order] = entry
    distance = np.empty_like(entry)
    distance[tree.order] = _squared(tree.points - entries[entry])
    return back, distance


def _pack(trees: list[Tree]) -> pa.Array:
    return pa.array([[np.ravel(x) for x in tree] for tree in trees], pa.list_(pa.list_(pa.int64())))


def _unpack(trees: pa.ListScalar, widths: list[int]) -> list[Tree]:
    found = []
    for fields, width in zip(trees.values, widths):
        tree = Tree(*[x.values.to_numpy() for x in fields.values])
        found.append(tree._replace(**{k: getattr(tree, k).reshape(-1, width) for k in ("points", "centre", "total")}))
    return found


def quantise(df: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """A code for every vector: ``id``, ``code`` (two hex digits for each part), ``error`` (squared distances to the coded
    entries), ``label_error`` (the sum of errors over the label, nulls together) and ``codebooks_sha256``.

    Entries c count as floor(4096 * c); they must stay below 2^24 in size. Rows without a usable vector are left out (see
    :func:`tillwise.llm.vectors.whole_vectors`). Codebooks start with the parts of the smallest ids; of equal ids the smaller vector
    comes first, and null ids come last. With fewer vectors than entries, codebooks are as much smaller. Where the dimensions
    can't be divided equally, the first parts are one longer. Repeated rows count, and appear, as often as they occur.
    """
    source = df.withColumns({"_label": F.col(label)})
    rows = keep_table(whole_vectors(source, id, vector, SCALE, also=("_label",)), "vectors")
    start = rows.orderBy(F.col("id").asc_nulls_last(), "x").limit(entries).select("x").toArrow()
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    if not start.num_rows:
        return rows.select("id", *[F.lit(None).cast(kind).alias(name) for name, kind in {
            "code": "string", "error": "long", "label_error": "long", "codebooks_sha256": "string"}.items()])
    first = np.array(start["x"].to_pylist())
    cuts = np.array_split(np.arange(first.shape[1]), parts)
    widths = [len(c) for c in cuts]
    codebooks = [first[:, c] for c in cuts]

    def plant(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                block = batch.slice(at, block_rows)
                x = matrix(block)
                members = pa.StructArray.from_arrays([block.column("id"), block.column("_label")], ["id", "_label"])
                trees = _pack([build_tree(x[:, c]) for c in cuts])
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
                                                  for column in (members, trees)], ["members", "trees"])

    blocks = keep_table(rows.mapInArrow(plant, f"members array<struct<id: {kinds['id']}, _label: {kinds['_label']}>>, "
                                               "trees array<array<array<long>>>"), "trees")
    widest = max(widths)

    def totals(batch: pa.RecordBatch) -> np.ndarray:
        found = np.zeros((parts, len(first), widest + 1), dtype=np.int64)
        for trees in batch.column("trees"):
            for p, tree in enumerate(_unpack(trees, widths)):
                part = sums_by_entry(tree, codebooks[p])
                found[p, :, :widths[p]] += part[:, :-1]
                found[p, :, -1] += part[:, -1]
        return found

    for _ in range(rounds):
        found = summed(blocks.select("trees"), totals, (parts, len(first), widest + 1), "long")
        count = found[:, :, -1:]
        codebooks = [np.where(count[p] > 0, found[p, :, :w] // np.maximum(count[p], 1), codebooks[p]) for p, w in enumerate(widths)]

    def encode(batches):
        for batch in batches:
            for members, trees in zip(batch.column("members"), batch.column("trees")):
                code, distance = zip(*[assign(tree, book) for tree, book in zip(_unpack(trees, widths), codebooks)])
                text = [bytes(c).hex() for c in np.column_stack(code).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([*members.values.flatten(), pa.array(text, pa.string()), pa.array(sum(distance))],
                                                 ["id", "_label", "code", "error"])

    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()
    coded = keep_table(blocks.mapInArrow(encode, f"id {kinds['id']}, _label {kinds['_label']}, code string, error long"), "codes")
    errors = coded.groupBy("_label").agg(F.count("*").alias("n"), F.sum("error").alias("label_error"))
    return join_totals(coded, "_label", coded.count(), errors).select(
        "id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding."""
    return quantise(documents(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
