"""Mixing sources to target weights.

Each source gets a target number of words. Its documents are dealt at random into blocks, about as
many as a block has documents, and as many blocks are drawn as the target takes, again from the
start once all are used. A tree then splits the drawn blocks among the output shards: at each node a
multivariate hypergeometric draw says how many blocks of every source go left, so each shard is a fair
sample of the mix and the quotas stay exact. A source's permuted blocks go to the shards in order, each
draw to one shard, and every shard is shuffled on its own.

Everything random is a hash of the rows and a seed: reruns and recomputed tasks agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.textarrays import documents, keep_table

WEIGHTS = (3, 1, 2)
SHARE, MOST = 1.5, 2
SHARD_WORDS = 5_000_000
WORDS = r"[^\x20\x09-\x0D]+"
BROADCAST_ROWS = 200_000  # a larger table of blocks is joined by a shuffle


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``number``, ``weight`` and ``target`` to sources (``source``, ``source_size``).

    The sources in code point order, null last, have the weights in turn and share ``share`` times all words. No
    target is above ``most`` times its source's size; what that leaves goes to the others by weight.
    """
    numbered = sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighted = numbered.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                          (F.col("number") % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("most", F.col("source_size") * F.lit(float(most)))
    full = Window.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(full), F.lit(0.0))) / F.sum("weight").over(rest)
    leveled = weighted.withColumn("level", level)
    leveled = leveled.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything))
    return leveled.withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most"))).drop("most", "level")


def _given(value: Column, then) -> Column:
    """``then(value)`` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def _log_factorial(n: Column) -> Column:
    large = n * F.log(n) - n + F.log(n * (2 * math.pi)) / 2 + 1 / (12 * n) - 1 / (360 * n * n * n)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(large)


def hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` of ``total`` blocks are among the ``marked`` ones: the inverse of the distribution at
    ``uniform``. Values beyond twelve standard deviations, which no 64-bit draw reaches, are left out."""
    def limits(urn: Column) -> Column:
        mean = urn["drawn"] * urn["marked"] / F.greatest(urn["marked"] + urn["rest"], F.lit(1.0))
        reach = 12 * F.sqrt(mean) + 12
        return F.struct(urn["marked"].alias("marked"), urn["rest"].alias("rest"), urn["drawn"].alias("drawn"), urn["uniform"].alias("uniform"),
                        F.greatest(F.lit(0.0), urn["drawn"] - urn["rest"], F.floor(mean - reach).cast("double")).alias("low"),
                        F.least(urn["drawn"], urn["marked"], F.ceil(mean + reach).cast("double")).alias("high"))

    def chance_of_low(urn: Column) -> Column:
        over = (urn["marked"], urn["rest"], urn["drawn"], urn["marked"] + urn["rest"] - urn["drawn"])
        under = (urn["low"], urn["marked"] - urn["low"], urn["drawn"] - urn["low"], urn["rest"] - urn["drawn"] + urn["low"],
                 urn["marked"] + urn["rest"])
        logs = F.transform(F.array(*over, *under), lambda n, i: F.when(i < len(over), 1).otherwise(-1) * _log_factorial(n))
        return F.exp(F.aggregate(logs, F.lit(0.0), lambda a, b: a + b))

    def invert(urn: Column) -> Column:
        def further(state: Column, x: Column) -> Column:
            ratio = (urn["marked"] - x) * (urn["drawn"] - x) / ((x + 1) * (urn["rest"] - urn["drawn"] + x + 1))
            return F.when(state["sum"] >= urn["uniform"], state).otherwise(_given(state["chance"] * ratio, lambda chance: F.struct(
                (x + 1).alias("value"), chance.alias("chance"), (state["sum"] + chance).alias("sum"))))

        steps = F.slice(F.sequence(urn["low"].cast("long"), urn["high"].cast("long")), 1, (urn["high"] - urn["low"]).cast("int"))
        start = _given(chance_of_low(urn), lambda chance: F.struct(urn["low"].alias("value"), chance.alias("chance"), chance.alias("sum")))
        return F.aggregate(F.transform(steps, lambda x: x.cast("double")), start, further)["value"].cast("long")

    urn = F.struct(marked.cast("double").alias("marked"), (total - marked).cast("double").alias("rest"),
                   drawn.cast("double").alias("drawn"), uniform.alias("uniform"))
    return _given(_given(urn, limits), invert)


def _uniform(*of) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*of), 11) + 0.5) / float(1 << 53)


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal each source's drawn blocks (``number``, ``blocks``) out to shards: ``number``, ``place``, ``shard`` for every
    place in the source's permuted blocks. A node of the tree is a row with its shards and the blocks of each source."""
    nodes = quotas.agg(F.transform(F.array_sort(F.collect_list(F.struct("number", "blocks"))), lambda s: s["blocks"]).alias("blocks"))
    nodes = nodes.select(F.lit(0).alias("first"), F.lit(shards).alias("shards"), "blocks")
    for _ in range((shards - 1).bit_length()):
        total = F.aggregate("blocks", F.lit(0).cast("long"), lambda a, b: a + b)
        half = (F.col("shards") / 2).cast("int")
        start = F.struct(total.alias("total"), F.round(total * half / F.col("shards")).cast("long").alias("drawn"),
                         F.array().cast("array<bigint>").alias("left"))

        def draw(state: Column, blocks: Column) -> Column:
            taken = hypergeometric(state["total"], blocks, state["drawn"],
                                   _uniform(F.lit(seed), F.col("first"), F.col("shards"), F.size(state["left"])))
            return _given(taken, lambda n: F.struct((state["total"] - blocks).alias("total"), (state["drawn"] - n).alias("drawn"),
                                                    F.array_append(state["left"], n).alias("left")))

        left = F.aggregate("blocks", start, draw)["left"]
        halves = nodes.select("*", half.alias("half"), F.when(half > 0, left).alias("left"))
        sides = F.when(F.col("half") == 0, F.array(F.struct("first", "shards", "blocks"))).otherwise(F.array(
            F.struct("first", F.col("half").alias("shards"), F.col("left").alias("blocks")),
            F.struct((F.col("first") + F.col("half")).alias("first"), (F.col("shards") - F.col("half")).alias("shards"),
                     F.zip_with("blocks", "left", lambda a, b: a - b).alias("blocks"))))
        nodes = keep_table(halves.select(F.explode(sides).alias("node")).select("node.*"), "shards")  # keeps plans small
    leaves = nodes.select(F.col("first").alias("shard"), F.posexplode("blocks").alias("number", "blocks"))
    end = F.sum("blocks").over(Window.partitionBy("number").orderBy("shard"))
    return leaves.withColumn("end", end).where("blocks > 0").select(
        "number", "shard", F.explode(F.sequence(F.col("end") - F.col("blocks"), F.col("end") - 1)).alias("place"))


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a table of few rows; a larger one is shuffled."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def draw_mixture(df: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                 weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST,
                 shard_words: int = SHARD_WORDS, seed: int = 1) -> DataFrame:
    """Add to every row its ``size`` in words, its source's ``source_size`` and ``target``, and ``draws``: the shard and
    the place in it of each time that the mix takes the row, none or up to ``most`` times.

    Null texts have size 0 and null is a source like any other. The last block that a source's target reaches is
    taken in part, up to the row that comes nearest to the target. Added columns replace those of the same name.
    """
    order = F.xxhash64(F.lit(seed), F.col(id), F.col(text))
    size = F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")
    rows = keep_table(df.select(F.col(source).alias("source"), size.alias("size"), order.alias("order")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("parts"))
    sources = keep_table(source_targets(sources, weights, share, most).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)), "sources")

    def part(order: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), order), F.col("parts"))

    few = _small(sources)
    placed = rows.join(few, rows["source"].eqNullSafe(few["source"])).select(
        "number", part(F.col("order")).alias("part"), "order", "size", (F.col("target") - F.col("passes") * F.col("source_size")).alias("left"))
    blocks = placed.groupBy("number", "part", "left").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("number").orderBy("part"))
    blocks = keep_table(blocks.withColumn("before", upto - F.col("size")), "blocks")
    last = blocks.where("before < left and left < before + size").select("number", "part", "before", "left")
    within = placed.drop("left").join(_small(last), ["number", "part"])
    row_end = F.col("before") + F.sum("size").over(Window.partitionBy("number", "part").orderBy("order"))
    cuts = within.withColumn("end", row_end).where("end - size / 2 <= left").groupBy("number", "part").agg(F.max("order").alias("cut"))

    # each pass draws a source's blocks once more; only the last one stops at the target
    passes = sources.select("number", F.col("passes").alias("full"), F.explode(F.sequence(F.lit(0), "passes")).alias("pass"))
    draws = blocks.join(_small(passes), "number").where("pass < full or before < left").join(cuts, ["number", "part"], "left")
    draws = draws.withColumn("whole", (F.col("pass") < F.col("full")) | (F.col("before") + F.col("size") <= F.col("left")))
    permuted = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(seed), "pass", "part"), "pass", "part")
    draws = keep_table(draws.where("whole or cut is not null").select(
        "number", "part", "pass", "whole", "cut", (F.row_number().over(permuted) - 1).cast("long").alias("place")), "draws")
    quotas = few.select("number").join(draws.groupBy("number").agg(F.count("*").alias("blocks")), "number", "left").fillna(0)
    words = sources.agg(F.sum("target")).first()[0] or 0
    shards = split_quotas(quotas, max(1, math.ceil(words / shard_words)), seed)
    taken = draws.join(shards, ["number", "place"]).groupBy("number", "part").agg(
        F.collect_list(F.struct("pass", "shard", "whole", "cut")).alias("taken"))  # at most one for each pass

    own = [c for c in df.columns if c not in ("size", "source_size", "target", "draws")]
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), F.col(source).alias("source"), size.alias("size"), order.alias("order"))
    found = packed.join(few, packed["source"].eqNullSafe(few["source"])).withColumn("part", part(F.col("order"))).join(
        _small(taken), ["number", "part"], "left")
    mine = F.filter("taken", lambda t: t["whole"] | (F.col("order") <= t["cut"]))
    mine = F.transform(mine, lambda t: F.struct(t["shard"].alias("shard"), F.xxhash64(F.lit(seed), F.col("order"), t["pass"]).alias("place")))
    return found.select(*[F.col("row").getField(c).alias(c) for c in own], "size", "source_size", "target",
                        F.coalesce(mine, F.array().cast("array<struct<shard: int, place: bigint>>")).alias("draws"))


def write_order(drawn: DataFrame) -> DataFrame:
    """The mix itself: a row for each draw, a shard's rows together and shuffled."""
    rows = drawn.select("*", F.explode("draws").alias("draw")).select("*", "draw.shard", "draw.place").drop("draws", "draw")
    return rows.repartition("shard").sortWithinPartitions("shard", "place")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    drawn = draw_mixture(documents(spark, folder).select("doc_id", "source", "text"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"))
