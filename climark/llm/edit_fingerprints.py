"""Fingerprints of documents that tell how many edits lie between two texts.

A text is walked from its first character with steps that shared random bits choose
by place and character: stay, or go on.  Two walks meet again soon after an edit, so
the characters seen on the way differ in about as many places as there are edits.  A
fingerprint keeps a few hashed bits of places drawn once for all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from climark.llm.columns import chunks, filled
from climark.llm.components import connected_components
from climark.session import new_run_dir

# Places kept from each doubling of the walk's length, and before the first; each keeps four bits.
PLACES = 32
FIRST_OCTAVE = 5
COINS = 4096
# Members of a band that are joined pair by pair; larger bands are compared in blocks of about so many members.
FEW = 32
BLOCK = 512
CHANCE = 1 / 16  # share of places on which unrelated texts agree
HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def places(octave: int) -> np.ndarray:
    """Steps of the walk, from 2**octave up to its double, that all fingerprints keep; every step before the first octave."""
    if octave < FIRST_OCTAVE:
        return np.arange(1 << FIRST_OCTAVE)
    draw = np.random.default_rng((7, octave))
    return np.sort((1 << octave) + draw.choice(1 << octave, PLACES, replace=False))


def fingerprints(texts: list[str]) -> list[str]:
    """One hexadecimal digit per kept place that each text's walk reaches."""
    coins = np.random.default_rng(17).integers(0, 2, (COINS, 256), np.uint8)
    # Each step hashes in its own way, so different short texts seldom agree on all their digits.
    factors = np.random.default_rng(29).integers(0, 1 << 64, COINS, np.uint64) | np.uint64(1)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    points = np.frombuffer("".join([*texts, "\0" * 4]).encode("utf-32-le"), np.uint32)
    folded = (points * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    at = ends - lengths[order]
    rows: list[list[np.ndarray]] = []
    step, octave = 0, FIRST_OCTAVE - 1
    wanted = places(octave)
    next_place = 0
    active = int(np.count_nonzero(lengths))
    seen: list[np.ndarray] = []
    while active:
        if step == wanted[next_place]:
            here = at[:active]
            # Four characters in a row are kept as one, so unrelated texts seldom agree by chance.
            gram = points[here].astype(np.uint64)
            for k in (1, 2, 3):
                gram = gram * np.uint64(0x100000001B3) + np.where(here + k < ends[:active], points[here + k], 0).astype(np.uint64)
            digit = (gram * factors[step % COINS] >> np.uint64(60)).astype(np.uint8)
            seen.append(np.where(here < ends[:active], HEX[digit], 0).astype(np.uint8))
            next_place += 1
            if next_place == PLACES:
                octave, next_place = octave + 1, 0
                wanted = places(octave)
        at[:active] += coins[step % COINS][folded[at[:active]]]
        step += 1
        if step % 64 == 0 or active < 8:
            # Texts are sorted by length; those at the end whose walk is over leave it.
            over = at[:active] >= ends[:active]
            at[:active] = np.minimum(at[:active], ends[:active])
            left = np.flatnonzero(~over)
            active = int(left[-1]) + 1 if len(left) else 0
        else:
            np.minimum(at[:active], ends[:active], out=at[:active])
    grid = np.zeros((len(texts), len(seen)), np.uint8)
    for i, column in enumerate(seen):
        grid[order[: len(column)], i] = column
    return [row.tobytes().rstrip(b"\0").decode() for row in grid]


def likeness(a: str, b: str) -> Column:
    """Estimated share of equal places of two fingerprint columns, from 0 to 1.

    A kept place stands for all places around it, so later ones, which lie further apart, weigh more.
    """
    size = F.greatest(F.char_length(a), F.char_length(b))
    weight = lambda i: F.pow(F.lit(2.0), F.greatest(F.floor(i / PLACES) - 1, F.lit(0)))
    every = F.sequence(F.lit(0), F.greatest(size, F.lit(1)) - 1)
    left, right = F.split(F.rpad(a, size, "-"), ""), F.split(F.rpad(b, size, "-"), "")

    def sums(pair: Column) -> Column:
        equal = lambda i: (F.get(pair[0], i) == F.get(pair[1], i)).cast("double")
        same = F.aggregate(every, F.lit(0.0), lambda total, i: total + weight(i) * equal(i))
        return same / F.aggregate(every, F.lit(0.0), lambda total, i: total + weight(i))

    share = F.transform(F.array(F.array(left, right)), sums)[0]
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.greatest((share - CHANCE) / (1 - CHANCE), F.lit(0.0)))


def likenesses(a: list[str], b: list[str]) -> np.ndarray:
    """``likeness`` of each fingerprint of ``a`` (rows) to each of ``b`` (columns)."""
    width = max(map(len, [*a, *b]))
    left, right = (np.frombuffer("".join(x.ljust(width, "-") for x in side).encode(), np.uint8).reshape(-1, width) for side in (a, b))
    weights = 2.0 ** np.maximum(np.arange(width) // PLACES - 1, 0)
    upto = np.concatenate(([0.0], np.cumsum(weights)))
    total = upto[np.maximum.outer([len(x) for x in a], [len(x) for x in b])]
    same = total - upto[-1]  # padding after both fingerprints is equal, but no place of theirs
    for i, weight in enumerate(weights):
        same += weight * (left[:, i, None] == right[None, :, i])
    return np.maximum((same / total - CHANCE) / (1 - CHANCE), 0.0)


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole ``text`` (null: empty, whose fingerprint is empty)."""
    kept = docs.drop(name)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, text, limit=16 << 20):
            found = pa.array(fingerprints(filled(part.column(text)).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, name])

    return kept.mapInArrow(add, StructType([*kept.schema, StructField(name, StringType())]))


def near_copies(docs: DataFrame, least: float = 0.8, bands: int = 24, width: int = 8) -> DataFrame:
    """Groups of documents (doc_id, text) that are equal, or whose fingerprints are alike by ``least`` or more.

    Returns doc_id and group_id; see ``group_prints``.
    """
    folder = new_run_dir(docs.sparkSession, "near_copies")
    prints = add_fingerprint(docs.select("doc_id", "text")).select("doc_id", F.sha2("text", 256).alias("digest"), "fingerprint")
    prints.write.parquet(f"{folder}/fingerprints")
    return group_prints(docs.sparkSession.read.parquet(f"{folder}/fingerprints"), least, bands, width).select("doc_id", "group_id")


def group_prints(prints: DataFrame, least: float = 0.8, bands: int = 24, width: int = 8) -> DataFrame:
    """Groups of near copies among stored ``prints`` (doc_id, digest of the text, fingerprint, ...).

    Equal texts are one node.  Nodes that agree on all ``width`` places of some band, drawn at
    random from their longest common octaves, are compared with the band's smallest node.  Where
    one is not alike to it, all others of the band are compared with each other, unless links
    connect them already: pair by pair in a band of few, else block by block.  Returns the
    input's columns and group_id, the smallest doc_id reachable by such links.  Empty texts stay alone, and texts
    of fewer than ``width`` places, which one edit changes by more than a fifth, have only equal ones.
    """
    spark = prints.sparkSession
    folder = new_run_dir(spark, "near_copies")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    filled = prints.where("fingerprint != ''")
    equal = stored(filled.groupBy("digest").agg(F.min("doc_id").alias("node")), "equal")
    nodes = stored(filled.join(equal.select(F.col("node").alias("doc_id")), "doc_id").select(F.col("doc_id").alias("node"), "fingerprint"), "nodes")

    def alike(pairs: DataFrame) -> DataFrame:
        left, right = (nodes.select(F.col("node").alias(c), F.col("fingerprint").alias(f"{c}_print")) for c in "ab")
        return pairs.join(left, "a").join(right, "b").select("a", "b", (likeness("a_print", "b_print") >= least).alias("alike"))

    draw = np.random.default_rng(23)
    # An octave is whole for all texts of about a length; each text is banded by its last two whole ones.
    last = F.floor(F.char_length("fingerprint") / PLACES).cast("int")
    keys = []
    for band in range(bands):
        chosen = np.sort(draw.choice(PLACES, width, replace=False)).tolist()
        for back in (1, 2):
            octave = F.greatest(last - back, F.lit(0))
            digits = [F.substring(f"octave_{back}", F.lit(i + 1), F.lit(1)) for i in chosen]
            key = F.struct(F.xxhash64(F.lit(band), octave, *digits).alias("key"), octave.alias("octave"))
            keys.append(F.when((last >= back) | (F.lit(back == 1) & (F.char_length("fingerprint") >= width)), key))
    octaves = {f"octave_{back}": F.substring("fingerprint", F.greatest(last - back, F.lit(0)) * PLACES + 1, F.lit(PLACES)) for back in (1, 2)}
    banded = nodes.withColumns(octaves).select("node", F.explode(F.array_compact(F.array(*keys))).alias("band")).select("node", "band.*")

    centers = stored(banded.groupBy("key").agg(F.min("node").alias("center"), F.count("*").alias("members")).where("members > 1"), "centers")
    stars = stored(banded.join(centers, "key").where("node != center"), "stars")
    found = stored(alike(stars.select(F.col("center").alias("a"), F.col("node").alias("b")).distinct()), "compared")
    unlike = found.where("NOT alike").select(F.col("a").alias("center"), F.col("b").alias("node"))
    # The center has been compared with all others of its band, so it is left out from here on.
    open_ = stars.join(unlike, ["center", "node"]).select("key").distinct()
    rest = stored(stars.join(open_, "key").select("key", "center", "node", "members"), "rest")
    few = rest.where(F.col("members") <= FEW).select("key", "node")
    pairs = few.withColumnRenamed("node", "a").join(few.withColumnRenamed("node", "b"), "key").where("a < b").select("a", "b").distinct()
    stored(alike(pairs), "compared-few")
    links = spark.read.parquet(f"{folder}/compared", f"{folder}/compared-few").where("alike").select("a", "b")
    joined = connected_components(links, f"{folder}/components").toDF("node", "component")
    many = rest.where(F.col("members") > FEW)
    if not many.isEmpty():
        more = stored(block_links(many, nodes, joined, least), "compared-many")
        joined = connected_components(joined.toDF("a", "b").union(more), f"{folder}/components-many").toDF("node", "component")

    groups = equal.join(joined, "node", "left").withColumn("group_id", F.coalesce("component", "node"))
    groups = stored(groups.select("digest", "group_id"), "groups")
    return prints.join(groups, "digest", "left").select(*(prints[c] for c in prints.columns), F.coalesce("group_id", "doc_id").alias("group_id"))


def block_links(bands: DataFrame, nodes: DataFrame, joined: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between components whose members are alike and meet in a band (key, center, node).

    Of two members in different components, one is not in the component of the band's center.
    So these are compared with all members, in blocks that each hold a bounded number of both.
    """
    of = lambda name: joined.select(F.col("node").alias(name), F.col("component").alias(f"{name}_component"))
    placed = bands.join(of("node"), "node", "left").join(of("center"), "center", "left").select(
        "key", "node", F.coalesce("node_component", "node").alias("component"), F.coalesce("center_component", "center").alias("main"),
    ).withColumn("apart", F.col("component") != F.col("main"))
    blocks = lambda count: F.ceil(count / BLOCK).cast("int")
    sizes = placed.groupBy("key").agg(blocks(F.count_if("apart")).alias("rows"), blocks(F.count("*")).alias("columns")).where("rows > 0")
    members = placed.join(sizes, "key").join(nodes, "node")
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    kept = ["key", "component", "fingerprint"]
    left = members.where("apart").select(*kept, F.lit(True).alias("left"), own("rows").alias("row"), every("columns").alias("column"))
    right = members.select(*kept, F.lit(False).alias("left"), every("rows").alias("row"), own("columns").alias("column"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        ids, labels = np.unique(block["component"].to_numpy(), return_inverse=True)
        side, prints = block["left"].to_numpy(bool), block["fingerprint"].to_numpy()
        new = labels.copy()
        if len(ids) > 1 and side.any() and not side.all():
            near = likenesses(prints[side].tolist(), prints[~side].tolist()) >= least
            before = None
            while before is None or (new != before).any():
                before = new.copy()
                new[~side] = np.minimum(new[~side], np.where(near, new[side][:, None], len(ids)).min(0))
                new[side] = np.minimum(new[side], np.where(near, new[~side][None, :], len(ids)).min(1))
        links = np.unique(np.stack([labels, new])[:, new != labels], axis=1)
        return pd.DataFrame({"a": ids[links[0]], "b": ids[links[1]]})

    kind = nodes.schema["node"].dataType.simpleString()
    # Blocks are few bytes but much work, so they keep all tasks rather than being merged by size.
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = left.union(right).repartition(tasks, "key", "row", "column")
    return dealt.groupBy("key", "row", "column").applyInPandas(compare, f"a {kind}, b {kind}").distinct()
