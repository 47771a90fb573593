"""Groups of documents whose sets of word n-grams have a Jaccard similarity over a threshold.

The join is exact.  Two similar sets differ in at most H n-grams, a number that
follows from their sizes.  The universe of n-gram hashes is cut into more than H
ranges, so similar sets agree on at least one range, and each set is indexed by its
part of every range.  Sets in one index bucket are not compared pair by pair: each is
compared with the bucket's most central document.  Those that differ from it too much to
be linked meet again only if they share enough of that very difference.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climark.llm.columns import chunks
from climark.llm.components import connected_components
from climark.llm.word_hashes import span_hashes, mix, window_hashes, word_hashes
from climark.session import new_run_dir

# Width of a band of set sizes that share one cut of the universe.
BAND = 1.3
# Cost of comparing two sets, in index keys, and the share of n-grams that unrelated documents share.
COMPARISON_COST, SHARED = 100.0, 0.1
# Documents of a bucket that all others are compared with in one round, at most.
MOST_CENTERS = 16
FREQUENCY_BITS, FREQUENCY_BLOCKS = 20, 64


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams, and where each text's set starts.

    A-Z count as a-z.  A text with fewer words than ``size`` has its whole word sequence as
    the only element; one without words has none.
    """
    words, starts = word_hashes(texts, fold=True)
    hashes, first = window_hashes(words, starts, size)
    text = np.searchsorted(starts, first, side="right") - 1
    counts = np.diff(starts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    hashes = np.concatenate((hashes, span_hashes(words, starts[short], starts[short + 1])))
    text = np.concatenate((text, short))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(text)]
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


@lru_cache(None)
def band_edges(number: int) -> tuple[int, int]:
    """Smallest and largest set size of a band."""
    low = 1 if not number else band_edges(number - 1)[1] + 1
    return low, max(low, int(low * BAND))


@lru_cache(None)
def allocation(low: int, high: int, percent: int) -> tuple[int, int, int]:
    """How a band's universe is cut: ranges matched whole, ranges matched up to one deletion, spare ranges.

    A range matched whole uses up one of the H + 1 differences that similar sets cannot
    have, one matched up to a deletion two.  With s spare ranges, similar sets agree on more
    than s; if those are empty in both, the sets meet by a subset of s + 1 empty ranges.
    The cheapest mix is taken: index keys, plus comparisons of sets that share little.
    """
    differences = (100 - percent) * high // percent
    best = (math.inf, 0, 0, 0)
    for spare in range(0, 40 + differences):
        total = differences + 1 + spare
        mean = low / total
        chance = max(1 - (spare + 1) / total, 1e-300)
        for deletions in (0, total // 2):
            whole = total - 2 * deletions
            cost = whole * (1 + COMPARISON_COST * (math.exp((SHARED - 1) * mean) - math.exp(-mean)))
            cost += deletions * (1 + 2 * mean + COMPARISON_COST * 2 * mean * math.exp(2 * (SHARED - 1) * mean))
            if whole > spare:
                subsets = math.lgamma(whole + 1) - math.lgamma(spare + 2) - math.lgamma(whole - spare)
                cost += COMPARISON_COST * math.exp(min(subsets + low * math.log(chance), 700))
            best = min(best, (cost, whole, deletions, spare))
        if total > 4 and best[0] < total:
            break
    return best[1:]


def index_keys(sets: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of all sets and the set of each; similar, unequal sets share at least one key."""
    sizes = np.diff(starts)
    keys, owners = [], []

    def add(owner: np.ndarray, band: int, place: np.ndarray, content: np.ndarray) -> None:
        owners.append(owner)
        keys.append(mix(content + mix((place + (band << 32)).astype(np.uint64))))

    band, largest = 0, int(sizes.max(initial=0))
    while band_edges(band)[0] <= largest:
        low, high = band_edges(band)
        band += 1
        members = np.flatnonzero((sizes >= low) & (sizes * percent <= high * 100))
        if not len(members) or (100 - percent) * high < percent:
            continue  # no two unequal sets of this size are similar
        whole, deletions, spare = allocation(low, high, percent)
        counts = sizes[members]
        owner = np.repeat(np.arange(len(members)), counts)
        values = sets[np.repeat(starts[members] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
        slot = ((values >> np.uint64(32)) * np.uint64(whole + 2 * deletions) >> np.uint64(32)).astype(np.int64)
        mixed = mix(values ^ np.uint64(0xA5A5A5A5))
        exact = slot < whole
        place = (owner * whole + slot)[exact]
        if len(place):
            firsts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            add(members[place[firsts] // whole], band, place[firsts] % whole, np.add.reduceat(mixed[exact], firsts))
            filled = np.bincount(place[firsts] // whole, minlength=len(members))
        else:
            firsts, filled = place, np.zeros(len(members), np.int64)
        for i in np.flatnonzero(whole - filled > spare).tolist():
            used = place[firsts[place[firsts] // whole == i]] % whole if len(place) else place
            empty = np.setdiff1d(np.arange(whole), used).tolist()
            subsets = np.array(list(combinations(empty, spare + 1)), np.uint64)
            add(np.full(len(subsets), members[i]), band, np.full(len(subsets), whole + deletions), mix(subsets + np.uint64(7)).sum(axis=1))
        if deletions:
            rest = ~exact
            place = owner[rest] * deletions + (slot[rest] - whole) // 2
            sums = np.zeros(len(members) * deletions, np.uint64)
            np.add.at(sums, place, mixed[rest])
            everywhere = np.arange(len(sums))
            add(members[everywhere // deletions], band, whole + everywhere % deletions, sums)
            add(members[place // deletions], band, whole + place % deletions, sums[place] - mixed[rest])
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """Rough number of texts that hold each n-gram, in a table of fixed size read by the hash's low bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << FREQUENCY_BITS, np.uint32)
        for part in chunks(batches):
            found = ngram_sets(part.column("text"), size)[0] & np.uint64(len(cells) - 1)
            cells += np.bincount(found.astype(np.int64), minlength=len(cells)).astype(np.uint32)
        blocks = [pa.compress(block.tobytes(), "zstd", asbytes=True) for block in np.split(cells, FREQUENCY_BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(FREQUENCY_BLOCKS), pa.int32()), pa.array(blocks)], names=["block", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(*(c.to_pylist() for c in batch.columns)):
                counts = np.frombuffer(pa.decompress(packed, 4 * (1 << FREQUENCY_BITS) // FREQUENCY_BLOCKS, "zstd"), np.uint32)
                total[block] = total.get(block, 0) + counts
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())], names=["block", "counts"])

    parts = texts.select("text").mapInArrow(count, "block int, counts binary").repartition("block")
    merged = {r.block: r.counts for r in parts.mapInArrow(merge, "block int, counts binary").collect()}
    return np.frombuffer(b"".join(bytes(merged[b]) for b in sorted(merged)), np.uint32)


def compare(center: np.ndarray, other: np.ndarray, smallest: int, percent: int, frequency: np.ndarray) -> tuple[bool, np.ndarray]:
    """Whether two sets are similar, and the part of their difference to index ``other`` by.

    Take two sets that were both compared with ``center``, of which at least one is not similar
    to it.  If they are similar to each other, their sizes imply how many of their differences
    from the center they share at least, and how many of those are n-grams that the center
    lacks.  So they agree on one of the first few differences, in an order that puts n-grams
    the center lacks first, and rare ones before common ones.  ``smallest`` is the size of the
    smallest set compared with the center.
    """
    common = len(np.intersect1d(center, other, assume_unique=True))
    c, n, whole = len(center), len(other), 100 + percent
    apart = c + n - 2 * common
    similar = 100 * common >= percent * (c + n - common)
    if similar:
        shared = (apart * whole + (100 - percent) * (c - n)) // (2 * whole) + 1
        gains = percent * (n - c) // whole + 1
    else:
        most = (100 - percent) * n // percent
        shared = max(1, -((most - apart - 1) // 2), apart - most)
        gains = -((common * whole - percent * (n + max(smallest, -(-percent * n // 100)))) // whole)
    gained = np.setdiff1d(other, center, assume_unique=True)
    lost = np.setdiff1d(center, other, assume_unique=True)
    kept = max(0, apart - shared + 1)
    if gains > 0:
        kept = min(kept, max(0, len(gained) - gains + 1))
    held = lambda ngrams: frequency[ngrams & np.uint64(len(frequency) - 1)]
    gained = gained[np.argsort(held(gained), kind="stable")]
    lost = lost[np.argsort(held(lost), kind="stable")[::-1]]
    return similar, np.concatenate((gained, lost))[:kept]


def group_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) by similar sets of ``size``-word n-grams.

    Two documents are linked when their sets' intersection is at least ``percent`` hundredths
    of their union.  Returns doc_id, n_shingles (the set's size) and component_id, the
    smallest doc_id reachable by links.  A null or empty text has an empty set and no links.
    Rows without a doc_id get the component of an equal set that has one, else null.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "similar_documents")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in chunks(batches):
            sets, starts = ngram_sets(part.column("text"), size)
            sizes = np.diff(starts)
            a, b = np.zeros((2, len(sizes)), np.uint64)
            if len(sets):
                filled = sizes > 0
                a[filled], b[filled] = (np.add.reduceat(mix(sets + np.uint64(s)), starts[:-1][filled]) for s in (1, 2))
            new = np.zeros(len(sizes), bool)
            for i, (known, valid) in enumerate(zip(a.tolist(), part.column("doc_id").is_valid().to_pylist())):
                if valid and known not in seen:
                    seen.add(known)
                    new[i] = True
            # Equal sets are one node, so only the first of them in a task is indexed.
            indexed = np.flatnonzero(new)
            counts = sizes[indexed]
            picked = np.repeat(starts[indexed] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            keys, owners = index_keys(sets[picked], np.concatenate(([0], np.cumsum(counts))), percent)
            order = np.argsort(owners, kind="stable")
            offsets = np.searchsorted(indexed[owners[order]] if len(owners) else owners, np.arange(len(sizes) + 1))
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(keys[order].view(np.int64)))
            columns = [part.column("doc_id"), pa.array(sizes), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "a", "b", "keys"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(chunks(batches, "center_text"), "text"):
            # Many rows in a row have the same center, whose set is made once.
            _, first, center = np.unique(part.column("center").to_numpy(), return_index=True, return_inverse=True)
            left, left_at = ngram_sets(part.column("center_text").take(pa.array(first)), size)
            right, right_at = ngram_sets(part.column("text"), size)
            found = [
                compare(left[left_at[c] : left_at[c + 1]], right[right_at[i] : right_at[i + 1]], least, percent, common.value)
                for i, (c, least) in enumerate(zip(center.tolist(), part.column("smallest").to_pylist()))
            ]
            columns = [*(part.column(c) for c in ("center", "doc_id", "weight", "open")), pa.array([s for s, _ in found], pa.bool_())]
            lists = pa.array([d.view(np.int64) for _, d in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*columns, lists], names=["center", "doc_id", "weight", "open", "similar", "keys"])

    docs.select("doc_id", "text").mapInArrow(sketch, "doc_id bigint, n_shingles bigint, a bigint, b bigint, keys array<bigint>").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    nodes = sets.where("n_shingles > 0").groupBy("a", "b").agg(F.min("doc_id").alias("node"))
    node_of = sets.where("size(keys) > 0").select("doc_id", "a", "b").join(nodes, ["a", "b"]).select("doc_id", "node")

    by_key = Window.partitionBy("key")
    entries = sets.select("doc_id", F.explode("keys").alias("key")).withColumn("members", F.count("*").over(by_key)).where("members > 1")
    entries = entries.join(node_of, "doc_id").groupBy("key", F.col("node").alias("doc_id")).agg(F.max("members").alias("members"))
    entries.write.parquet(f"{folder}/shared")
    entries = spark.read.parquet(f"{folder}/shared")
    # Documents in many large buckets are central: most of their copies are similar to them.
    central = entries.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    central = central.join(sets.select("doc_id", "n_shingles"), "doc_id")
    docs.select("doc_id", "text").join(central, "doc_id").dropDuplicates(["doc_id"]).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    common = spark.sparkContext.broadcast(frequencies(texts, size))
    entries = entries.select("key", "doc_id", F.col("doc_id").alias("component")).join(texts.select("doc_id", "weight"), "doc_id")

    level, joined = 0, None
    while True:
        # A bucket whose documents are all connected already has no link left to find.
        entries = entries.withColumn("mixed", F.min("component").over(by_key) != F.max("component").over(by_key)).where("mixed")
        in_order = by_key.orderBy(F.desc("weight"), "doc_id")
        most = min(4**level, MOST_CENTERS)
        centers = F.array(*(F.nth_value(F.struct("doc_id", "component"), n + 1).over(in_order) for n in range(most)))
        stars = entries.withColumns({"place": F.row_number().over(in_order), "centers": centers}).where("place > 1")
        # Sets that are no center themselves, and so not yet compared with each other, have the first center in common.
        wanted = F.expr(f"""filter(
            transform(slice(centers, 1, least(place - 1, {most})), (c, i) -> struct(
                c.doc_id AS center, i = 0 AND place > {most} AS open, c.component != component AS apart)),
            c -> c.open OR c.apart)""")
        stars = stars.groupBy("doc_id", "weight").agg(F.explode(F.array_distinct(F.flatten(F.collect_set(wanted)))).alias("pair"))
        stars = stars.groupBy("doc_id", "weight", "pair.center").agg(F.max("pair.open").alias("open"))
        stars.join(texts.select("doc_id", "n_shingles"), "doc_id").write.parquet(f"{folder}/stars-{level}")
        stars = spark.read.parquet(f"{folder}/stars-{level}")
        if stars.isEmpty():
            break
        smallest = stars.groupBy("center").agg(F.min("n_shingles").alias("smallest"))
        centers = smallest.join(texts.select(F.col("doc_id").alias("center"), F.col("text").alias("center_text")), "center")
        pairs = stars.drop("n_shingles").join(texts.select("doc_id", "text"), "doc_id").join(centers, "center")
        schema = "center bigint, doc_id bigint, weight bigint, open boolean, similar boolean, keys array<bigint>"
        pairs.mapInArrow(verify, schema).write.parquet(f"{folder}/compared-{level}")
        compared = spark.read.parquet(f"{folder}/compared-{level}")
        links = compared.where("similar").select(F.col("center").alias("a"), F.col("doc_id").alias("b"))
        if not links.isEmpty():
            links = links if joined is None else links.union(joined)
            joined = connected_components(links, f"{folder}/components-{level}")
        entries = compared.where("open").select("doc_id", "weight", "center", "keys")
        if joined is not None:
            entries = entries.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        else:
            entries = entries.withColumn("component", F.lit(None).cast("bigint"))
        entries = entries.select("doc_id", "weight", F.coalesce("component", "doc_id").alias("component"), "center", F.explode("keys").alias("key"))
        entries = entries.withColumn("key", F.xxhash64("center", "key")).drop("center")
        level += 1

    component = nodes.withColumn("component_id", F.col("node"))
    if joined is not None:
        component = nodes.join(joined.withColumnRenamed("id", "node"), "node", "left").withColumn("component_id", F.coalesce("component", "node"))
    found = sets.select("doc_id", "n_shingles", "a", "b").join(component.select("a", "b", "component_id"), ["a", "b"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
