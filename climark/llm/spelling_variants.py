"""Groups the spelling variants of words: words one letter apart, each led to its common form.

A word becomes a vector of letter counts.  One inserted letter raises one count by one;
one replaced letter raises one count and lowers another.  A k-d tree over the vectors
therefore has to be searched only in the boxes that so small a step can reach.  The upper
part of the tree deals the words out to tasks, each task goes on with it, and the few words
that share a bucket are compared letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST = 7
LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A word is led to a form that is at least so many times as frequent.
RATIO = 10
# Words that shape the upper tree, about how many a task's cell holds, and how many are compared directly.
SAMPLE = 1 << 18
CELL = 1 << 13
BUCKET = 48
PAIRS_AT_ONCE = 1 << 21

# How a word may still leave its own path through the tree.  HOME: its own box.  The others
# have taken a step up (RAISED) or all steps (MOVED), or look for words one letter longer.
HOME, RAISED, MOVED, LONGER, LONGER_MOVED = range(5)
AFTER_UP = np.array([RAISED, -1, -1, LONGER_MOVED, -1], np.int8)
AFTER_DOWN = np.array([-1, MOVED, -1, -1, -1], np.int8)


def words_of(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every run of at least ``shortest`` letters in ``docs`` (doc_id, text), as doc_id and word.

    Only A-Z are lower-cased.  A null text has no words; repeated rows count each time.
    """
    run = F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS}{{{shortest},}}+)"), F.lit(1)))
    ascii_only = F.octet_length("run") == F.char_length("run")
    return docs.select("doc_id", run.alias("run")).select(
        "doc_id", F.when(ascii_only, F.lower("run")).otherwise(F.translate("run", UPPER, LOWER)).alias("word")
    )


def letter_codes(words: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The words by length: their places, and their letters as rows of code points."""
    plain = np.array([w.encode("latin-1") for w in words.to_pylist()], dtype=object)
    sizes = np.fromiter(map(len, plain), np.int64, len(plain))
    return [
        (at := np.flatnonzero(sizes == n), np.frombuffer(b"".join(plain[at]), np.uint8).reshape(len(at), n))
        for n in np.unique(sizes)
    ]


def count_vectors(codes: np.ndarray) -> np.ndarray:
    """Letter counts of each row as two 64-bit fields: a bit for each letter and each count up to four.

    Letters 32 code points apart share their bits, which can only bring words closer.
    """
    counts = np.zeros((len(codes), 32), np.int16)
    rows = np.arange(len(codes))
    for column in codes.T & 31:
        counts[rows, column] += 1
    bits = np.concatenate([counts >= n for n in (1, 2, 3, 4)], axis=1)
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")


def dividing_bit(vectors: np.ndarray) -> int:
    """The bit that splits the vectors most evenly, or -1 if all are equal."""
    set_bits = np.unpackbits(vectors.view(np.uint8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    smaller = np.minimum(set_bits, len(vectors) - set_bits)
    bit = int(smaller.argmax())
    return bit if smaller[bit] else -1


def has_bit(vectors: np.ndarray, bit: int) -> np.ndarray:
    return (vectors[:, bit >> 6] >> np.uint64(bit & 63) & np.uint64(1)).astype(bool)


def both_sides(high: np.ndarray, rows: np.ndarray, states: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Rows and states that go on to the lower and to the upper box of a split."""
    down, up = AFTER_DOWN[states], AFTER_UP[states]
    sides = []
    for own, moved in ((~high, down), (high, up)):
        over = ~own & (moved >= 0)
        sides.append((np.concatenate((rows[own], rows[over])), np.concatenate((states[own], moved[over]))))
    return tuple(sides)


def upper_tree(sample: pa.Array, share: float) -> dict[int, list]:
    """A tree for each word length: [bit, lower, upper] or the number of a cell.

    ``share`` is the part of all words that the sample holds.
    """
    number = iter(range(1 << 62))

    def grow(vectors: np.ndarray) -> list | int:
        bit = dividing_bit(vectors) if len(vectors) > max(CELL * share, 16) else -1
        if bit < 0:
            return next(number)
        high = has_bit(vectors, bit)
        return [bit, grow(vectors[~high]), grow(vectors[high])]

    return {codes.shape[1]: grow(count_vectors(codes)) for _, codes in letter_codes(sample)}


def near_in_cell(words: pa.Array, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places whose words are one letter apart; one of each pair is at home in the cell."""
    vectors, codes, place = np.zeros((len(words), 2), np.uint64), {}, np.zeros(len(words), np.int64)
    for at, letters in letter_codes(words):
        vectors[at], codes[letters.shape[1]], place[at] = count_vectors(letters), letters, np.arange(len(at))
    at_home = np.flatnonzero(states == HOME)
    size = len(words[int(at_home[0])].as_py()) if len(at_home) else 0
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def compare(rows: np.ndarray, kinds: np.ndarray, homes: np.ndarray) -> None:
        for i in range(0, len(rows), step := max(1, PAIRS_AT_ONCE // len(homes))):
            part, kind = rows[i : i + step], kinds[i : i + step]
            apart = sum(np.bitwise_count(vectors[part, f][:, None] ^ vectors[homes, f]) for f in (0, 1))
            near = apart <= np.where(kind >= LONGER, 1, 2)[:, None]
            near &= (kind != HOME)[:, None] | (part[:, None] < homes)
            a, b = np.nonzero(near)
            a, b, longer = part[a], homes[b], kind[a] >= LONGER
            for same in (True, False):
                x, y = a[longer != same], b[longer != same]
                for j in range(0, len(x), many := max(1, PAIRS_AT_ONCE // size)):
                    one, two = x[j : j + many], y[j : j + many]
                    right = codes[size][place[two]]
                    if same:
                        good = (codes[size][place[one]] != right).sum(1) == 1
                    else:
                        left = codes[size - 1][place[one]]
                        ahead = np.logical_and.accumulate(left == right[:, :-1], axis=1).sum(1)
                        behind = np.logical_and.accumulate((left == right[:, 1:])[:, ::-1], axis=1).sum(1)
                        good = ahead + behind >= size - 1
                    found.append((one[good], two[good]))

    waiting = [(np.arange(len(words)), states)]
    while waiting:
        rows, kinds = waiting.pop()
        homes = rows[kinds == HOME]
        if not len(homes):
            continue
        bit = dividing_bit(vectors[homes]) if len(homes) > BUCKET else -1
        if bit < 0:
            compare(rows, kinds, homes)
        else:
            waiting += both_sides(has_bit(vectors[rows], bit), rows, kinds)
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found))


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (word, n) with near ones: n_near, and the most frequent as best (-n, word)."""
    total = words.count()
    every = max(1, total // SAMPLE)
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").toArrow().column("word").combine_chunks()
    trees = upper_tree(sample, 1 / every)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, codes in letter_codes(batch.column("word")):
                vectors, n = count_vectors(codes), codes.shape[1]
                for tree, state in ((trees.get(n, -n), HOME), (trees.get(n + 1, -n - 1), LONGER)):
                    waiting = [(tree, np.arange(len(at)), np.full(len(at), state, np.int8))]
                    while waiting:
                        node, rows, states = waiting.pop()
                        if not len(rows):
                            continue
                        if isinstance(node, list):
                            low, high = both_sides(has_bit(vectors[rows], node[0]), rows, states)
                            waiting += [(node[1], *low), (node[2], *high)]
                            continue
                        own = batch.take(pa.array(at[rows]))
                        columns = [pa.array(np.full(len(rows), node, np.int64)), pa.array(states), own.column("word"), own.column("n")]
                        yield pa.RecordBatch.from_arrays(columns, names=["cell", "state", "word", "n"])

    def search(cell: pa.Table) -> pa.Table:
        words, n = cell.column("word").combine_chunks(), cell.column("n").to_numpy()
        a, b = near_in_cell(words, cell.column("state").to_numpy())
        word, other = np.concatenate((a, b)), np.concatenate((b, a))
        order = np.empty(len(words), np.int64)
        order[np.argsort(np.array([w.encode("latin-1") for w in words.to_pylist()], dtype=object), kind="stable")] = np.arange(len(words))
        best = np.lexsort((order[other], -n[other], word))
        distinct, first, counts = np.unique(word[best], return_index=True, return_counts=True)
        chosen = other[best][first]
        return pa.table({"word": words.take(pa.array(distinct)), "n_near": counts, "other": words.take(pa.array(chosen)), "other_n": n[chosen]})

    dealt = words.select("word", "n").mapInArrow(deal, "cell bigint, state tinyint, word string, n bigint")
    found = dealt.groupBy("cell").applyInArrow(search, "word string, n_near bigint, other string, other_n bigint")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best"))


def group_variants(words: DataFrame, folder: str, shortest: int = SHORTEST, least: int = 2, ratio: int = RATIO) -> DataFrame:
    """Distinct words of at least ``shortest`` letters and ``least`` occurrences, with their near words and common forms.

    ``words`` has a row with a ``word`` for each occurrence; its letters lie below U+0100, and null
    words count as none.  Two words are near if one inserted, deleted or replaced letter
    makes them equal.  A word's form is its most frequent near word (of equals, the first in code-point
    order) if that is at least ``ratio`` times as frequent.  Its root is the last form reached from it.

    Returns word, form, root, n, n_near, form_n.  Intermediate tables are written to ``folder``,
    which all executors share.
    """
    spark = words.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    long_enough: Column = F.char_length("word") >= shortest
    counted = stored(words.where(long_enough).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least), "words")
    led = F.coalesce(-F.col("best.n") >= ratio * F.col("n"), F.lit(False))
    formed = stored(counted.join(near_words(counted), "word", "left").select(
        "word", F.when(led, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(led, -F.col("best.n")).alias("form_n"),
    ), "forms")
    forms = formed.where("form IS NOT NULL").select("word", "form")
    # Each form is at least ``ratio`` times as frequent as the word before, so chains are short.
    most = formed.agg(F.max("n")).first()[0] or 1
    roots = forms.withColumnRenamed("form", "root")
    for _ in range(int(math.log(most, ratio))):
        further = forms.select(F.col("word").alias("root"), "form")
        roots = roots.join(further, "root", "left").select("word", F.coalesce("form", "root").alias("root"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
