"""Byte-level BPE encoding and decoding of whole documents.

Texts are cut into words before pairs of bytes are merged.  The cut follows
the usual pattern of byte-level vocabularies: contractions, runs of letters, of
numbers or of other signs (each with one space in front), and white space.  No
regular expression runs: every character becomes a symbol, every symbol is a
function from the scanner's states to its states, and a scan over these
functions, whose composition is associative, gives the state at every character
and so every boundary.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climark.llm.columns import binaries, chunks, filled

# Words kept with their ids in each Python worker.
CACHED_WORDS = 600_000
# Characters that one lane of the scan goes through.
LANE = 128

LETTER, NUMBER, OTHER, SPACE, LAST_SPACE, LAST_BLANK, SHORT_END, LONG_END, TEXT_END = range(9)
# States: between words; in a run of letters, numbers, other signs or white space; after the space
# that belongs to the next word; inside a contraction with one or two letters to come.
FREE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, JOINED, ONE_LEFT, TWO_LEFT = range(8)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether the character starts a word."""
    if symbol == TEXT_END:
        return FREE, True
    if symbol == LAST_SPACE:
        return JOINED, True
    if symbol == LAST_BLANK:
        return FREE, True
    if symbol == SPACE:
        return IN_SPACE, state != IN_SPACE
    if symbol == LETTER:
        if state in (ONE_LEFT, TWO_LEFT):
            return (FREE if state == ONE_LEFT else ONE_LEFT), False
        return IN_LETTERS, state not in (IN_LETTERS, JOINED)
    if symbol == NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, JOINED)
    if state in (IN_OTHERS, JOINED):
        return IN_OTHERS, False
    return {SHORT_END: ONE_LEFT, LONG_END: TWO_LEFT}.get(symbol, IN_OTHERS), True


@lru_cache(1)
def _scanner() -> tuple[np.ndarray, ...]:
    """Character classes, the step tables, and the composition table of all reachable state functions."""
    classes = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for symbol, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, everything):
            first, last = ord(run[0][0]), ord(run[0][-1])
            classes[first : last + 1] = symbol
    classes[WHITE_SPACE] = SPACE
    after = np.array([[_step(s, c)[0] for c in range(9)] for s in range(8)], np.uint8)
    begins = np.array([[_step(s, c)[1] for c in range(9)] for s in range(8)])
    functions = [tuple(range(8))]
    numbers = {functions[0]: 0}
    extend = []
    for f in functions:  # grows while it is read
        row = []
        for c in range(9):
            g = tuple(int(after[s, c]) for s in f)
            if g not in numbers:
                numbers[g] = len(functions)
                functions.append(g)
            row.append(numbers[g])
        extend.append(row)
    compose = np.array([[numbers[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    return classes, after, begins, np.array(extend, np.uint16), compose, np.array(functions, np.uint8)


def _symbols(points: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """The scanner's symbol of each character; what follows a character is looked up here."""
    classes = _scanner()[0]
    symbols = classes[points]
    symbols[text_ends] = TEXT_END
    following = np.append(symbols[1:], TEXT_END)
    last = (symbols == SPACE) & (following != SPACE) & (following != TEXT_END)
    symbols[last] = np.where(points[last] == 32, LAST_SPACE, LAST_BLANK)
    marks = np.flatnonzero((points == ord("'")) & (symbols == OTHER))
    padded = np.append(points.astype(np.int64), [0, 0])
    first, second = padded[marks + 1], padded[marks + 2]
    inside = symbols[np.minimum(marks + 1, len(symbols) - 1)] != TEXT_END
    short = inside & np.isin(first, [ord(c) for c in "stmd"])
    pair = first << 32 | second
    long = inside & np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
    long &= symbols[np.minimum(marks + 2, len(symbols) - 1)] != TEXT_END
    symbols[marks[short]] = SHORT_END
    symbols[marks[long]] = LONG_END
    return symbols


def word_starts(points: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Where words start in the characters; ``text_ends`` are the separators after each text."""
    _, after, begins, extend, compose, functions = _scanner()
    symbols = _symbols(points, text_ends)
    n = len(symbols)
    lanes = -(-n // LANE)
    grid = np.full(lanes * LANE, TEXT_END, np.uint8)
    grid[:n] = symbols
    grid = np.ascontiguousarray(grid.reshape(lanes, LANE).T)
    whole = np.zeros(lanes, np.uint16)
    for row in grid:
        whole = extend[whole, row]
    reach = 1
    while reach < lanes:  # doubles the lanes that each function spans
        whole[reach:] = compose[whole[:-reach], whole[reach:]]
        reach *= 2
    state = np.concatenate(([FREE], functions[whole[:-1], FREE])).astype(np.uint8)
    starts = np.empty(grid.shape, bool)
    for i, row in enumerate(grid):
        starts[i] = begins[state, row]
        state = after[state, row]
    return np.flatnonzero(starts.T.reshape(-1)[:n])


class Vocabulary:
    """Merge ranks of a byte-level vocabulary, read from a file of base64 tokens and their ids."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.fromiter(map(len, tokens), np.int64, size)
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.words: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: the pair of lowest rank is merged until none is left, leftmost first."""
        ranks = self.ranks
        if word in ranks:
            return [ranks[word]]
        ends = list(range(1, len(word) + 1))  # of the part that starts here
        before = list(range(-1, len(word) - 1))

        def pair(a: int) -> tuple[int, int, int] | None:
            b = ends[a]
            rank = ranks.get(word[a : ends[b]]) if b < len(word) else None
            return None if rank is None else (rank, a, ends[b])

        queue = [x for a in range(len(word)) if (x := pair(a))]
        heapq.heapify(queue)
        while queue:
            _, a, end = heapq.heappop(queue)
            b = ends[a]
            if b < 0 or b >= len(word) or ends[b] != end:
                continue  # one of the two parts has changed since
            ends[a], ends[b] = end, -1
            if end < len(word):
                before[end] = a
            for x in (pair(a), pair(before[a]) if before[a] >= 0 else None):
                if x:
                    heapq.heappush(queue, x)
        ids, a = [], 0
        while a < len(word):
            ids.append(ranks[word[a : ends[a]]])
            a = ends[a]
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's ids end."""
        joined = "\n".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        starts = word_starts(points, text_ends)
        at = starts.tolist()
        words = [joined[a:b] for a, b in zip(at, [*at[1:], len(joined)])]
        separators = np.searchsorted(starts, text_ends)
        known = self.words
        if len(known) > CACHED_WORDS:
            known.clear()
        parts = list(map(known.get, words))
        for i in [i for i, ids in enumerate(parts) if ids is None]:
            if (ids := known.get(words[i])) is None:
                ids = known[words[i]] = np.array(self.merge(words[i].encode()), "<u4").tobytes()
            parts[i] = ids
        for i in separators.tolist():
            parts[i] = b""
        sizes = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))) // 4
        return np.frombuffer(b"".join(parts), "<u4"), sizes[separators]

    def decode(self, ids: np.ndarray, token_ends: np.ndarray) -> np.ndarray:
        """The bytes of consecutive tokens, each put at the offset kept by the encoder."""
        lengths = self.lengths[ids]
        shift = self.firsts[ids] - (token_ends - lengths)
        return self.bytes[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


@lru_cache(2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, loaded once in each Python worker."""
    return Vocabulary(path)


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text).

    Returns doc_id, n_tokens, ids and token_ends.  The last two are packed
    little-endian unsigned 32-bit integers: the token ids, and the byte offset in
    the UTF-8 text at which each token ends.  A null or empty text has no tokens.
    Repeated rows give repeated rows; other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(vocabulary_path)
        for part in chunks(batches):
            ids, ends = vocab.encode(filled(part.column("text")).to_pylist())
            offsets = np.cumsum(vocab.lengths[ids])
            counts = np.diff(ends, prepend=0)
            base = np.concatenate(([0], offsets))[ends - counts]
            offsets = (offsets - np.repeat(base, counts)).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts), binaries(ids, 4 * ends), binaries(offsets, 4 * ends)],
                names=["doc_id", "n_tokens", "ids", "token_ends"],
            )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids binary, token_ends binary")


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids of ``encode_documents`` stand for (null ids: none)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(vocabulary_path)
        for part in chunks(batches, "ids"):
            pairs = zip(part.column("ids").to_pylist(), part.column("token_ends").to_pylist())
            texts = [vocab.decode(np.frombuffer(i or b"", "<u4"), np.frombuffer(e or b"", "<u4").astype(np.int64)).tobytes() for i, e in pairs]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "decoded"])

    kept = encoded.select("doc_id", "n_tokens", "ids", "token_ends")
    return kept.mapInArrow(decode, "doc_id bigint, n_tokens bigint, ids binary, token_ends binary, decoded binary")


def round_trip_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them, to audit an encoded corpus."""
    decoded = decode_documents(encode_documents(docs, vocabulary_path), vocabulary_path)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
