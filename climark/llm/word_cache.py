"""Tokenizing by cached words with a byte-level BPE tokenizer of the ``tokenizers`` library.

No token of such a vocabulary goes across a space that a visible character
follows, so a text can be cut there and each distinct piece be encoded once.
New pieces are merged by ``tiktoken`` with the ranks of the same vocabulary, which
gives the same ids in a tenth of the time; a piece with a special token or a
character that the two libraries may treat apart goes to ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
import tiktoken

# Pieces kept with their ids in each Python worker.
CACHED_PIECES = 400_000
CUT = re.compile(r" (?=\S)")
UNEVEN_CUT = re.compile(r" (?:\s|$)")
# Separators and letters whose class or lower case depends on the library.
UNSURE = re.compile("[\x1c-\x1f\x85Σİ]")
# Marks that are words of their own after a word's letters.
SENTENCE_MARKS = frozenset(".,;:!?")
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPLIT_WORD_ENDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class CachedTokenizer:
    """Token ids of texts, without added special tokens, truncation or padding."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.specials = re.compile("|".join(re.escape(t["content"]) for t in settings["added_tokens"]) or r"(?!)")
        self.word_end = settings["model"]["end_of_word_suffix"] or ""
        self._read_merges(settings["model"]["vocab"], settings["model"]["merges"])
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # pieces of the time before; those met again move over

    def _read_merges(self, vocab: dict[str, int], merges: list) -> None:
        """Ranks for ``tiktoken``; a space marks the end of a word where the vocabulary has such a mark."""
        letters = byte_letters()
        tokens = [*letters, *(x + self.word_end for x in letters if self.word_end)]
        tokens += ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
        ranks: dict[bytes, int] = {}
        ids = []
        for token in tokens:
            ended = bool(self.word_end) and token.endswith(self.word_end)
            plain = token.removesuffix(self.word_end) if ended else token
            if ranks.setdefault(bytes(map(letters.__getitem__, plain)) + b" " * ended, len(ids)) == len(ids):
                ids.append(vocab[token])
        ids += self.tokenizer.get_added_tokens_decoder()  # after all ranks: no merge gives them
        self.ids = np.array(ids, "<u4")
        self.ranks_of = {token: rank for rank, token in enumerate(ids)}
        self.merger = tiktoken.Encoding("merges", pat_str=r"[^ ]+ " if self.word_end else SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._merge_word = self.merger._encode_single_piece  # for what is one word already

    def _merge(self, piece: str) -> list[int]:
        """Ranks of a new piece's tokens."""
        if self.word_end and piece.isascii():
            if piece.isalpha():
                return self._merge_word(piece.lower() + " ")
            if piece[-1:] in SENTENCE_MARKS and piece[:-1].isalpha():
                return self._merge_word(piece[:-1].lower() + " ") + self._merge_word(piece[-1] + " ")
        text = piece[1:] if piece[:1] == " " else " " + piece
        if UNSURE.search(text) or self.specials.search(text):
            return [self.ranks_of[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids]
        if self.word_end:
            text = "".join([f"{x} " for x in SPLIT_WORD_ENDS.findall(unicodedata.normalize("NFC", text).lower())])
        return self.merger.encode_ordinary(text)

    def _learn(self, new: list[str]) -> None:
        """Encode new pieces and keep them."""
        merged = list(map(self._merge, new))
        ids = self.ids[np.fromiter(chain.from_iterable(merged), np.int64)].tobytes()
        end = 0
        for piece, ranks in zip(new, merged):
            start, end = end, end + 4 * len(ranks)
            self.pieces[piece] = ids[start:end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed little-endian unsigned 32-bit integers."""
        if len(self.pieces) > CACHED_PIECES:
            self.pieces, self.older = {}, self.pieces
        known, older = self.pieces, self.older
        cut = [CUT.split(text) if UNEVEN_CUT.search(text) else text.split(" ") for text in texts]
        found, new = [], set()
        for pieces in cut:
            pieces[0] = " " + pieces[0]  # marks the only piece that has no space in front
            ids = list(map(known.get, pieces))
            if None in ids:
                for i, x in enumerate(ids):
                    if x is None:
                        if (x := older.get(pieces[i])) is None:
                            new.add(pieces[i])
                        else:
                            known[pieces[i]] = ids[i] = x
            found.append(ids)
        if new:
            self._learn(list(new))
            found = [list(map(known.get, pieces)) if None in ids else ids for pieces, ids in zip(cut, found)]
        return list(map(b"".join, found))


@lru_cache(2)
def tokenizer(path: str) -> CachedTokenizer:
    """The tokenizer of a file, loaded once in each Python worker."""
    return CachedTokenizer(path)
