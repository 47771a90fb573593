"""Operators over documents, each against a plain Python version of its definition."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from climark.llm import byte_bpe, edit_fingerprints, line_dedup, packing, quality_rules, repeated_passages, similar_documents, token_counts
from tests.llm.samples import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    return {i: text or "" for i, text, _ in documents()}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, rows, empty):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=byte_bpe.Vocabulary(path).ranks, special_tokens={})
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect()
    assert len(found) == len(rows)
    for row in found:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(rows[row.doc_id])
        assert bytes(row.decoded).decode() == rows[row.doc_id]
    assert byte_bpe.encode_documents(empty, path).count() == 0


def test_token_counts_come_from_the_cache_the_second_time(spark, docs, rows, scratch):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for _ in range(2):
        counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path, f"{scratch}/cache").collect()}
        assert counts == {i: len(library.encode(t).ids) for i, t in rows.items()}
        assert spark.read.parquet(f"{scratch}/cache").count() == len(set(rows.values()))


def test_packing_places_every_token_once_without_gaps(docs, rows):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, length=64).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in rows.items():
        assert sum((ids for _, ids in sorted(texts[i])), []) == library.encode(text).ids + [1]
    full = []
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        full.append(ends[-1] == 64)
    assert full.count(False) <= 1


def kept_lines(rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower()
    first = {}
    for i in sorted(rows):
        for line in rows[i].split("\n"):
            first.setdefault(key(line), i)
    return {i: "\n".join(x for x in t.split("\n") if len(key(x).decode()) < 10 or first[key(x)] == i) for i, t in rows.items()}


def test_line_dedup_follows_inserted_and_deleted_documents(spark, docs, rows, scratch):
    index = line_dedup.LineIndex(spark, f"{scratch}/index")
    index.insert(docs.where("doc_id % 3 = 0"))
    index.insert(docs.where("doc_id % 3 != 0"))
    assert {r.doc_id: r.text for r in index.clean(docs).collect()} == kept_lines(rows)
    index.delete(docs.where("doc_id % 5 = 0").select("doc_id"))
    left = {i: t for i, t in rows.items() if i % 5}
    assert {r.doc_id: r.text for r in index.clean(docs.where("doc_id % 5 != 0")).collect()} == kept_lines(left)


def test_repeated_passages_keep_their_first_occurrence(docs, rows):
    seen, expected = set(), {}
    for i in sorted(rows):
        words = WORD.findall(rows[i])
        covered = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                covered.update(range(k, k + 20))
            seen.add(window)
        expected[i] = " ".join(w for k, w in enumerate(words) if k not in covered)
    assert {r.doc_id: r.text for r in repeated_passages.drop_repeated_passages(docs).collect()} == expected


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 60)])
def test_similar_groups_equal_a_comparison_of_all_pairs(docs, rows, size, percent):
    sets = {}
    for i, text in rows.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in rows}
    for a in sorted(rows):
        for b in sorted(rows):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.group_similar(docs, size, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in rows}


def test_text_statistics(docs, rows):
    for r in quality_rules.text_statistics(docs).collect():
        words = WORD.findall(rows[r.doc_id])
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))


def test_learned_rules_find_unwanted_documents_they_have_not_seen(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rules = quality_rules.learn_rules(docs, labels.where("doc_id % 2 = 0"))
    judged = quality_rules.judge_documents(docs, rules).join(labels.where("doc_id % 2 = 1"), "doc_id")
    counts = {(r.quality, r.wanted): r["count"] for r in judged.groupBy("quality", "wanted").count().collect()}
    assert counts[1, True] > 0.99 * (counts[1, True] + counts.get((1, False), 0))
    assert counts[0, False] > 0.8 * (counts[0, False] + counts.get((0, True), 0))


def test_fingerprints_follow_edits(docs, rows):
    prints = {r.doc_id: r.fingerprint for r in edit_fingerprints.add_fingerprint(docs).collect()}
    by_text = {}
    for i, text in rows.items():
        assert by_text.setdefault(hashlib.sha256(text.encode()).digest(), prints[i]) == prints[i]
    groups = {r.doc_id: r.group_id for r in edit_fingerprints.near_copies(docs).collect()}
    long = defaultdict(set)
    for i, text in rows.items():
        if len(text) > 10_000:
            long[text].add(groups[i])
    assert groups.keys() == rows.keys() and all(len(g) == 1 for g in long.values())


def test_short_texts_that_differ_have_different_fingerprints():
    texts = ["Yes", "No.", "Die tz.", "Die tx.", "one", "One", "漢字", "漢", "abcdefghij", "abcdefghix", ""]
    prints = edit_fingerprints.fingerprints(texts)
    assert len(set(prints)) == len(texts) and all(prints[:-1]) and prints[-1] == ""


def test_near_copies_are_found_beside_a_smaller_document_unlike_them(spark):
    draw = np.random.default_rng(5)
    words = lambda n: " ".join(f"w{i}" for i in draw.integers(0, 10_000, n))
    # Made-up variants of one template: all share their second half, and pairs also the first.
    shared, halves = words(300), [words(300) for _ in range(30)]
    texts = [half + shared + end for half in halves for end in ("", " again")]
    texts = [words(300) + shared, *texts, "Die tz.", "Die tz.", "Die tx.", "", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    groups = {r.doc_id: r.group_id for r in edit_fingerprints.near_copies(docs).collect()}
    assert [groups[i] for i in range(61)] == [0] + [i for i in range(1, 61, 2) for _ in range(2)]
    assert [groups[i] for i in range(61, 66)] == [61, 61, 63, 64, 65]


def test_no_near_copy_is_lost_in_a_large_band(spark, monkeypatch):
    draw = np.random.default_rng(3)
    digits = lambda n: "".join(draw.choice(list("0123456789abcdef"), n))
    # Made-up fingerprints that agree on all bands; of each pair, places outside the bands differ by less than a fifth.
    shared, prints = digits(64), []
    for _ in range(60):
        one = digits(32) + shared + digits(31)
        flipped = {*draw.choice(32, 8, replace=False), *(96 + draw.choice(31, 8, replace=False))}
        prints += [one, "".join("0123456789abcdef"[int(c, 16) ^ 1] if i in flipped else c for i, c in enumerate(one))]
    table = spark.createDataFrame([(i, str(i), p) for i, p in enumerate(prints)], "doc_id bigint, digest string, fingerprint string")
    monkeypatch.setattr(edit_fingerprints, "BLOCK", 50)
    groups = {r.doc_id: r.group_id for r in edit_fingerprints.group_prints(table).collect()}
    assert groups == {i: i - i % 2 for i in range(120)}


def test_likeness_is_the_same_by_column_and_by_block(spark):
    prints = ["0", "0f", "a" * 40, "a" * 39 + "b", "a" * 100, "b" * 130]
    pairs = spark.createDataFrame([(a, b) for a in prints for b in prints], "a string, b string")
    found = [r[0] for r in pairs.select(edit_fingerprints.likeness("a", "b")).collect()]
    assert found == edit_fingerprints.likenesses(prints, prints).ravel().tolist()
