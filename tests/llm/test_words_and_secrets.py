"""Spelling variants, collocations and secret scans against plain Python versions, on texts made up for the tests."""

import random
import re
from collections import Counter
from uuid import uuid4

import pytest

from climark.llm.collocations import mine_collocations
from climark.llm.secret_scan import SECRETS, find_secrets
from climark.llm.spelling_variants import group_variants, words_of
from tests.llm.samples import SCHEMA, documents

ASCII_LOWER = {code: code + 32 for code in range(65, 91)}


def _near(a, b):
    """Whether one inserted, deleted or replaced letter makes two different words equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected_variants(words, shortest=7, least=2, ratio=10):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    forms = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= ratio * n else None
    rows = []
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n, len(near[w]), counts.get(forms[w])))
    return sorted(rows)


def test_variants_equal_comparing_all_pairs(spark, scratch):
    draw = random.Random(11)
    syllables = ["an", "na", "ber", "ßö", "éa", "tion", "re", "er"]
    words = []
    for _ in range(150):
        word = "".join(draw.choices(syllables, k=4))
        words += [word] * draw.choice([1, 2, 30, 400])
        for _ in range(6):  # a misspelling of the word, then one of that
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "x", word[at] + "n"]) + word[at + 1 :]
            words += [word] * draw.choice([1, 2, 3, 25])
    words += ["a" * 3000, "a" * 3001] * 2 + ["short"] * 9
    rows = spark.createDataFrame([(w, 1) for w in words] + [(None, 1)], "word string, n int")
    got = group_variants(rows, f"{scratch}/variants").collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == _expected_variants(words)


def test_words_keep_accented_capitals_and_whole_runs(spark):
    texts = ["Éclairer ÉCLAIRER, x-ray abcdefg1hijklmno Straßenbahn\nß", None, "", "zu kurz"]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id bigint, text string, run string")
    assert [r.word for r in words_of(docs).collect()] == ["Éclairer", "Éclairer", "abcdefg", "hijklmno", "straßenbahn"]


def _expected_collocations(docs, longest, least, top):
    counts, total = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(ASCII_LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {
        (p[0], *p[i:j]) for p, f in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
        if j - i < len(p) - 1 and 100 * f >= 80 * counts[(p[0], *p[i:j])]
    }
    found = {}
    for p, a in candidates.items():
        if p not in inside:
            cuts = [(counts[p[:k]], counts[(p[0], *p[k:])], k) for k in range(2, len(p))]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for x, y, k in cuts)
            found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, rows in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)
    )


@pytest.mark.parametrize("longest, least, top", [(4, 3, 60), (3, 2, 1000), (2, 4, 5)])
def test_collocations_equal_counting_every_phrase(spark, scratch, longest, least, top):
    draw = random.Random(13)
    docs = [(text, draw.choice(["en", "de", None, "und", ""])) for _, text, _ in documents()]
    docs += [("The of the of the. THE of\tthe, Été été of a b c d e f\x0bg a b c d e f", "fr")] * 4
    table = spark.createDataFrame([(t, lang, 1, "x") for t, lang in docs], "text string, lang string, n int, w1 string")
    got = mine_collocations(table.repartition(3), f"{scratch}/{uuid4().hex}", longest, least, top)
    assert sorted(map(tuple, got.collect())) == _expected_collocations(docs, longest, least, top)


def _found(spark, scratch, texts):
    docs = spark.createDataFrame([(7, t, 0, "x") for t in texts], "doc_id bigint, text string, row int, found string")
    rows = find_secrets(docs.coalesce(1), f"{scratch}/{uuid4().hex}").collect()
    return sorted([(s.kind, s.start, s.end) for s in r.spans] for r in rows)


def test_secrets_by_form_equal_a_plain_search(spark, scratch):
    draw = random.Random(12)
    # Credentials made up for this test.
    parts = ["password", "TOKEN", "api_key", "apikey", "Secret", ": ", "=", '"', "'", " ", "\n", "é😀", "AKIA", "AKIA0123456789ABCD", "0123456789abcdef",
             "abc", "hunter2hunter2", "deadbeef", "Z9", "x" * 12, "="]
    texts = ["".join(draw.choices(parts, k=draw.choice([3, 12, 60]))) for _ in range(300)] + [None, "", "a" * 5000] + ["token=aaaabbbbcccc"] * 3
    assign = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)

    def plain(text):
        kinds = {"assign": [m for m in assign.finditer(text) if len(m[1]) >= 12], "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
                 "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]}
        order = list(kinds)
        return sorted(((k, m.start(), m.end()) for k, found in kinds.items() for m in found), key=lambda s: (s[1], order.index(s[0])))

    got = [[s for s in spans if s[0] in SECRETS] for spans in _found(spark, scratch, texts)]
    assert sorted(got) == sorted(plain(t or "") for t in texts)


def test_weak_parts_count_only_beside_their_complements(spark, scratch):
    # Credentials made up for this test.
    user, key, address = "user: alice", "pwd=hunter2", "https://db.example.org/x"
    far = " lorem" * 80
    kinds = lambda text: [kind for kind, _, _ in _found(spark, scratch, [text])[0]]
    assert kinds(f"{user} {key} {address}") == ["identifier", "key", "endpoint"]
    assert kinds(f"{user} and {key}") == ["identifier", "key"]
    assert kinds(f"{address} {user}") == kinds(f"{address} {key}") == kinds(key) == []
    assert kinds(f"{user}{far}{key}") == []
    assert kinds("AKIA0123456789ABCD then Qx7Rt9Lm2Vb4Nc8Kd1Wz") == ["access", "key"]
    assert kinds("see https://example.org/?v=Qx7Rt9Lm2Vb4Nc8Kd1Wz user: bob") == []


def test_empty_tables_give_empty_results(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA + ", lang string")
    assert find_secrets(docs, f"{scratch}/a").count() == 0
    assert mine_collocations(docs, f"{scratch}/b").count() == 0
    assert group_variants(words_of(docs), f"{scratch}/c").count() == 0
    only_null = spark.createDataFrame([(None, None, None, None)], SCHEMA + ", lang string")
    assert [r.spans for r in find_secrets(only_null, f"{scratch}/d").collect()] == [[]]
    assert mine_collocations(only_null, f"{scratch}/e").count() == 0
    assert group_variants(words_of(only_null), f"{scratch}/f").count() == 0
