import random

from climark.llm.cuckoo import CuckooFilter
from climark.llm.line_dedup import drop_shared_lines
from climark.llm.page_text import extract_text, page_text
from climark.llm.surrogates import replace_private_data

import numpy as np


def test_surrogates_keep_identity_format_and_clean_text(spark):
    # All addresses, numbers, names and passwords are made up for this test.
    texts = [
        "Call +1 (499) 555-6503 or +1 499 555 6503.",
        "Mrs. Anna Smith wrote to a.b@mail.example.com from 8.196.197.208",
        'a.b@mail.example.com, c.d@mail.example.com; token = "1eb9c654e721b4f812088970e66a6345cee33dd6"',
        "Version 3.0 under CC BY-NC 4.0, 1999",
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    new = {r.doc_id: r.text for r in replace_private_data(docs, "key").collect()}
    digits = lambda text: "".join(filter(str.isdigit, text))
    first, second = new[0].removesuffix(".").split(" or ")
    assert digits(first) == digits(second) and "555-6503" not in new[0]
    assert new[1].startswith("Mrs. ") and "Smith" not in new[1] and "8.196.197.208" not in new[1]
    one, other = new[2].split(";")[0].split(", ")
    assert one in new[1] and one != other and 'token = "' in new[2] and "1eb9c654" not in new[2]
    assert [new[i] for i in (3, 4, 5)] == texts[3:]


def test_surrogates_cover_national_numbers_ipv6_and_quoted_keys(spark):
    # All numbers, addresses and passwords are made up for this test.
    private = [
        "06 12 34 56 78", "020 7946 0958", "(020) 7946 0958", "0161 496 0000", "01632 960 001", "415 555 1234", "(415) 555 1234",
        "2001:db8:0:0:0:0:0:1", "2001:db8::8a2e:370:7334", "fe80::1", "hunter22",
    ]
    texts = [f'{{"password": "{p}"}}' if p == "hunter22" else f"See {p}, please." for p in private]
    clean = ["at 12:30:45 on 2024-01-02-03-04-05", "1 234 567 and 12 345 678", "01 02 03 04 05 06 07", "001 002 003 004", "std::vector a::b", "2021 2022 2023", "ratio 16:9"]
    docs = spark.createDataFrame(list(enumerate(texts + clean)), "doc_id bigint, text string")
    new = {r.doc_id: r.text for r in replace_private_data(docs, "key").collect()}
    for i, (old, text) in enumerate(zip(private, texts)):
        before, after = text.split(old)
        assert old not in new[i] and new[i].startswith(before) and new[i].endswith(after), new[i]
    assert [new[len(texts) + i] for i in range(len(clean))] == clean


def test_page_text_lays_out_blocks_lists_and_tables(spark):
    html = (
        "<title>T</title><h1>Head &amp; more</h1><p>a <b>b</b><p>c<ul><li>one<li>two</ul>"
        "<table><tr><th>Name<th>N<tr><td>long name<td>1</table><div hidden>no</div><script>no()</script>end"
    )
    assert page_text(html) == "Head & more\n\na b\n\nc\n\n- one\n- two\n\nName      | N\nlong name | 1\n\nend"
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "<div>" * 20000 + "deep")], "page_id bigint, url string, html string")
    assert [r.text for r in extract_text(pages).orderBy("page_id").collect()][1:] == ["", "deep"]


def test_tables_keep_all_visible_text():
    assert page_text("<table><td>x<td>y<tr><td>z</table>") == "x | y\nz"
    assert page_text("<table><form><tr><td>a</td></tr></form></table>") == "a"
    html = "<table><tr><div>d</div><td>b</td>t</tr><tbody>u<tr><td>c<tr><p>p</p></tr></table>end"
    assert page_text(html) == "b\nc\nd\nt u\n\np\n\nend"
    assert page_text("<table>" + "<div>" * 20000 + "<td>deep") == "deep"


def test_cuckoo_filter_misses_nothing_and_forgets_removed_keys():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 20_000)
    shard = CuckooFilter()
    shard.insert(keys[:12_000])
    shard.insert(keys[12_000:])
    shard = CuckooFilter(shard.to_bytes())
    assert shard.contains(keys).all()
    shard.remove(keys[:500])
    assert shard.contains(keys[500:]).all() and shard.contains(keys[:500]).mean() < 0.05


def test_cuckoo_filter_of_several_tables_keeps_every_other_key():
    for trial in range(8):
        keys = np.random.default_rng(trial).integers(-(2**62), 2**62, 120_000)
        shard = CuckooFilter()
        for part in np.split(keys, 6):
            shard.insert(part)
        assert len(shard.tables) > 1
        shard.remove(keys[:50_000])
        assert shard.contains(keys[50_000:]).all() and shard.contains(keys[:50_000]).mean() < 0.05


def test_line_dedup_takes_columns_of_any_name(spark, scratch):
    rows = [(1, "a line that is shared\nown", 5, "x"), (2, "A line that is shared \nmine", 6, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, dropped int, `_lines` string")
    got = sorted(map(tuple, drop_shared_lines(docs, f"{scratch}/lines").collect()))
    assert got == [(1, rows[0][1], 5, "x", 2, 0), (2, "mine", 6, None, 2, 1)]


def test_broken_markup_and_deep_tables_give_text():
    assert page_text("a<![foo[x]]>y") == "ay"
    assert page_text("a<![ x").startswith("a")
    assert page_text("<table><tr><td>" * 10_000 + "deep").strip() == "deep"
    draw = random.Random(6)
    pieces = ["<![", "<!", "<!--", "]]>", ">", "<", "</", "<table>", "<td colspan=9>", "<tr>", "<pre>", "</pre>", "<li>", "<ol start=x>", "&#x;", "&amp", "word ", "<p", "\n", "<?", '="', "\x00"]
    for _ in range(3000):
        assert isinstance(page_text("".join(draw.choices(pieces, k=12))), str)


def test_page_text_keeps_code_lines_spans_and_list_numbers():
    assert page_text("<pre><code>if x:\n    y()\n</code></pre>z").startswith("if x:\n    y()")
    table = "<table><tr><td colspan=2>both<td>c<tr><td>one<td>two<td>three</table>"
    assert page_text(table) == "both      | c\none | two | three"
    assert page_text("<ol start=5><li>a<li>b<li value=9>c</ol>") == "5. a\n6. b\n9. c"
