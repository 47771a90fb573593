"""Documents made up for the tests, odd ones among them."""

import random

SCHEMA = "doc_id bigint, text string, source string"


def documents():
    """Rows with null, empty and long texts, exact and near copies, and shared lines and passages."""
    draw = random.Random(4)
    vocabulary = [f"word{i}" for i in range(400)] + ["Été", "naïve,", "don't", "漢字", "😀", "x=1"]
    shared = " ".join(draw.choices(vocabulary, k=30))
    texts = [None, "", " \n\t ", "one", "One", "short text here", "\n\n", "a" * 3000]
    for n in (5, 12, 40, 150, 2500):
        base = draw.choices(vocabulary, k=n)
        texts += [" ".join(base)] * 2
        for edits in (1, 2, 5, 9):
            words = list(base)
            for _ in range(edits):
                words[draw.randrange(n)] = draw.choice(vocabulary)
            texts.append(" ".join(words) + ("\n" + shared if edits % 2 else "\n  A line that several documents hold.\t"))
    ids = list(range(0, 7 * len(texts), 7))
    draw.shuffle(ids)
    return [(i, text, None if i % 2 else "web") for i, text in zip(ids, texts)]
