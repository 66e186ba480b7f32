"""Small documents for tests, invented, with odd rows: null, empty, repeated, very long, other scripts."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(seed=1, n=60):
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdeéß", k=r.randint(2, 6))) for _ in range(300)]

    def text(words):
        return "".join(r.choice(vocabulary) + r.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(words))

    rows = [text(r.randint(1, 120)) for _ in range(n)]
    passage = text(40)
    for i in range(0, n, 5):
        rows[i] = "Shared line of all\n" + rows[i] + passage + text(5)
    for i in range(3, n, 9):                                     # near copies: one word differs
        words = rows[i - 3].split(" ")
        words[len(words) // 2] = "changed"
        rows[i] = " ".join(words)
    rows += [None, "", "   \n ", "one", "one", "ONE", "two words", rows[0], rows[1], text(6000), "the " * 50, "日本語 🙂🙂\x0btab\tx", "a\n\n  b   c\n"]
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


def table(spark, rows):
    """The rows with extra columns whose names could clash with working columns."""
    return spark.createDataFrame([(k, t, 7, "x") for k, t in rows], "doc_id bigint, text string, n_words int, _row string")
