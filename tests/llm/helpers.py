"""Rows that the tests of the corpus operators share. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, hash string, words int, `row` int"

SYLLABLES = "ka lo mi ten sur va dor eli qua pin ost ure".split()


def prose(seed: int, n_words: int, line_words: int = 12) -> str:
    """Made-up prose: sentences of random syllables, a line break now and then."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)]
    for i in range(line_words - 1, n_words, line_words):
        words[i] += "." if i % 5 else ".\n"
    return " ".join(words)


def rows(texts: dict) -> list[tuple]:
    """Documents with further columns, named like ones that operators use inside."""
    return [(i, t, f"s{(i or 0) % 3}", "x", 1, 2) for i, t in texts.items()]


def odd_rows() -> list[tuple]:
    """NULLs in every column, blank and very long texts, ties, repeated rows and a repeated id."""
    texts = {
        1: prose(1, 80),
        2: prose(1, 80),
        3: "",
        4: None,
        5: " \t\n\r ",
        6: prose(6, 30_000),
        7: "a\n" * 500 + "b c",
        8: "one two",
        9: "é" * 3000 + " 中文   x",
    }
    out = rows(texts)
    return [*out, out[0], (1, prose(9, 20), None, None, None, None), (None, prose(3, 60), None, "x", 1, 2), (None, None, None, None, None, None)]
