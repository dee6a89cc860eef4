"""Texts made up for the tests."""

from __future__ import annotations

import random

ODD = [None, "", " \n\t", "word", "two words", "é漢字 😀 x", "a " * 30_000, "same text here", "same text here"]


def prose(seed: int, words: int) -> str:
    """Made-up words with a little punctuation."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abdeiklmnorstu", k=r.randint(2, 8))) + r.choice(["", "", "", ",", ".\n"]) for _ in range(words))
