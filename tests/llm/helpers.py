"""Small invented documents and plain-Python versions of what several operators count."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def prose(seed: int, n: int, vocabulary: int = 3000) -> str:
    """Made-up words, common ones more often."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary * rng.random() ** 3)}" for _ in range(n))


def edited(text: str, seed: int, edits: int) -> str:
    """The text with some words replaced."""
    rng, out = random.Random(seed), text.split()
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return " ".join(out)
