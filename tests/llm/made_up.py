"""Made-up prose for the corpus tests: seeded words without meaning, in several alphabets."""

from __future__ import annotations

import random

SYLLABLES = {
    "en": ["the", "ing", "and", "ston", "er", "wh", "ow", "tion", "ly", "gh"],
    "de": ["sch", "ung", "der", "ein", "ich", "tz", "ü", "pf", "keit", "au"],
    "fr": ["eau", "que", "é", "ment", "le", "oi", "ç", "eux", "tion", "ai"],
    "es": ["ción", "ado", "los", "ñ", "que", "mente", "rr", "ll", "os", "í"],
}


def word(rng: random.Random, lang: str = "en") -> str:
    return "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4)))


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [word(rng, lang) for _ in range(count)]


def changed(rng: random.Random, text: list[str], edits: int, lang: str = "en") -> list[str]:
    out = list(text)
    for _ in range(edits):
        out[rng.randrange(len(out))] = word(rng, lang) + "x"
    return out
