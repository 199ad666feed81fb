"""Small made-up documents with nulls, empty and long texts, ties and repeated rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, fingerprint string, label string"


def odd_rows(seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    words = ["stone", "river", "quiet", "Über", "été", "lamp", "seven", "cloud", "paper", "green", "x1"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60))) + rng.choice([".", "!\nEnd", " "]), "en", "f", "l") for i in range(40)]
    long = " ".join(rng.choices(words, k=30_000))
    return [*rows, rows[3], rows[3], (100, rows[4][1], "en", None, None), (101, None, None, None, None), (102, "", "en", "", ""),
            (103, " \n\t ", None, "", ""), (104, long, "en", "", ""), (None, "no id here", "en", "", ""), (105, "  é", "fr", "", "")]
