"""Made-up texts for the tests: random words with planted copies, near copies and shared passages."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(seed: int = 7, n: int = 120) -> list[tuple]:
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdeéstz", k=rnd.randint(2, 7))) for _ in range(400)]
    passage = " ".join(rnd.choices(words, k=40))
    texts: list[str | None] = [None, "", "  \n\t ", "One", "one", "ÄÖ \u2003 ß\U0001F600 <|endoftext|>x", "a b", "A  b"]
    while len(texts) < n:
        kind, text = rnd.random(), " ".join(rnd.choices(words, k=rnd.randint(1, 120)))
        if kind < 0.2:
            text = rnd.choice([t for t in texts if t]) + " " + rnd.choice(words)
        elif kind < 0.3:
            text = rnd.choice(texts)
        elif kind < 0.5:
            text = text[:50] + passage[rnd.randint(0, 60):] + text[50:]
        texts.append(text)
    texts += [texts[20]] * (n // 3)   # one text holds a quarter of all rows
    return [(i * 3 - 50, t, "en", rnd.choice(["a", "a", "a", "b", "c", None]), len(t or "")) for i, t in enumerate(texts)]
