from __future__ import annotations

import random
import re
from collections import Counter

from wareflow.llm import phrases


def lowered(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def expected(rows, least, top):
    count, total = Counter(), Counter()
    for part, text in rows:
        part = "und" if part is None else part
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[part] += len(words)
            count.update((part, *words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    able = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    gone = {(p[0], *p[i:j]) for p, a in able.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) - 1 and able[(p[0], *p[i:j])] == a}
    found = {}
    for p, a in able.items():
        if p not in gone:
            n = total[p[0]]
            score, _, l, r = min((1000 * a * n // (count[p[:k]] * count[(p[0], *p[k:])]), k, count[p[:k]], count[(p[0], *p[k:])])
                                 for k in range(2, len(p)))
            found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), l, r, n))
    return {(part, rank + 1, s[2].decode(), -s[1], *s[3:], -s[0])
            for part, scores in found.items() for rank, s in enumerate(sorted(scores)[:top])}


def test_equals_plain_counts(spark):
    # Made-up texts over few words, so that phrases repeat, nest and tie.
    rnd = random.Random(4)
    vocab = ["the", "of", "And", "é", "日本", "#", "new", "york", "city", "a-b"]
    rows = [(None, None), ("en", ""), ("en", " \t.\n"), ("fr", "one two"), (None, "the of " * 300)]
    for _ in range(300):
        words = []
        for _ in range(rnd.randint(0, 60)):
            words += rnd.choice([[rnd.choice(vocab)], ["new", "york", "city"], ["in", "the", "big", "old", "house", "of"]])
            words[-1] += rnd.choice(["", "", "", "", ".", ",", "!", ";;"])
        rows.append((rnd.choice(["en", "en", "de", None, ""]), rnd.choice([" ", "  ", "\t"]).join(words)))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, next string").repartition(5)
    for least, top in ((8, 40), (30, None)):
        got = {tuple(r) for r in phrases.mine_phrases(docs, least=least, top=top).collect()}
        assert got == expected(rows, least, top)


def test_empty_table(spark):
    found = phrases.mine_phrases(spark.createDataFrame([], "lang string, text string"))
    assert found.collect() == [] and found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
