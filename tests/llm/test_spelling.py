"""Spelling variants, against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from shelfwise.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def all_pairs(texts):
    runs = [w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{7,}", t or "")]
    n = {w: c for w, c in Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs).items() if c >= 2}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {w: max(near[w], key=lambda x: (n[x], [-ord(c) for c in x]), default=None) for w in n}
    form = {w: f if f and n[f] >= 10 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def found(spark, texts):
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    return {tuple(r) for r in spelling.spelling_variants(docs).collect()}


def test_variants_against_all_pairs(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abÀé", k=rng.randrange(7, 11))) for _ in range(60)]
    texts = []
    for times in (300, 25, 2):  # each common word gets rarer and rarer variants
        texts += [w for w in words for _ in range(rng.randrange(times) + 1)]
        for i, w in enumerate(words):
            at = rng.randrange(len(w))
            words[i] = w[:at] + rng.choice(["", "a", "é", w[at] + "b"]) + w[at + 1 :]
    texts = [" ".join(texts[i::40]) for i in range(40)] + [None, "", "123", "ABCDEFG, abcdefg; ÉCOLEÉÉ écoleéé"]
    expected = all_pairs(texts)
    assert found(spark, texts) == expected
    assert sum(row[1] is not None for row in expected) > 10 and any(row[1] != row[2] for row in expected if row[1])


def test_repeated_bigrams_and_no_rows(spark):
    texts = ["aaaaaaa", "aaaaaaaa", "abababab", "bababab", "abababa", "aaaaaaab"] * 2
    assert found(spark, texts) == all_pairs(texts)
    assert found(spark, []) == set()
