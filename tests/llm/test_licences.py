"""Licence wording, against a plain search for phrases and hand-made notices.
All texts are made up for the tests."""

from __future__ import annotations

import random

from shelfwise.llm import licences
from shelfwise.llm.licence_texts import PHRASES, TEMPLATES

DOCS = "doc_id long, text string, found string"
MIT = next(text for label, text in TEMPLATES if label == "mit" and len(text) > 100)


def report(spark, texts):
    rows = licences.licence_report(spark.createDataFrame([(i, t, "x") for i, t in texts], DOCS)).collect()
    return {r["doc_id"]: r for r in rows}


def plain_places(text):
    words = [w.decode() for block in licences.word_blocks(text) for w in block]
    return sorted(
        (i, label) for label, phrase in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    )


def test_phrases_against_a_plain_search():
    rng = random.Random(5)
    automaton = licences.LicenceAutomaton(PHRASES, TEMPLATES)
    parts = ["cc", "by", "all", "rights", "reserved", "general", "public", "license", "gnu", "licensed", "under", "x"]
    for _ in range(300):
        text = " ".join(rng.choices(parts, k=rng.randrange(80)))
        n, phrases, _ = automaton.scan(text)
        assert n == len(text.split())
        assert sorted((p["start"], p["label"]) for p in phrases) == plain_places(text)


def test_stretches_against_a_plain_search():
    rng = random.Random(6)
    for _ in range(60):
        templates = [("t", " ".join(rng.choices("abc", k=rng.randrange(4, 14)))) for _ in range(4)]
        automaton = licences.LicenceAutomaton([], templates)
        held = {tuple(t.split()[i:j]) for _, t in templates for i in range(14) for j in range(i + 1, 15)}
        text = rng.choices("abcd", k=60)
        state = length = 0
        for at, word in enumerate(text, 1):
            word = word.encode()
            while state >= 0 and word not in automaton.steps[state]:
                state = automaton.link[state]
                length = automaton.length[state] if state >= 0 else 0
            state, length = (automaton.steps[state][word], length + 1) if state >= 0 else (0, 0)
            longest = max((n for n in range(1, at + 1) if tuple(text[at - n : at]) in held), default=0)
            assert length == longest
            if longest >= licences.LEAST_MATCH:
                ends = {(k, e) for k, (_, t) in enumerate(templates) for e in range(longest, len(t.split()) + 1) if t.split()[e - longest : e] == text[at - longest : at]}
                assert ends == {place for place, n in automaton.shared[state].items() if min(n, length) == longest}


def test_notices_whole_edited_and_in_part(spark):
    edited = MIT.replace("free of charge", "at no cost").replace("publish, ", "")
    found = report(spark, [
        (1, f"before\n{MIT}\nafter"), (2, f"x {edited} y"), (3, MIT[: len(MIT) // 2]), (4, "Licensed under CC BY-NC 4.0."),
        (5, "RELEASED under the MIT licence? No."), (6, f"{MIT} {MIT}"), (7, None), (8, ""), (9, "Ünder CC-BY: all rights reserved"),
    ])
    assert found[1]["labels"] == "mit" and found[1]["score"] == 1 and found[1]["spans"][0]["start"] == 1
    assert found[2]["labels"] == "mit" and 0.9 < found[2]["score"] < 1 and len(found[2]["spans"]) == 1
    assert found[3]["labels"] == "" == found[5]["labels"].replace("mit", "") and found[3]["score"] == 0
    assert (found[4]["base_labels"], found[4]["labels"], found[4]["first_word"], found[4]["n_base"]) == ("cc-by", "cc-by,cc-by-nc", 2, 1)
    assert [s["label"] for s in found[6]["spans"]] == ["mit", "mit"]
    for i in (7, 8):
        assert (found[i]["n_words"], found[i]["n_base"], found[i]["first_word"], found[i]["labels"], found[i]["score"]) == (0, 0, None, "", 0)
    assert (found[9]["base_labels"], found[9]["first_word"], found[9]["last_word"], found[9]["n_words"]) == ("cc-by,reserved", 1, 3, 6)


def test_long_repeated_and_missing_rows(spark):
    text = f"word {MIT} " * 3000
    rows = spark.createDataFrame([(1, text, "x"), (1, text, "x")], "doc_id long, text string, licences string")
    found = licences.scan_licences(rows)
    assert found.columns == ["doc_id", "text", "licences", "licences_"]
    assert [len(r["licences_"]["spans"]) for r in found.collect()] == [3000, 3000]
    assert licences.licence_report(rows.limit(0)).count() == 0
