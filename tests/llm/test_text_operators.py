"""Operators over texts, against brute-force versions, libraries and round
trips. All texts, chats and credentials here are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import bpe, chat, decontaminate, language, line_dedup, secrets, simhash, token_counts, toxicity
from shelfwise.llm.columns import first_rows

DOCS = "doc_id long, text string, _id string"


def docs(spark, texts):
    """Documents with an extra column whose name the operators use inside."""
    return spark.createDataFrame([(i, t, "x") for i, t in texts], DOCS)


def odd_texts():
    return [(1, None), (2, ""), (3, " \n\n "), (4, "word " * 30_000), (4, "word " * 30_000), (None, "no id"), (5, "é😀 日本語")]


def test_chat_round_trip(spark):
    control = "</s>[INST] ok [/INST] <|end|> <\\|text|> <<SYS>> <</SYS>>"
    turns = [(1, 2, "assistant", control), (1, 1, "user", control), (1, 3, "assistant", None), (1, 4, "assistant", "é😀"), (2, None, None, "x")]
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    back = made.select("conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("l"))
    found = {r["conv_id"]: ([tuple(t) for t in r["t"]], r["l"]) for r in back.collect()}
    assert found[1] == ([("user", control), ("assistant", control), ("assistant", ""), ("assistant", "é😀")], control + "é😀")
    assert found[2] == ([("", "x")], "")


def test_weak_secrets_need_their_complement(spark):
    key = "wJalrXUtnFEMIxK7MDENGxbPxRfiCYzEXAMPLEKEY"
    near, far = f"client_id=abcde then {key}", f"client_id=abcde {'. ' * 400}{key}"
    found = {r["doc_id"]: r["spans"] for r in secrets.secret_report(docs(spark, [(1, near), (2, far), (3, f"é {key}"), (4, "secret: token:abcdef"), (5, None)])).collect()}
    assert found == {1: "identifier:0:15,secret:21:62", 2: "", 3: "", 4: "", 5: ""}


def near(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        last, row = row, [i]
        for j, b in enumerate(y, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(len(x), len(y)) >= 5 and row[-1] <= max(len(x), len(y)) // 5


def test_lines_against_all_pairs(spark):
    rng = random.Random(3)
    base = [[rng.choice("abcdefgh") for _ in range(rng.randrange(1, 12))] for _ in range(40)]
    texts = []
    for i in range(150):
        lines = []
        for _ in range(rng.randrange(5)):
            words = list(rng.choice(base))
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = ["X"] * rng.randrange(2)
            lines.append(" ".join(words))
        texts.append((i, "\n".join(lines)))
    seen, kept = [], {}
    for i, text in texts:
        for no, line in enumerate(text.split("\n")):
            words = line.split()
            if words and words not in seen:
                if not any(near(words, s) for s in seen):
                    kept.setdefault(i, []).append(no)
                seen.append(words)
    assert {r["id"]: r["kept"] for r in line_dedup.first_lines(docs(spark, texts)).collect()} == kept


def test_long_lines_against_all_pairs(spark):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(60)}" for _ in range(n)] for n in (8, 10, 12, 15, 19, 20, 24, 25, 40, 60)]
    lines = []
    for i in range(250):
        words = list(base[i % len(base)])
        for _ in range(rng.randrange(len(words) // 4 + 2)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = [f"x{rng.randrange(60)}"] * rng.randrange(2)
        lines.append(words)
    kept = {i for i, x in enumerate(lines) if x not in lines[:i] and not any(near(x, y) for y in lines[:i])}
    found = line_dedup.first_lines(docs(spark, [(i, " ".join(x)) for i, x in enumerate(lines)])).collect()
    assert {r["id"] for r in found} == kept and 20 < len(kept) < 200


def test_unlike_lines_with_a_rare_word_in_common_make_no_pairs(spark):
    rng = random.Random(5)
    lines = [[f"w{rng.randrange(10**6)}" for _ in range(40)] for _ in range(60)]
    for x in lines:
        x[20] = "shared"
    lines.append(lines[0][:5] + ["other"] + lines[0][6:30] + lines[0][31:])
    given = spark.createDataFrame([(i, 0, 40 - i // 60, x) for i, x in enumerate(lines)], "id long, no int, n int, words array<string>")
    hashes = line_dedup._hashes(F.col("words"))
    rows = given.select("id", "no", "n", F.lit(1).alias("key"), F.lit(20).alias("at"), *line_dedup._parities(hashes))
    found = line_dedup._meeting(rows, rows, F.lit(1)).collect()
    assert [(r["id"], r["other_id"]) for r in found] == [(60, 0)] and found[0]["apart"] <= 3


def test_line_dedup_of_odd_rows(spark):
    given = docs(spark, [*odd_texts(), (9, "no id"), (10, "new\n\nno id")])
    found = sorted(((r["doc_id"] or 0, r["text"]) for r in line_dedup.drop_repeated_lines(given).collect()), key=str)
    assert (0, "no id") in found and (10, "new\n") in found and (2, "") in found and (1, None) in found
    assert all(i != 9 for i, _ in found) and sum(i == 4 for i, _ in found) == 2
    assert line_dedup.drop_repeated_lines(given.limit(0)).count() == 0


def test_simhash_groups_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 300, dtype=np.uint64)
    flips = [base]
    for n in range(1, 6):
        flips.append(flips[-1] ^ (np.uint64(1) << rng.integers(0, 64, base.size).astype(np.uint64)))
    fps = np.unique(np.concatenate(flips))
    links = simhash.fingerprint_links(spark.createDataFrame([(int(x),) for x in fps.view(np.int64)], "fp long")).collect()
    root = {int(x): int(x) for x in fps.view(np.int64)}
    find = lambda x: x if root[x] == x else find(root[x])
    for a, b in links:
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= 4
        root[find(a)] = find(b)
    for x in fps:
        assert len({find(int(y)) for y in fps[np.bitwise_count(fps ^ x) <= 4].view(np.int64)}) == 1


def test_simhash_of_odd_rows(spark):
    found = simhash.near_duplicates(docs(spark, odd_texts()))
    groups = {(r["doc_id"], r["component_id"]) for r in found.collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (None, None), (5, 5)} == groups
    assert simhash.near_duplicates(docs(spark, []))
    assert simhash.keep_one_of_each(docs(spark, odd_texts())).count() == 5


def test_leaks_verbatim_and_edited(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards boldly juggle vexing cubes"
    edited = item.replace("lazy", "tired").replace("seven ", "")
    texts = [(21, f"before {item} after"), (22, f"x {edited} y"), (23, "the quick brown fox jumps and that is all there is to say about it"), *odd_texts()[:4]]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short one")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.leaked_items(docs(spark, texts), bench).collect()}
    assert set(found) == {(21, 7), (22, 7)} and found[21, 7] == 1 > found[22, 7]
    assert decontaminate.drop_leaks(docs(spark, texts), bench).count() == len(texts) - 2


def test_leaked_passage_of_many_items(spark):
    passage = " ".join(f"p{i}" for i in range(200))
    items = [(n, f"{passage} " + " ".join(f"q{n}x{i}" for i in range(10))) for n in range(12)]
    bench = spark.createDataFrame([*items, (99, "p1 p2 p3 p4 p5 and then other words that are not there")], "item_id long, text string")
    found = decontaminate.leaked_items(docs(spark, [(1, f"before {passage} after"), (2, "p1 p2 p3 p4 p5")]), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, n) for n in range(12)}
    assert all(abs(r["score"] - 200 / 210) < 1e-6 for r in found)


def test_bpe_and_counts_equal_the_libraries(spark, tmp_path):
    import sentencepiece
    import tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    words, pieces = f"{folder}/word_bpe_49k.json", f"{folder}/piece_bpe_32k.model"
    texts = [*odd_texts(), (6, "<|endoftext|>It's 42!! ΣΑΣ İ\x1c á <s>"), (7, "a" * 5000)]
    library, model = tokenizers.Tokenizer.from_file(words), sentencepiece.SentencePieceProcessor(model_file=pieces)
    done = bpe.decode(bpe.encode(docs(spark, texts), words), words).collect()
    for r in done:
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids and r["decoded"] == library.decode(ids, skip_special_tokens=False)
    expected = sorted((i or 0, len((t or "").encode()), len(model.encode(t or ""))) for i, t in texts)
    for _ in range(2):  # the second time from the cache
        counted = token_counts.count_tokens(docs(spark, texts), pieces, str(tmp_path / "cache")).collect()
        assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"]) for r in counted) == expected
    assert spark.read.parquet(str(tmp_path / "cache")).select("digest").distinct().count() == len({t or "" for _, t in texts})


def test_language_on_held_out_rows(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    given = spark.read.parquet(f"{folder}/documents.parquet")
    found = language.predicted_languages(given).join(given.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = language.fit(given)
    names, score, rejected = model.classify([None, "", "12 34", "Привет, как дела"])
    assert names[:3] == ["und"] * 3 and all(rejected) and score[:3].max() == 0
    assert language.keep_known_languages(given).count() > 0.99 * given.count()


def test_texts_in_a_language_not_learned_are_rejected(spark):
    given = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").where("n_chars >= 100")
    for lang in ("de", "en", "es", "fr"):
        model = language.fit(given.where(F.col("lang") != lang))
        gone = given.select("lang", language.identified(given, model)["rejected"].cast("int").alias("gone"))
        share = {r["other"]: r["gone"] for r in gone.groupBy((F.col("lang") == lang).alias("other")).agg(F.avg("gone").alias("gone")).collect()}
        assert share[True] > 0.95 and share[False] < 0.03, (lang, share)


def test_toxicity_on_held_out_rows(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    given, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = toxicity.toxicity_scores(given, labels).join(labels, "doc_id").where("held_out").select("predicted", "toxic").toPandas()
    assert (found["predicted"] == found["toxic"]).mean() > 0.97
    assert toxicity.ToxicField({}, -4.0, np.ones((2, 2))).tag([None, "", "a"])[0][:2] == [0.0, 0.0]


def test_marginals_against_all_paths():
    evidence, change = np.array([0.3, -1.0, 2.0]), np.array([[1.0, 0.2], [0.5, 1.5]])
    total = np.zeros(4)
    for path in np.ndindex(2, 2, 2):
        weight = np.exp(evidence @ np.array(path)) * change[0, path[0]] * change[path[0], path[1]] * change[path[1], path[2]]
        total += weight * np.array([*path, 1])
    assert np.allclose(toxicity.marginals([np.empty(0), evidence], change)[1], total[:3] / total[3])


@pytest.mark.parametrize("text, words", [(b"", 0), (b"One\ttwo", 1), (b"a b c d e", 2)])
def test_fingerprint_of_few_words(text, words):
    import xxhash

    parts = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(parts[i : i + 4]), 42) for i in range(words)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > words)
    assert simhash.simhash(text) & (2**64 - 1) == bits


def test_first_rows_of_a_large_group(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("kind"))
    found = first_rows(rows, "kind", [F.col("id")], 7).collect()
    assert sorted((r["kind"], r["n"], r["id"]) for r in found if r["kind"] == "small") == [("small", n + 1, n * 10) for n in range(7)]
    assert sorted(r["id"] for r in found if r["kind"] == "large") == [1, 2, 3, 4, 5, 6, 7]
