from __future__ import annotations

import random

from wareflow.llm import decontaminate


def test_planted_passages(spark):
    rnd = random.Random(6)
    words = [f"w{i}" for i in range(2000)]
    items = {i: rnd.choices(words, k=rnd.randint(15, 60)) for i in range(12)}

    def replaced(item, count):
        out = list(item)
        for at in rnd.sample(range(len(out)), count):
            out[at] = "other"
        return out

    docs, expected = [], set()
    for key in range(80):
        text = rnd.choices(words, k=rnd.randint(0, 300))
        if key % 4 == 0:
            item = rnd.choice(list(items))
            at = rnd.choice([0, len(text), rnd.randint(0, len(text))])
            text[at:at] = replaced(items[item], key % 8 * len(items[item]) // 40)
            expected.add((key, item))
        elif key % 4 == 1:
            text[3:3] = rnd.choice(list(items.values()))[:6]
        docs.append((key, ", ".join(text).upper(), -1))
    docs += [(100, None, 0), (101, "", 0), (102, "one two", 0), (103, " ".join(items[3] * 2000), 0)]
    expected.add((103, 3))
    bench = [(i, " ".join(t), "x") for i, t in items.items()] + [(90, None, "x"), (91, "two one", "x"), (92, "", "x")]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string, item_id int"),
                                     spark.createDataFrame(bench, "item_id long, text string, doc_id string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected)
    assert all(r["matched"] <= r["item_words"] == len(items[r["item_id"]]) for r in found)


def test_shuffled_join_gives_the_same(spark, monkeypatch):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = spark.createDataFrame([(1, f"so {item} it goes"), (2, item[17:]), (3, "nothing here")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    for bound in (1_000_000, 0):
        monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", bound)
        found = {tuple(r) for r in decontaminate.find_leaks(docs, bench).collect()}
        assert found == {(1, 7, 10, 10, 1, 13), (2, 7, 10, 7, -3, 7)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    assert decontaminate.find_leaks(none, none).collect() == []


def by_alignment(docs, items, share=0.5, enough=40):
    """Pairs that agree in enough words at some alignment and, unless the item is short, under one of the masks there."""
    found = set()
    for doc, text in docs.items():
        for item, words in items.items():
            for start in range(-len(words) + 1, len(text)):
                same = [0 <= start + i < len(text) and text[start + i] == w for i, w in enumerate(words)]
                hit = all(same)
                if len(words) >= decontaminate.SPAN:
                    hit = sum(same) >= min(share * len(words), enough) and any(
                        all(same[at + i] for i, kept in enumerate(mask) if kept == "1") and 0 <= start + at <= len(text) - len(mask)
                        for mask in decontaminate.MASKS for at in range(len(words) - len(mask) + 1))
                if hit:
                    found.add((doc, item))
    return found


def test_items_of_every_length_equal_brute_force(spark):
    # Made-up texts over few words, so that short items also occur by chance.
    rnd = random.Random(8)
    vocab = [f"w{i}" for i in range(25)]
    items = {n: rnd.choices(vocab, k=n) for n in range(1, 61)}
    docs = {}
    for key in range(60):
        text = rnd.choices(vocab, k=rnd.randint(0, 40))
        piece = items[key + 1] if key % 2 else [w if rnd.random() < 0.8 else "other" for w in items[rnd.randint(1, 60)]]
        at = rnd.randint(0, len(text))
        docs[key] = text[:at] + piece[rnd.choice([0, 0, 3]):] + text[at:]
    docs_df, items_df = (spark.createDataFrame([(k, " ".join(t)) for k, t in side.items()], f"{name} long, text string")
                         for side, name in ((docs, "doc_id"), (items, "item_id")))
    found = [(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs_df, items_df).collect()]
    assert len(found) == len(set(found)) and set(found) == by_alignment(docs, items)


def test_scripts_without_spaces(spark):
    item = "春眠不觉晓处处闻啼鸟"
    texts = [(1, "abc" + item + "def"), (2, item[:3] + "，" + item[3:]), (3, item[:4]), (4, item[::-1])]
    found = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                     spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["matched"], r["start"], r["doc_words"]) for r in found} == {(1, 10, 1, 12), (2, 10, 0, 10)}


def test_short_items_condemn_only_documents_that_they_fill(spark):
    texts = [(1, "In the end"), (2, "so in the end it was all the same to them"), (3, "the end, in")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame([(7, "in the end")], "item_id long, text string")
    assert {r["doc_id"] for r in decontaminate.find_leaks(docs, bench).collect()} == {1, 2}
    assert {r["doc_id"] for r in decontaminate.drop_leaked(docs, bench).collect()} == {2, 3}
