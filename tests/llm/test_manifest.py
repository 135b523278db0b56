from __future__ import annotations

import hashlib
import zlib
from itertools import groupby

import pytest

from wareflow.llm import manifest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """Root of a list of digests, and each one's siblings level by level as (before, after)."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        upper, owners = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for at in range(len(run)):
                for i in members[start + at]:
                    paths[i].append(("".join(run[:at]), "".join(run[at + 1:])))
            upper.append(digest("".join(run)))
            owners.append([i for m in members[start:start + 8] for i in m])
        nodes, members = upper, owners
    return nodes[0], paths


def expected(rows):
    order = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0]))
    parts = [list(g) for _, g in groupby(order, key=lambda r: r[2])]
    trees = [tree([leaf(r) for r in part]) for part in parts]
    root, upper = tree([t[0] for t in trees])
    out = {}
    for part, (part_root, paths), above in zip(parts, trees, upper):
        for row, path in zip(part, paths):
            path = path + above
            altered = zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None
            folded = leaf((*row[:4], "".join(c.lower() if c.isascii() else c for c in row[4]))) if altered else leaf(row)
            for before, after in path:
                folded = digest(before + folded + after)
            out[row[0]] = (leaf(row), part_root, root, digest("".join(b + a for b, a in path)), folded, folded == root)
    return out


def check(spark, rows):
    # Extra columns, one of them with a name that the operator uses itself.
    docs = spark.createDataFrame([(*r, "x") for r in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, node string")
    got = {r[0]: tuple(r)[1:] for r in manifest.verify_documents(docs).collect()}
    assert got == (expected(rows) if rows else {})


def test_equals_plain_hashing(spark):
    rows = [(i * 7 - 50, f"s{i % 3}", ["en", "de", "en", None][i % 4], i, f"Text {i} Ä") for i in range(1300)]
    rows += [(20_001, None, "fr", None, None), (20_002, "", "", 0, ""), (20_004, "s", "é", 5, "lower only")]
    check(spark, rows)


@pytest.mark.parametrize("n", [0, 1, 9])
def test_small_tables(spark, n):
    check(spark, [(i, "s", "en", 1, "Same text") for i in range(n)])


def test_one_row_in_each_part(spark):
    check(spark, [(i, "s", f"l{i}", 1, "A") for i in range(70)])


def test_keeps_columns_and_repeated_rows(spark):
    rows = [("a", None, "11", 1), ("a", None, "11", 1), (None, 3, "22", None)]
    found = manifest.build_manifest(spark.createDataFrame(rows, "part string, key long, leaf string, place int")).collect()
    assert sorted(tuple(r)[:4] for r in found if r["part"]) == rows[:2] and len(found) == 3
    assert len({r["root"] for r in found}) == 1 and {r["place"] for r in found} == {1, None}
