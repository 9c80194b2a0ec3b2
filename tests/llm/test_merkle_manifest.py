"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from floorgraph.llm.merkle_manifest import record_digest, verified_records


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(leaves: list[str]) -> tuple[str, list[list[tuple[int, str | None]]]]:
    """The root, and for each leaf the side and digest of its sibling on every level."""
    ways, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for way, i in zip(ways, at, strict=True):
            way.append((i % 2, level[i ^ 1] if i ^ 1 < len(level) else None))
        level = [digest("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
        at = [i // 2 for i in at]
    return level[0], ways


def expected(records: list[tuple]) -> list[tuple]:
    parts = sorted({r[1] for r in records}, key=lambda p: (p is not None, (p or "").encode()))
    grouped = [sorted((r for r in records if r[1] == p), key=lambda r: (r[0], r[2], r[3])) for p in parts]
    trees = [climb([r[2] for r in g]) for g in grouped]
    root, above = climb([t[0] for t in trees])
    out = []
    for group, (subroot, ways), further in zip(grouped, trees, above, strict=True):
        for (key, _, leaf, claimed), way in zip(group, ways, strict=True):
            folded = claimed
            for right, sibling in way + further:
                folded = digest((sibling or "") + folded if right else folded + (sibling or ""))
            proof = "".join(s or "" for _, s in way + further)
            out.append((key, leaf, subroot, root, proof, folded, folded == root))
    return out


def checked(spark, records):
    df = spark.createDataFrame([(*r, "x") for r in records], "id long, part string, leaf string, claimed string, tree string")
    return [(r.id, r.leaf, r.subroot, r.root, bytes(r.proof).hex(), r.folded_root, r.verified) for r in verified_records(df).collect()]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, None: 1}, {"b": 1100, "a": 33, "": 32, "é": 5, None: 3},
                                   {f"p{i}": 1 + i % 3 for i in range(70)}])
def test_trees_of_any_size(spark, sizes):
    records = []
    for part, n in sizes.items():
        for i in range(n):
            leaf = digest(f"{part} {i}")
            records.append((len(records) * 7 % 5003, part, leaf, digest("changed") if i % 5 == 2 else leaf))
    got = checked(spark, records)
    assert sorted(got) == sorted(expected(records))
    assert sum(not r[-1] for r in got) == sum(r[2] != r[3] for r in records)


def test_repeated_records_and_no_records(spark):
    leaf = digest("same")
    records = [(1, "a", leaf, leaf)] * 3 + [(1, "a", digest("other"), leaf)]
    assert sorted(checked(spark, records)) == sorted(expected(records))
    assert checked(spark, []) == []


def test_record_digest(spark):
    row = spark.createDataFrame([(7, None, "é", "")], "a long, b string, c string, d string")
    assert row.select(record_digest(row.a, row.b, row.c, row.d)).first()[0] == digest("1:7-2:é0:")
