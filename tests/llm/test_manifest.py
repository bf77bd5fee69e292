"""The dataset manifest against a plain construction of the same trees."""

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from gammamap.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string, tree string"


def rows_of(n: int):
    made = [(i * 3 % n, f"text {i} é" if i % 5 else None, [None, "en", "fr", "é", ""][min(i % 9, 4)] if i else "alone",
             None if i % 4 else "s", None if i % 6 == 0 else i, "x", "y") for i in range(n)]
    return made + made[:3]


def digest(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars) -> str:
    texts = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def proofs(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes`` and each node's siblings before and after it, level by level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for way, i in zip(ways, at):
            run = runs[i // 2]
            way.append(("".join(run[:i % 2]), "".join(run[i % 2 + 1:])))
        nodes, at = [digest(*run) for run in runs], [i // 2 for i in at]
    return nodes[0], ways


def expected(rows):
    trees = {}
    for r in rows:
        trees.setdefault(r[2], []).append((r[0], leaf(*r[:5]), r))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {x: proofs([d for _, d, _ in sorted(trees[x], key=lambda t: t[:2])]) for x in langs}
    root, above = proofs([built[x][0] for x in langs])
    found = []
    for x, upper in zip(langs, above):
        for (doc_id, own, r), way in zip(sorted(trees[x], key=lambda t: t[:2]), built[x][1]):
            changed = r[4] + 1 if r[4] is not None and crc32(str(doc_id).encode()) % 7 == 0 else r[4]
            node = leaf(*r[:4], changed)
            for before, after in way + upper:
                node = digest(before, node, after)
            found.append((doc_id, own, built[x][0], root, digest(*(b + a for b, a in way + upper)), node, node == root))
    return sorted(found)


@pytest.mark.parametrize("levels, n", [(10, 60), (2, 50), (3, 1)])
def test_every_row_is_proved(spark, tmp_path, monkeypatch, levels, n):
    monkeypatch.setattr(manifest.build_manifest, "__defaults__", (levels,))
    rows = rows_of(n)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.verified_manifest(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_equal_subtrees_and_null_ids(spark):
    rows = spark.createDataFrame([(None, None, "a" * 64, None)] * 9, "doc_id long, lang string, leaf string, claimed string")
    built = manifest.build_manifest(rows)
    found = manifest.inclusion_proofs(built).withColumn("back", manifest.folded_root("leaf", "proof")).collect()
    assert len(found) == 9 and {r.back for r in found} == {built.root} and found[0].doc_id is None


def test_an_empty_dataset_has_no_root(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, leaf string, claimed string")
    built = manifest.build_manifest(rows)
    assert built.root is None and manifest.inclusion_proofs(built).select(F.count("*")).first()[0] == 0
