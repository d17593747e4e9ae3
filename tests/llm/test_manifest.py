"""Manifests against a plain build of the same tree."""

import hashlib
from itertools import batched

import pytest
from pyspark.sql import functions as F

from flowlens.llm.manifest import folded_root, leaf_digest, manifest, path_digest

SCHEMA = "doc_id long, source string, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over ``nodes`` and for each node the digests beside its path, joined."""
    beside, spans = [""] * len(nodes), [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for run, below in zip(batched(nodes, 3), batched(spans, 3)):
            for i, leaves in enumerate(below):
                for leaf in leaves:
                    beside[leaf] += "".join(run[:i] + run[i + 1:])
        nodes = [sha("".join(run)) for run in batched(nodes, 3)]
        spans = [sum(below, []) for below in batched(spans, 3)]
    return nodes[0], beside


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    def leaf(row: tuple) -> str:
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0], leaf(r))) for s in {r[1] for r in rows}}
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(r) for r in groups[s]]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    return sorted(((r, leaf(r), trees[s][0], root, sha(beside + up)) for s, up in zip(names, above) for r, beside in zip(groups[s], trees[s][1])), key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2000, "b": 1, None: 3, "": 4, "é": 730}, {f"s{k}": 1 + k % 5 for k in range(800)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(7 * k % 5003, source, f"text {k % 11}\n" * (k % 3)) for source, n in sizes.items() for k in range(n)]
    rows += [(1, "a", None), (1, "a", None), (2, "a", "x" * 300_000)]  # repeated rows and a very long text
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    made = manifest(docs.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("source"), F.col("text"))).withColumn("size", F.lit("own")), "source", "doc_id", "leaf")
    got = made.select("doc_id", "source", "text", "leaf", "subroot", "root", path_digest(F.col("path")), folded_root(F.col("leaf"), F.col("path"))).collect()
    assert sorted(((tuple(r[:3]), *r[3:7]) for r in got), key=str) == plain_manifest(rows)
    assert all(r[7] == r.root for r in got)


def test_only_unchanged_rows_fold_to_the_root(spark):
    docs = spark.createDataFrame([(k, "a", f"line {k}\nnext") for k in range(20)], SCHEMA)
    docs = docs.withColumn("leaf", leaf_digest(F.col("text"))).withColumn("received", leaf_digest(F.when(F.col("doc_id") % 2 == 0, F.col("text")).otherwise("other")))
    got = manifest(docs, "source", "doc_id", "leaf").select("doc_id", (folded_root(F.col("received"), F.col("path")) == F.col("root")).alias("same"))
    assert {r.doc_id for r in got.collect() if r.same} == set(range(0, 20, 2))


def test_manifest_of_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit(""))
    assert manifest(docs, "source", "doc_id", "leaf").count() == 0
