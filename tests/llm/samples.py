"""Small document tables made up for the tests: copies, overlaps, odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

CLASHING = ["anchor", "component", "tile", "label", "path", "removed", "clean"]


def words(seed: int, count: int, kinds: int = 400) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(kinds)}é" if draw.random() < 0.1 else f"w{draw.randrange(kinds)}" for _ in range(count)]


def copies_and_overlaps() -> dict[int, str | None]:
    """Exact and near copies, shared passages, loops, one very long text, empty and NULL texts."""
    base, passage = words(1, 300), words(2, 70)
    near = [*base]
    near[7] = "changed"
    docs = {
        1: None, 2: "", 3: " \t\n ", 4: "one", 5: "ONE", 6: "one two", 7: " ".join(base), 8: " ".join(base).upper().lower(),
        9: "  ".join(near), 10: " ".join(words(3, 60) + passage + words(4, 60)), 11: " ".join(passage[5:] + words(5, 80)),
        12: "la " * 400, 13: "la " * 90 + "end", 14: "x" * 500, 15: " ".join(words(6, 12_000)), 16: " ".join(words(6, 12_000)[3_000:3_400]),
        17: "é" * 260, 18: " ".join(base[:150]), 19: " ".join(base[150:] + base[:150]), 20: "a\x00b\x1fc " * 60,
    }
    for k in range(30):  # a large group of near copies
        text = [*base]
        text[200 + k] = f"own{k}"
        docs[100 + k] = " ".join(text)
    return docs


def frame(spark, docs: dict, parts: int = 5):
    """The documents with columns whose names the operators might use themselves."""
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    return rows.select("*", *(F.lit("own").alias(c) for c in CLASHING)).repartition(parts)


def by_id(result, *columns: str) -> dict:
    key = result.columns[0]
    return {r[0]: tuple(r[1:]) if len(columns) > 1 else r[1] for r in result.select(key, *columns).collect()}
