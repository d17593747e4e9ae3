"""Result comparison shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from functools import partial

import duckdb

from flowlens import jobs
from flowlens.plans import facts
from flowlens.sources.tables import read_input


def duck(tables_dir: str, names=("contributions", "candidates", "committees", "contribution_lines")):
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    for n in names:
        db.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    return db


#: The fact tables that reports read, as the jobs make them; tests/test_facts.py checks these on their own.
FACT_VIEWS = {
    "senate_fact": jobs.senate_out_of_state_fact,
    "out_of_state_fact": jobs.out_of_state_fact,
    "out_of_state_rows": partial(jobs._rows, extra=["transaction_dt"]),
    "house_senate_rows": partial(jobs._rows, offices=("H", "S")),
    "exclusive_rows": partial(jobs._rows, exclusive=True),
    "matched_contributions": lambda spark, tables: facts.matched_contributions(
        *(read_input(spark, tables, t) for t in ("contributions", "candidates"))),
}


def add_fact_views(spark, db, tables_dir, sql):
    """Register the fact tables that ``sql`` names."""
    for name, job in FACT_VIEWS.items():
        if name in sql:
            db.register(name, job(spark, tables_dir).toArrow())


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, int)):
        return float(v) if not isinstance(v, int) or abs(v) < 2**53 else v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def norm_rows(rows):
    return [tuple(norm_value(v) for v in r) for r in rows]


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v)), v) for v in row)


def sorted_rows(rows):
    return sorted(norm_rows(rows), key=_key)


def assert_same_rows(actual, expected, ordered=False, context=""):
    a = norm_rows(actual) if ordered else sorted_rows(actual)
    e = norm_rows(expected) if ordered else sorted_rows(expected)
    if a != e:
        extra = [r for r in a if r not in e][:5]
        missing = [r for r in e if r not in a][:5]
        raise AssertionError(f"{context}: {len(a)} rows vs {len(e)} expected; "
                             f"unexpected {extra}; missing {missing}")


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
