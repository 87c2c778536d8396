"""Spark jobs against their reference SQL run by DuckDB on the same tables."""

import os
from collections import Counter

import duckdb
import pytest

from articleflow import queries as Q
from articleflow.oracles import ORACLE_SQL

TABLES = ("sites", "crawls", "listing_html", "story_html", "envelope_files", "warehouse_articles")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(base, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    df = getattr(Q, name)(spark, base)
    cols, want = _duck(base, ORACLE_SQL[name])
    assert list(df.columns) == cols
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    exp = Counter(tuple(_norm(v) for v in r) for r in want)
    assert got == exp
