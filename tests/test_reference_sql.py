"""Every query with reference SQL returns what that SQL returns in DuckDB.

The queries run on the smallest table set and on the small set with nulls,
repeated rows and repeated keys. Queries whose result has a total order are
compared row by row; the others as multisets.
"""

from __future__ import annotations

import re

import pytest

from frostline.operators.reference_sql import REFERENCE_SQL
from frostline.plans import jobs
from tests.conftest import canonical_rows, duck

# Queries whose order is only partial (rows with equal keys may come in any order).
PARTIAL_ORDER = {"customer_delivery_slice"}

JOB_NAMES = {"load_tables": "load_tables_schema"}

QUERIES = sorted(REFERENCE_SQL)


def ordered(sql: str) -> bool:
    tail = sql.strip().rsplit(")", 1)[-1]
    return bool(re.search(r"\bORDER\s+BY\b", tail, re.IGNORECASE))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, tables_dir, dataset, name):
    folder = tables_dir(dataset)
    job = getattr(jobs, JOB_NAMES.get(name, name))
    df = job(spark, folder)
    got = canonical_rows(df.collect())
    con = duck(folder)
    sql = REFERENCE_SQL[name]
    cur = con.execute(sql)
    want = canonical_rows(cur.fetchall())
    assert list(df.columns) == [d[0] for d in cur.description]
    if ordered(sql) and name not in PARTIAL_ORDER:
        assert got == want
    else:
        assert sorted(got) == sorted(want)
