"""Every query with reference SQL agrees with it on random awkward tables."""

from __future__ import annotations

import pytest

from frostline.operators.reference_sql import REFERENCE_SQL
from frostline.plans import jobs
from tests.conftest import canonical_rows, duck
from tests.random_tables import write_random_tables
from tests.test_reference_sql import JOB_NAMES, PARTIAL_ORDER, ordered

QUERIES = sorted(REFERENCE_SQL)


@pytest.fixture(scope="module", params=[11, 29])
def folder(request, tmp_path_factory):
    path = str(tmp_path_factory.mktemp(f"random-{request.param}"))
    write_random_tables(path, request.param)
    return path


@pytest.mark.parametrize("name", QUERIES)
def test_random_tables_match_reference_sql(spark, folder, name):
    df = getattr(jobs, JOB_NAMES.get(name, name))(spark, folder)
    got = canonical_rows(df.collect())
    sql = REFERENCE_SQL[name]
    want = canonical_rows(duck(folder).execute(sql).fetchall())
    if ordered(sql) and name not in PARTIAL_ORDER:
        assert got == want
    else:
        assert sorted(got) == sorted(want)
