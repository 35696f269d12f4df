"""Every job that has reference SQL returns exactly the rows that SQL states, on the small
scale tables and on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from feed_tables import assert_same_rows, data_root, duck
from courtside import jobs
from courtside.plans import reference_sql, reference_sql_names

SCALES = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, scale):
    tables_dir = os.path.join(data_root(), scale)
    con = duck(tables_dir)
    job = getattr(jobs, name)
    assert_same_rows(job(spark, tables_dir), con, reference_sql(name))
