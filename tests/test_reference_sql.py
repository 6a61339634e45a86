"""Every relation with reference SQL equals its Spark job, on two table folders."""

from __future__ import annotations

import pytest

from matchlake.operators.reference_sql import HELPER_RELATIONS, SQL_ORDER, with_prefix
from matchlake.plans import jobs
from tests.helpers import duck_over, duck_rows, rows_of, same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", [n for n in SQL_ORDER if n not in HELPER_RELATIONS])
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, root)
    con = duck_over(root)
    assert same_rows(rows_of(df), duck_rows(con, with_prefix(name), df.columns))
