"""Every query with a DuckDB statement agrees with it on the sf0.01 captures and on the odd copy."""

import pytest

from bondlens import jobs, reference_sql
from tests.compare import RANK_KEYS, diff, duck

STATEMENTS = reference_sql.statements()
# The display cells of tied list rows may swap between ranks, like the rows themselves.
DROP = {"display_columns": ("rank",), "latest_snapshot": ("position",), "report_columns_cn": ("rank",)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, folder, name):
    root, con = folder
    df = getattr(jobs, name)(spark, root)
    problems = diff(df, con, STATEMENTS[name], ranked=RANK_KEYS.get(name), drop=DROP.get(name, ()))
    assert not problems, "\n".join(problems)
