import pytest

from martlet.plans import blocks as b
from tests.oracle import assert_same

CASES = [
    ("surrogate_key", b.surrogate_key_from, b.SURROGATE_KEY_SQL),
    ("project_rename", b.project_rename_from, b.PROJECT_RENAME_SQL),
    ("value_override", b.value_override_from, b.VALUE_OVERRIDE_SQL),
    ("drop_null_rows", b.drop_null_rows_from, b.DROP_NULL_ROWS_SQL),
    ("lookup_join", b.lookup_join_from, b.LOOKUP_JOIN_SQL),
    ("enrich_join", b.enrich_join_from, b.ENRICH_JOIN_SQL),
    ("new_rows_anti_join", b.new_rows_anti_join_from, b.NEW_ROWS_ANTI_JOIN_SQL),
    ("full_refresh", b.full_refresh_from, b.FULL_REFRESH_SQL),
    ("overwrite_sink", b.overwrite_sink_from, b.OVERWRITE_SINK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_block_matches_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_incremental_append_keeps_one_load(spark, request, folder):
    from martlet.plans.models import FACT_ORDER_PAYMENTS_SQL

    path = request.getfixturevalue(folder)
    assert_same(b.incremental_append_from(spark, path), path, FACT_ORDER_PAYMENTS_SQL)
