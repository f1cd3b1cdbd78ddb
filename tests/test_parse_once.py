"""Queries that use parsed change records several times parse the topic once. All rows are made up for the tests."""

import pytest

from dimsmith.plans import queries as q
from tests.test_golden import GOLDEN_EVENTS, GOLDEN_RULES, changes_df, rules_df


@pytest.fixture
def folder(spark, scratch):
    changes_df(spark, GOLDEN_EVENTS).write.parquet(f"{scratch}/db_changes.parquet")
    rules_df(spark, GOLDEN_RULES).write.parquet(f"{scratch}/rule_changes.parquet")
    return scratch


@pytest.mark.parametrize("query", [q.bootstrap_reconcile, q.dim_null_rates])
def test_result_is_made_from_stored_rows(spark, folder, capsys, query):
    query(spark, folder).explain()
    assert "EvalPython" not in capsys.readouterr().out
