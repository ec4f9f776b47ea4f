"""Every query with a reference SQL statement gives the same rows as DuckDB on the same tables."""

import os

import pytest

from marketmart.plans import events, facts, feeds, hierarchy, history, labor, reference_sql, reference_sql_names
from marketmart.plans import profiles, sectors, states, warehouse
from marketmart.streaming import jobs as streaming_jobs
from tests.compare import diff_rows, duckdb_rows
from tests.conftest import data_root

MODULES = [feeds, hierarchy, sectors, labor, events, facts, history, profiles, states, warehouse, streaming_jobs]
# Full pipelines rebuilt for a single answer; their parts are compared one by one.
HEAVY = {"build_warehouse", "foreign_key_orphans"}


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def folders():
    root = data_root()
    out = [f"{root}/sf0.001"]
    odd = os.path.join(os.path.dirname(root), "odd") if not os.path.isdir(f"{root}/odd") else f"{root}/odd"
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", folders(), ids=lambda p: os.path.basename(p))
@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n not in HEAVY])
def test_query_matches_reference_sql(spark, name, folder):
    df = job(name)(spark, folder)
    columns, expected = duckdb_rows(folder, reference_sql(name))
    assert df.columns == columns
    problems = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(HEAVY))
def test_warehouse_queries_match_reference_sql(spark, small_dir, name):
    df = job(name)(spark, small_dir)
    columns, expected = duckdb_rows(small_dir, reference_sql(name))
    assert df.columns == columns
    assert not diff_rows([tuple(r) for r in df.collect()], expected)
