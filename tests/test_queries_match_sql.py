"""Tests that each built-in query with reference DuckDB SQL returns the same rows as that SQL."""

import importlib
import pkgutil

import pytest

import sievemill.queries
from tests.support import assert_matches_sql


def queries_with_sql(package) -> list:
    """Return pytest params pairing each function `name` in `<module>` with the SQL `NAME` in `<module>_sql`."""
    params = []
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        if module_info.name.endswith("_sql"):
            statements = vars(importlib.import_module(module_info.name))
            functions = vars(
                importlib.import_module(module_info.name.removesuffix("_sql"))
            )
            names = [
                name
                for name in functions
                if name.islower() and name.upper() in statements
            ]
            params += [
                pytest.param(functions[name], statements[name.upper()], id=name)
                for name in names
            ]
    return params


@pytest.mark.parametrize(("query", "sql"), queries_with_sql(sievemill.queries))
def test_query_matches_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables)
