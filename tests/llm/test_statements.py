"""Test each plan that has an equivalent SQL query against DuckDB's result for that query."""

from pathlib import Path

import duckdb
import pytest

from fraudlens.llm import plans
from tests.comparing import assert_same_rows

SQL_FILES = sorted(Path(plans.__file__).with_name("sql").glob("*.sql"))


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_plan_matches_duckdb_query(spark, data_root, statement):
    data_dir = data_root / "sf0.01"
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(statement.read_text()).to_arrow_table()
    assert_same_rows(
        getattr(plans, statement.stem)(spark, str(data_dir)).toArrow(), expected
    )
