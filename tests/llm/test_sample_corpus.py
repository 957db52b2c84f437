"""Test queries on the sample corpus against reference SQL or a naive substring search."""

import re

import pyarrow.parquet as pq
import pytest

from bateia.definitions import DefinitionRegistry
from bateia.llm import queries
from tests.support import assert_tables_equal, run_sql


@pytest.mark.parametrize(
    "query", [queries.archived_pages, queries.near_duplicate_groups]
)
def test_query_matches_sql_definition(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    assert_tables_equal(
        query(spark, data_dir),
        run_sql(DefinitionRegistry().statement(query.__name__), data_dir),
    )


def test_contamination_flags_match_substring_search(spark, data_root):
    def read_normalized(name: str) -> dict[int, str]:
        ids, texts, *_ = (
            pq.read_table(data_root / f"sf0.1/{name}.parquet").to_pydict().values()
        )
        return {
            key: " ".join(re.findall(r"\w+", text.lower()))
            for key, text in zip(ids, texts)
        }

    items = read_normalized("benchmark").values()
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in read_normalized("documents").items()
    }
    actual_df = queries.benchmark_leaks(spark, str(data_root / "sf0.1")).select(
        "doc_id", "contaminated"
    )
    assert dict(actual_df.collect()) == expected and any(expected.values())
