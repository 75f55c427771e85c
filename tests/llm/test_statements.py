"""Test corpus queries that are fully expressible in SQL against their DuckDB specifications."""

import duckdb
import pytest

from dockstats.llm import queries
from dockstats.specifications import get_sql_specification
from tests.compare import assert_same_rows
from tests.llm.corpus import stored, table


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.archived_pages])
def test_query_matches_sql_specification(spark, sample_dir, tmp_path, query):
    rows = [(page["url"], page["html"]) for page in stored(sample_dir, "pages")]
    rows += [*rows[:20], *rows[:3], (None, None), ("no address", "")]
    rows_with_ids = ((n, *row) for n, row in enumerate(rows))
    pages_df = table("page_id long, url string, html string", rows_with_ids)
    pages_df.select("page_id", "url", "html").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view(
            "pages"
        )
        expected = connection.sql(get_sql_specification(query)).to_arrow_table()
    assert_same_rows(query(spark, str(tmp_path)), expected)
