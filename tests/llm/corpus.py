"""Helpers for building small test corpora. All texts here are synthetic."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from random import Random
from time import monotonic

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.builders import make_dataframe

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 + 34",
    "one",
    "ÉTÉ été İstanbul \u212a ẞ",
    "no\u00a0break\u2003space\x1fhere \u0085 next\x00line",
    "日本語のテキスト 🙂🙂 e\u0301",
]

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = """
    body copies content count draw group ids identity key keys label least lines node origin owner
    path payload position preference range rank record_id row runs salt score size sorted stratum
    verdict weight words host
""".split()


def table(schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema, adding columns to expose operator name collisions."""
    schema = StructType.fromDDL(schema_ddl)
    df = make_dataframe(
        [dict(zip(schema.names, row)) for row in rows], schema
    ).coalesce(2)
    extra_columns = [
        name for name in _CONFLICTING_COLUMN_NAMES if name not in schema.names
    ]
    return df.select("*", *(lit(name).alias(name) for name in extra_columns))


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) tuples, optionally extended with lang and source."""
    return table("doc_id long, text string, lang string, source string", rows)


def generate_text(
    rng: Random, num_words: int, syllables: str = "ba ko mi ru sen tal ve dor"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def collect_sorted_rows(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, sorted by the first column with nulls last."""
    arrow_table = df.toArrow()
    return arrow_table.take(pc.sort_indices(arrow_table[0])).to_pylist()


def stored(data_dir: str, name: str) -> list[dict]:
    """Read a sample Parquet table as dicts, sorted by the first column."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


@contextmanager
def within_seconds(limit: float) -> Iterator[None]:
    """Assert that the block takes under `limit` seconds, as a coarse check for major slowdowns."""
    start_time = monotonic()
    yield
    assert (elapsed := monotonic() - start_time) < limit, f"took {elapsed:.0f} s"


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
