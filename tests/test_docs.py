import re
from pathlib import Path

from dockstats.catalog import discover_queries
from dockstats.jobs import JOBS, STREAMS

ROOT = Path(__file__).parent.parent


def extract_documented_names(doc_path: str) -> set[str]:
    return set(re.findall(r"`([\w-]+)`", (ROOT / doc_path).read_text(encoding="utf-8")))


def test_readme_lists_every_job_and_stream():
    assert {*JOBS, *STREAMS} <= extract_documented_names("README.md")


def test_every_query_is_documented():
    assert set(discover_queries()) <= extract_documented_names("docs/queries.md")
