import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    """Return the sample document texts keyed by doc_id, in ascending key order."""
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )
