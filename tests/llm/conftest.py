import pytest

from tests.llm import samples


@pytest.fixture(scope="session")
def corpora(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the standard, edge-case and empty corpus tables."""
    edge_case_tables = (
        samples.make_edge_case_documents(),
        samples.make_edge_case_pages(),
        samples.make_edge_case_embeddings(),
    )
    return {
        "shared": data_dir,
        "odd": samples.write_corpus(
            tmp_path_factory.mktemp("odd_corpus"), *edge_case_tables
        ),
        "empty": samples.write_corpus(
            tmp_path_factory.mktemp("empty_corpus"), [], [], []
        ),
    }
