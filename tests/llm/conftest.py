import pytest

from tests.llm.corpus import generate_corpus


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int, str | None]]:
    """Return the synthetic corpus with two of its rows duplicated."""
    rows = generate_corpus()
    return rows + rows[2:4]


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")
