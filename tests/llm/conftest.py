import pytest

from tests.llm.support import EDGE_CASE_ROWS, write_documents


@pytest.fixture(params=["ordinary", "odd", "empty"])
def corpus(request, data_root, tmp_path) -> str:
    """Return the path of a dataset with a typical, edge-case or empty documents table."""
    if request.param == "ordinary":
        return str(data_root / "sf0.01")
    return write_documents(
        tmp_path, [text for _, text in EDGE_CASE_ROWS] if request.param == "odd" else []
    )
