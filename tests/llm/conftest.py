import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    with_conflicting_columns,
)
from trivane.session import materialize


@pytest.fixture(scope="session")
def odd_docs(frame):
    return materialize(
        with_conflicting_columns(frame(DOCUMENT_SCHEMA, make_edge_case_documents()))
    )


@pytest.fixture(scope="session")
def no_docs(frame):
    return materialize(frame(DOCUMENT_SCHEMA, []))
