from __future__ import annotations

import pytest

from halyard.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(8, partitions=8, app="halyard-tests")
    yield session
    session.stop()
