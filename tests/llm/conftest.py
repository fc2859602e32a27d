"""Fixtures of the text operators' tests."""

import pytest


@pytest.fixture(autouse=True)
def no_cached_tables(request):
    """What one test caches must not change the plans of the next."""
    yield
    if "spark" in request.fixturenames:
        request.getfixturevalue("spark").catalog.clearCache()
