from __future__ import annotations

import os

import pytest

from marketlane.operators import pricing
from marketlane.plans.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = tmp_path_factory.mktemp("checkpoint")
    session = local_session(8, str(checkpoint), app="marketlane-tests")
    yield session
    session.stop()


@pytest.fixture
def price_lookups(monkeypatch) -> list:
    """Grows by one entry whenever items are joined to the catalogue to be priced."""
    lookups, product_terms = [], pricing.product_terms
    monkeypatch.setattr(pricing, "product_terms", lambda *tables: lookups.append(tables) or product_terms(*tables))
    return lookups


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
