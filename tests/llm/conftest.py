import pytest

from tests.conftest import LARGE_DATA_CONF, using_settings
from tillhouse.llm import corpus


@pytest.fixture(params=["broadcast", "shuffled"])
def either_route(request, spark, monkeypatch):
    """Run a test twice: with the default settings and with broadcast joins disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr(corpus, "BROADCAST_KEYS", -1)
    with using_settings(spark, LARGE_DATA_CONF if request.param == "shuffled" else {}):
        yield
