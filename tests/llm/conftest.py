import pytest


@pytest.fixture(params=["small_extract", "odd_corpus", "empty_corpus"])
def corpus(request):
    """A corpus directory, parametrized over typical, edge-case and empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def shuffling(spark):
    """A session with automatic broadcast joins disabled, to exercise the query plans used for a large corpus."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
