import pytest

from stallbook.sources.scratch import BROADCAST_SETTING


@pytest.fixture(scope="package")
def as_if_huge(spark):
    """Return a session with size-based broadcasts disabled, so small inputs exercise the large-input code paths."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
