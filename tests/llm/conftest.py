import pytest

from vitrine.session import build_session


@pytest.fixture(scope="session")
def corpus_spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=4, app="vitrine-llm-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return session
