import random

import pytest

from tests.support.session import session_settings


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def rng():
    return random.Random(7)
