from collections.abc import Iterator

import pytest

from millwright.session import session_settings


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark) -> Iterator[None]:
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
