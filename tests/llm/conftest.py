from __future__ import annotations

from collections.abc import Iterator

import pytest

from tests.scaling import with_settings


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    with with_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
