import pytest

from vivabench.session import settings


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Use three shuffle partitions in Spark tests, since the inputs are small."""
    if "spark" not in request.fixturenames:
        yield
        return
    with settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": "3"}
    ):
        yield
