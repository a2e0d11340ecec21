"""Running a named query on the sample tables."""

import pytest
from pyspark.sql.types import StructType

from tests.queries.columns import COLUMNS


@pytest.fixture
def result_of(spark, data_dir):
    """A query's result, once its column names and types have been checked."""

    def run(query):
        result = query(spark, data_dir)
        wanted = StructType.fromDDL(COLUMNS[query.__name__])
        assert result.schema.simpleString() == wanted.simpleString()
        return result

    return run
