from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.support import assert_native_plan


@pytest.fixture(scope="module")
def only_built_ins() -> Iterator[None]:
    """Fail any test that writes Parquet from a plan containing a Python UDF or a cross join."""
    original_parquet = DataFrameWriter.parquet

    def validate_and_write(writer: DataFrameWriter, path: str) -> None:
        assert_native_plan(writer._df)
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", validate_and_write)
        yield
