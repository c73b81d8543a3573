"""Calls a caller-supplied service once per row, from the executors."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]
Handler = Callable[[Record], Record]


def _call_capturing_errors(handle: Handler, row: Record) -> Record:
    try:
        return {**row, **handle(row)}
    except Exception as error:
        return {**row, "error": f"{type(error).__name__}: {error}"}


def _call_batches(
    connect: Callable[[], Handler],
    schema: pa.Schema,
    concurrency: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    call_handler = partial(_call_capturing_errors, connect())
    with ThreadPoolExecutor(concurrency) as pool:
        for batch in batches:
            results = (
                pool.map(call_handler, batch.to_pylist())
                if concurrency > 1
                else map(call_handler, batch.to_pylist())
            )
            yield pa.RecordBatch.from_pylist(list(results), schema)


def call_per_row(
    df: DataFrame,
    connect: Callable[[], Handler],
    result_schema: str,
    concurrency: int = 1,
) -> DataFrame:
    """Apply a handler to each row, `concurrency` rows at a time. `connect` creates one handler per task.

    Output columns come from the handler's result, falling back to the input row. If the handler raises, the
    message is stored in that row's `error` column and other rows are unaffected. Write the result once and
    read it back, because every action and every task retry calls the service again.
    """
    schema = StructType.fromDDL(result_schema)
    return df.mapInArrow(
        partial(_call_batches, connect, to_arrow_schema(schema), concurrency), schema
    )
