"""Call an external service for every row with bounded concurrency."""

import math
import sys
import threading
import time
from collections import deque
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALLS_PER_TASK = 10_000
MAX_TASKS = 100_000


def repartition_for_calls(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition about `n_rows` rows by their unique `key` to use all cores and bound task size.

    By default Spark sizes partitions by bytes, which could give one task a million slow calls.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(n_cores, min(math.ceil(n_rows / CALLS_PER_TASK), MAX_TASKS)), key
    )


def map_concurrent(
    df: DataFrame,
    func: Callable[[object], object],
    input_col: Column | str,
    output_col: str,
    result_type: str = "string",
    parallelism: int = 4,
    timeout: float = 2.0,
) -> DataFrame:
    """Add `output_col` by applying `func` to each value of `input_col`.

    Each task keeps at most `parallelism` calls in flight. Results stay aligned with their rows
    regardless of completion order, and None is a valid result. A call that raises or takes more
    than `timeout` seconds fails the job. Tasks can be retried, so `func` must be idempotent.
    """
    if parallelism < 1:
        raise ValueError("parallelism must be at least 1")
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(arguments: pa.Array) -> pa.Array:
        return pa.array(
            call_concurrently(func, arguments.to_pylist(), parallelism, timeout),
            arrow_type,
        )

    # The optimizer could inline a deterministic UDF into a downstream filter and evaluate it twice.
    return df.withColumn(
        output_col, F.arrow_udf(map_batch, spark_type).asNondeterministic()(input_col)
    )


def call_concurrently(
    func: Callable, arguments: Sequence, parallelism: int, timeout: float
) -> list:
    """Apply `func` to each argument using worker threads and return the results in input order."""
    results = [None] * len(arguments)
    pending = deque(enumerate(arguments))
    deadlines = [float("inf")] * parallelism
    failures = []

    def run_worker(worker_id: int) -> None:
        while not failures:
            try:
                index, argument = pending.popleft()
            except IndexError:
                return
            deadlines[worker_id] = time.monotonic() + timeout
            try:
                results[index] = func(argument)
            except BaseException as error:
                failures.append(error)
            if time.monotonic() > deadlines[worker_id]:
                return
            deadlines[worker_id] = float("inf")

    # A hung call can't be cancelled. Daemon threads let the task fail without waiting for it.
    threads = [
        threading.Thread(target=run_worker, args=(n,), daemon=True)
        for n in range(parallelism)
    ]
    for thread in threads:
        thread.start()
    while threads:
        threads[0].join(timeout / 20)
        threads = [thread for thread in threads if thread.is_alive()]
        if time.monotonic() > min(deadlines):
            failures.append(TimeoutError(f"a call took more than {timeout} seconds"))
        if failures:
            raise failures[0]
    return results
