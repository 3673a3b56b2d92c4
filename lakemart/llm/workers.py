"""Utilities for running NumPy code over Arrow batches on the executors.

Each function is broadcast along with the code it calls from this package. Executors therefore do not need the package
installed, and each Python worker loads a model once rather than once per task.
"""

import gc
import pickle
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch's intermediate arrays use roughly 20x the memory of its text.
BATCH_BYTES = 3 << 20

Batches = Iterator[pa.RecordBatch]

cloudpickle.register_pickle_by_value(sys.modules[__package__])


class _CallOnUnpickle:
    """A wrapper that unpickles to the result of ``function(*args)``."""

    def __init__(self, function: Callable, *args):
        self._recipe = (function, args)

    def __reduce__(self):
        return self._recipe


def _with_worker_cleanup(function: Callable) -> Callable:
    """Free unused memory and return ``function``. Stale models and caches would otherwise linger in reused workers."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    return function


def _broadcast_function(spark: SparkSession, function: Callable) -> Broadcast:
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    # Serialize with cloudpickle first: broadcasts use standard pickle, which would omit the function's code.
    payload = cloudpickle.dumps(_CallOnUnpickle(_with_worker_cleanup, function))
    return spark.sparkContext.broadcast(_CallOnUnpickle(pickle.loads, payload))


def batch_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` with one Arrow array per argument.

    The UDF is marked nondeterministic; otherwise Spark would inline it into filters on its result and run it twice.
    """
    broadcast_fn = _broadcast_function(spark, function)
    return F.arrow_udf(
        lambda *arrays: broadcast_fn.value(*arrays), return_type
    ).asNondeterministic()


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` to the Arrow batches of each partition."""
    broadcast_fn = _broadcast_function(df.sparkSession, function)
    return df.mapInArrow(lambda batches: broadcast_fn.value(batches), schema)


def to_struct_array(**fields) -> pa.StructArray:
    """Combine named arrays into a struct array so that a UDF can return multiple values per row."""
    return pa.record_batch(fields).to_struct_array()
