"""Submit independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def job_pool(spark: SparkSession, limit: int = 8) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(action, *args)`` function that runs at most ``limit`` actions at a time.

    Actions inherit the caller's job group, so cancelling the group also cancels their jobs. Actions
    that have not started when the context exits are cancelled.
    """
    pool = ThreadPoolExecutor(limit)
    try:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable], limit: int = 8
) -> list:
    """Run the actions concurrently and return their results in input order."""
    with job_pool(spark, limit) as submit:
        futures = [submit(action) for action in actions]
        return [future.result() for future in futures]
