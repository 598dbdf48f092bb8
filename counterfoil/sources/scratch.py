"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, partial, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from counterfoil.sources.folders import TemporaryFolder

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scratch folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = _create_local_folder()
    return f"{folder.rstrip('/')}/counterfoil"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back, so it is computed only once.

    Unlike a checkpoint, Parquet provides accurate size statistics and column pruning, so the planner
    can tell when a shrinking DataFrame has become small enough to broadcast.
    """
    return _materialize_to_parquet(rows, _get_current_folder(rows.sparkSession))


def materialize_bucketed(
    rows: DataFrame, bucket_column: str, buckets: int
) -> DataFrame:
    """Like `materialize`, but bucketed so that joins and aggregations on `bucket_column` avoid a shuffle.

    Each task writes one file per bucket it has rows for, so the input should already be partitioned by that column.
    Spark only supports bucketing for named tables, so one is briefly registered in the session catalog.
    """
    spark = rows.sparkSession
    table_name = f"counterfoil_step_{uuid4().hex}"
    rows.write.bucketBy(buckets, bucket_column).saveAsTable(
        table_name, "parquet", path=f"{_get_current_folder(spark)}/{table_name}"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete everything materialized inside the block on exit.

    Yields a function that materializes a DataFrame in the enclosing scope, so that it outlives the block.
    """
    materialize_in_parent = partial(
        _materialize_to_parquet, folder=_get_current_folder(spark)
    )
    with TemporaryFolder(spark, get_shared_folder(spark)) as folder:
        token = _scope_folder.set(folder.root)
        try:
            yield materialize_in_parent
        finally:
            _scope_folder.reset(token)


def frees_its_steps(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and delete its intermediate data from the shared folder."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with scratch_scope(spark) as materialize_in_parent:
            return materialize_in_parent(job(spark, *args, **kwargs))

    return wrapper


@contextmanager
def successive_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a loop iteration's result and then deletes the previous one."""
    with ExitStack() as stack:

        def materialize_iteration(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return _materialize_to_parquet(
                    rows,
                    stack.enter_context(
                        TemporaryFolder(spark, get_shared_folder(spark))
                    ).root,
                )

        yield materialize_iteration


def read_materialized_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """Read materialized tables with the same schema in a single scan. A large union would be slow to plan."""
    files = [file for df in dfs for file in df.inputFiles()]
    return dfs[0].sparkSession.read.schema(dfs[0].schema).parquet(*files)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _create_local_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='counterfoil-')}"


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or get_shared_folder(spark)


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/step-{uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
