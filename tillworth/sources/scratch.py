"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A result that is read more than once is written there as Parquet and not cached. It then outlives any
executor, later passes read only the columns they need, and Spark knows its size when it plans a join.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillworth.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A row group is the smallest unit a task can read. Small groups let one task's output be read in parallel.
_ROWS_PER_GROUP = 250_000

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can read and write."
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the shared folder, deleted when the application or enclosing ``scratch_scope`` exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[ExitStack]:
    """Delete the scratch folders created in this context on exit, so that they do not accumulate in loops."""
    with ExitStack() as scope:
        token = _scope.set(scope)
        try:
            yield scope
        finally:
            _scope.reset(token)


def iterate(df: DataFrame, step: Callable[[DataFrame], DataFrame | None]) -> DataFrame:
    """Repeatedly replace ``df`` with the result that ``step`` materializes from it, until ``step`` returns None.

    Each iteration's scratch folders are deleted as soon as the next iteration has materialized its result.
    """
    previous_scope = ExitStack()
    while True:
        with scratch_scope() as scope:
            next_df = step(df)
            if next_df is None:
                break
            previous_scope.close()
            df, previous_scope = next_df, scope.pop_all()
    if outer_scope := _scope.get():
        outer_scope.push(previous_scope)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch space and read it back, truncating its lineage."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.option("parquet.block.row.count.limit", _ROWS_PER_GROUP).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
