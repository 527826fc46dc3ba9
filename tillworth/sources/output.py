"""Write job results to an output folder."""

import hashlib
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from tillworth.sources import files
from tillworth.sources.scratch import create_scratch_folder
from tillworth.sources.stored import StoredTable, repartition_by_part

_LINEAGE_MARKER = "_made_from"


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, so that one step's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def fingerprint(lineage: object) -> str:
    """Hash a table's inputs and settings, so that a later run can check whether the table is up to date."""
    return hashlib.sha256(repr(lineage).encode()).hexdigest()


class Output:
    """An output folder of named Parquet tables. Defaults to scratch space if no folder is given.

    Nothing is ever overwritten, so a one-off job fails fast unless its folder is new or empty.
    Jobs that maintain stored tables set ``resume`` to continue from the folder's existing contents.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, *, resume: bool = False
    ):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else create_scratch_folder(spark)
        )
        if folder and not resume and files.list_names(spark, self.folder):
            raise FileExistsError(
                f"{folder} is not empty; give each run of this job a folder of its own."
            )

    def path(self, name: str) -> str:
        """Return the path of the named table or file."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame that reads from the written files."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_once(
        self, name: str, lineage: object, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Write a table idempotently: reuse an existing table if its lineage matches, and fail if it does not.

        The table and its lineage marker are staged and renamed into place together, so an interrupted run does
        not block the next one.
        """
        table_path = self.path(name)
        marker = self.path(f"{name}/{_LINEAGE_MARKER}")
        if not files.exists(self.spark, table_path):
            staging = files.TemporaryFolder(self.spark, self.folder)
            build().write.parquet(f"{staging.path}/new")
            files.create_text(
                self.spark,
                f"{staging.path}/new/{_LINEAGE_MARKER}",
                fingerprint(lineage),
            )
            files.rename(self.spark, f"{staging.path}/new", table_path)
            staging.remove()
        elif not files.exists(self.spark, marker) or files.read_text(
            self.spark, marker
        ) != fingerprint(lineage):
            raise FileExistsError(
                f"{table_path} was not made from these inputs; give this run a folder of its own."
            )
        return self.spark.read.parquet(table_path)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently and return DataFrames over the written files, keyed by name."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def stage(
        self, name: str, lineage: object, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the named stored table, rebuilding it unless its latest commit has the same lineage."""
        table = StoredTable(self.spark, self.path(name))
        if table.latest.notes.get("made_from") != fingerprint(lineage):
            table.replace(build(), made_from=fingerprint(lineage))
        return table.read()

    def publish_parts(
        self, name: str, df: DataFrame, partition_col: Column
    ) -> DataFrame:
        """Publish one partition per ``partition_col`` value to a plain Parquet table, and return the full table.

        Each partition is staged and then renamed into place. The partition it replaces is archived in
        ``<name>_superseded``. A failure between the two renames leaves that partition missing until the next run.
        """
        staging = files.TemporaryFolder(self.spark, self.folder)
        table_path = self.path(name)
        repartition_by_part(df, partition_col).write.partitionBy("part").parquet(
            f"{staging.path}/new"
        )
        files.make_folder(self.spark, table_path)
        for folder in files.list_names(self.spark, f"{staging.path}/new"):
            if files.exists(self.spark, f"{table_path}/{folder}"):
                files.rename(
                    self.spark,
                    f"{table_path}/{folder}",
                    f"{table_path}_superseded/{folder}/{time.time_ns()}",
                )
            files.rename(
                self.spark, f"{staging.path}/new/{folder}", f"{table_path}/{folder}"
            )
        staging.remove()
        return self.spark.read.schema(df.schema).parquet(table_path).drop("part")
