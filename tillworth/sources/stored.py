"""Versioned Parquet tables with atomic, crash-safe commits.

Plain Parquet has no atomic overwrite or append. Each write therefore goes to a new directory under ``data/`` and
becomes visible only once a numbered commit file under ``commits/`` references it. Readers always see a complete
snapshot, and files left by an interrupted write are never read. Nothing is deleted, so earlier versions remain
readable. Each table supports one writer at a time.
"""

import json
import math
import uuid
from bisect import bisect_right
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworth.functions.literals import array_literal, range_start
from tillworth.functions.shuffles import (
    fits_one_task,
    filter_by_keys,
    repartition_by_key,
    repartition_by_range,
)
from tillworth.sources import files
from tillworth.sources.scratch import materialize

# Target ratio of rows per key range to number of ranges, so both grow with the square root of the table size.
RANGE_GROWTH = 2000
# Compaction ratio: each part of a key range has more than this many times the rows of the next newer part.
PART_GROWTH = 3
# Maximum number of keys to push down to a scan as an IN filter.
_SMALL_KEY_SET_LIMIT = 1000
_MIN_KEY = -(2**63)


@dataclass(frozen=True)
class Commit:
    """A table version: its schema, keys, the directory of each named part, and writer metadata (``notes``).

    Parts are ordered oldest first. For keyed tables, ``sizes`` holds the row count of each part.
    """

    version: int = 0
    schema: dict = field(default_factory=dict)
    keys: Sequence[str] = ()
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)

    def n_rows(self, part_groups: Iterable[Iterable[str]]) -> int:
        """Return the total row count of the given groups of parts in a keyed table."""
        return sum(self.sizes[name] for names in part_groups for name in names)


class _CommittedFolder:
    """Commit protocol shared by ``StoredTable`` and ``KeyedTable``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = ()):
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self._known = Commit()

    @property
    def latest(self) -> Commit:
        """The latest commit, or version 0 if nothing has been committed."""
        # Versions are contiguous, so an exponential search finds the latest without listing every commit.
        version, stride = self._known.version, 1
        while stride:
            if files.exists(self.spark, self._commit_path(version + stride)):
                version, stride = version + stride, 2 * stride
            else:
                stride //= 2
        if version > self._known.version:
            self._known = self._load(version)
        return self._known

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.latest.version > 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the latest."""
        commit = self._as_of(version)
        return self._scan(commit, list(commit.parts.values()))

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the latest version, for retention cleanup."""
        referenced = {folder.partition("/")[0] for folder in self.latest.parts.values()}
        existing = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{folder}"
            for folder in existing
            if folder not in referenced
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _load(self, version: int) -> Commit:
        return Commit(
            **json.loads(files.read_text(self.spark, self._commit_path(version)))
        )

    def _as_of(self, version: int | None) -> Commit:
        if not self.exists():
            raise FileNotFoundError(f"No table has been committed at {self.path}.")
        return self.latest if version is None else self._load(version)

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        folder = uuid.uuid4().hex
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/data/{folder}")
        return folder

    def _write_parts(self, df: DataFrame) -> dict[str, str]:
        folder = self._write(df, "part")
        partition_dirs = files.list_names(self.spark, f"{self.path}/data/{folder}")
        return {
            part.removeprefix("part="): f"{folder}/{part}" for part in partition_dirs
        }

    def _scan(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        return self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            *paths
        )

    def _aligned(self, df: DataFrame, previous: Commit) -> DataFrame:
        """Reorder and cast columns to the table schema, matching them by name."""
        if not previous.version:
            return df
        schema = StructType.fromJson(previous.schema)
        if set(df.columns) != set(schema.names):
            raise ValueError(
                f"{self.path} has the columns {schema.names}, not {df.columns}."
            )
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in schema
            )
        )

    def _commit(
        self,
        previous: Commit,
        schema: StructType,
        parts: dict[str, str],
        notes: dict,
        sizes: dict | None = None,
    ) -> None:
        commit = Commit(
            previous.version + 1,
            schema.jsonValue(),
            self.keys,
            parts,
            previous.notes | notes,
            sizes or {},
        )
        files.create_text(
            self.spark, self._commit_path(commit.version), json.dumps(asdict(commit))
        )


class StoredTable(_CommittedFolder):
    """A table of named parts, each added or overwritten as a unit."""

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(self.latest, schema, {}, {})

    def read_part(self, name: str) -> DataFrame:
        """Read a single part by name."""
        return self._scan(self.latest, [self.latest.parts[name]])

    def replace(self, df: DataFrame, **notes) -> None:
        """Overwrite the table with ``df``, storing ``notes`` as metadata in the same commit."""
        self._commit(self.latest, df.schema, {"all": self._write(df)}, notes)

    def put(self, name: str, df: DataFrame) -> None:
        """Add or overwrite the named part. This operation is idempotent."""
        previous = self.latest
        df = self._aligned(df, previous)
        self._commit(previous, df.schema, previous.parts | {name: self._write(df)}, {})

    def put_each(
        self, name: Column, df: DataFrame, withdraw: Collection[str] = (), **notes
    ) -> None:
        """``put`` one part per value of ``name`` and drop the parts in ``withdraw``, in a single write and commit.

        Part names are used as directory names, so they should contain only letters, digits and dashes.
        """
        previous = self.latest
        df = self._aligned(df, previous)
        retained_parts = {
            part: folder
            for part, folder in previous.parts.items()
            if part not in withdraw
        }
        self._commit(
            previous,
            df.schema,
            retained_parts | self._write_parts(repartition_by_part(df, name)),
            notes,
        )


class KeyedTable(_CommittedFolder):
    """A table with one row per non-null key, updated by upserts. The first key column must be an integer or date.

    The table is range-partitioned on that column, with boundaries sampled from the keys by hash. Each range is a
    list of sorted parts named ``<start>@<version>``, in which newer rows supersede older ones. An upsert adds one
    part to each affected range and compacts older parts into it while they are at most ``PART_GROWTH`` times its
    size. This keeps both the number of parts and write amplification low: a range's base part is rewritten only
    once the accumulated changes reach a third of its size.
    """

    def read(self, version: int | None = None) -> DataFrame:
        commit = self._as_of(version)
        part_groups = _group_parts_by_range(commit).values()
        rows = self._scan_parts(
            commit, (parts for parts in part_groups if len(parts) == 1)
        )
        if uncompacted := [parts for parts in part_groups if len(parts) > 1]:
            base_parts = [parts[:1] for parts in uncompacted]
            delta_parts = [parts[1:] for parts in uncompacted]
            base_df = self._scan_parts(commit, base_parts)
            n_base = commit.n_rows(base_parts)
            delta_df = self._scan_parts(commit, delta_parts)
            n_delta = commit.n_rows(delta_parts)
            unchanged_df = filter_by_keys(
                base_df, n_base, delta_df.select(self.keys), n_delta, "left_anti"
            )
            rows = rows.unionByName(unchanged_df).unionByName(
                self._newest(repartition_by_key(delta_df, n_delta, *self.keys))
            )
        return _drop_tombstones(rows)

    def lookup(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows for ``keys``, reading only their ranges or, for small key sets, only their Parquet pages."""
        commit = self._as_of(version)
        range_col = self.keys[0]
        parts_by_range = _group_parts_by_range(commit)
        counts_by_range = self._tally(commit, keys)
        part_groups = [parts_by_range[start] for start in counts_by_range]
        n_keys = sum(counts_by_range.values())
        rows = self._scan_parts(commit, part_groups)
        if 0 < n_keys <= _SMALL_KEY_SET_LIMIT:
            cast_expr = F.format_string(
                f"CAST('%s' AS {dict(rows.dtypes)[range_col]})",
                F.col(range_col).cast("string"),
            )
            literals = {
                literal
                for (literal,) in keys.dropna(subset=range_col)
                .select(cast_expr)
                .collect()
            }
            rows = rows.filter(f"`{range_col}` IN ({', '.join(literals) or 'NULL'})")
        matched_df = filter_by_keys(
            rows,
            commit.n_rows(part_groups),
            keys.select(self.keys),
            n_keys,
            "left_semi",
        )
        return _drop_tombstones(
            self._newest(matched_df)
            if any(len(parts) > 1 for parts in part_groups)
            else matched_df
        )

    def written_since(self, version: int) -> DataFrame:
        """Return the current rows that were written after the given version."""
        commit = self.latest
        new_parts = [commit.parts.keys() - self._as_of(version).parts.keys()]
        changes_df = self._scan_parts(commit, new_parts).filter(f"_version > {version}")
        return _drop_tombstones(
            self._newest(
                repartition_by_key(changes_df, commit.n_rows(new_parts), *self.keys)
            )
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(
                self.latest,
                StructType([*schema])
                .add("_version", "long")
                .add("_deleted", "boolean"),
                {},
                {},
            )

    def replace(self, df: DataFrame, **notes) -> None:
        """Overwrite the table with ``df``, storing ``notes`` as metadata in the same commit."""
        previous = self.latest
        rows = _with_version_metadata(df, previous.version + 1)
        n_rows = rows.count()
        boundaries = {_MIN_KEY, *self._draw_starts(rows, _compute_range_size(n_rows))}
        folders, sizes = self._write_ranges(
            self._in_ranges(rows, n_rows, boundaries), previous.version + 1
        )
        self._commit(previous, rows.schema, folders, notes, sizes)

    def upsert(
        self, changes_df: DataFrame, delete_flag: str | None = None, **notes
    ) -> None:
        """Insert or update one row per key, or delete it where the extra ``delete_flag`` column is true.

        The commit is skipped if there are no input rows and the commit metadata is unchanged.
        """
        previous = self._as_of(None)
        rows = materialize(
            self._aligned(
                _with_version_metadata(changes_df, previous.version + 1, delete_flag),
                previous,
            )
        )
        folders, sizes = previous.parts, previous.sizes
        if counts_by_range := self._tally(previous, rows):
            folders, sizes = self._add_parts(previous, rows, counts_by_range)
        if counts_by_range or previous.notes | notes != previous.notes:
            self._commit(previous, rows.schema, folders, notes, sizes)

    def _add_parts(
        self, previous: Commit, rows: DataFrame, counts_by_range: dict[int, int]
    ) -> tuple[dict, dict]:
        """Write a new part for each affected range and return the directories and row counts of all active parts."""
        parts_by_range = _group_parts_by_range(previous)
        parts_to_compact = set()
        range_size = _compute_range_size(
            sum(previous.sizes.values()) + sum(counts_by_range.values())
        )
        oversized_ranges = []
        for start, size in counts_by_range.items():
            parts = parts_by_range[start]
            while parts and previous.sizes[parts[-1]] <= PART_GROWTH * size:
                size += previous.sizes[parts[-1]]
                parts_to_compact.add(parts.pop())
            if not parts and size > range_size:
                oversized_ranges.append(start)
        rows, boundaries = rows.unionByName(
            self._scan_parts(previous, [parts_to_compact])
        ), sorted(parts_by_range)
        # A range can be split, or have its tombstones purged, only when it is fully rewritten.
        if oversized_ranges:
            sampled = self._draw_starts(rows, range_size)
            splittable = set(oversized_ranges)
            boundaries = {
                *boundaries,
                *(
                    key
                    for key in sampled
                    if boundaries[bisect_right(boundaries, key) - 1] in splittable
                ),
            }
        rewritten_ranges = array_literal(
            (start for start in boundaries if not parts_by_range.get(start)), "bigint"
        )
        partitioned_df = self._in_ranges(
            rows,
            sum(counts_by_range.values()) + previous.n_rows([parts_to_compact]),
            boundaries,
        )
        merged_df = (
            self._newest(partitioned_df, "part") if parts_to_compact else partitioned_df
        )
        output_df = merged_df.filter(
            ~(F.col("_deleted") & F.array_contains(rewritten_ranges, F.col("part")))
        )
        folders, sizes = self._write_ranges(output_df, previous.version + 1)
        retained_parts = {
            name: folder
            for name, folder in previous.parts.items()
            if name not in parts_to_compact
        }
        return (
            retained_parts | folders,
            {name: previous.sizes[name] for name in retained_parts} | sizes,
        )

    def _scan_parts(
        self, commit: Commit, part_groups: Iterable[Iterable[str]]
    ) -> DataFrame:
        return self._scan(
            commit,
            sorted(commit.parts[name] for names in part_groups for name in names),
        )

    def _newest(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*partition_by, *self.keys).orderBy(F.desc("_version"))
        )
        return rows.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def _position(self, rows: DataFrame) -> Column:
        return (
            F.unix_date(self.keys[0])
            if dict(rows.dtypes)[self.keys[0]] == "date"
            else F.col(self.keys[0])
        )

    def _tally(self, commit: Commit, rows: DataFrame) -> dict[int, int]:
        """Count the given rows per key range, omitting ranges with none."""
        return dict(
            rows.groupBy(
                range_start(sorted(_group_parts_by_range(commit)), self._position(rows))
            )
            .count()
            .collect()
        )

    def _draw_starts(self, rows: DataFrame, range_size: int) -> list[int]:
        sampled_df = rows.filter(
            F.xxhash64(*self.keys) < _MIN_KEY + 2**64 // (range_size + 1)
        )
        return [start for (start,) in sampled_df.select(self._position(rows)).collect()]

    def _in_ranges(
        self, rows: DataFrame, n_rows: int, boundaries: Collection[int]
    ) -> DataFrame:
        """Add the ``part`` column and repartition for writing.

        Small writes produce one file per range. Ranges grow with the table, so large writes split them across tasks.
        """
        part = range_start(sorted(boundaries), self._position(rows))
        if fits_one_task(n_rows):
            return rows.withColumn("part", part).repartition("part")
        return repartition_by_range(rows, n_rows, *self.keys).withColumn("part", part)

    def _write_ranges(
        self, partitioned_df: DataFrame, version: int
    ) -> tuple[dict[str, str], dict[str, int]]:
        """Write one part per non-empty range and return the parts' directories and row counts."""
        folder = self._write(
            partitioned_df.sortWithinPartitions("part", *self.keys), "part"
        )
        written_df = self.spark.read.schema(partitioned_df.schema).parquet(
            f"{self.path}/data/{folder}"
        )
        counts = written_df.groupBy("part").count().collect()
        folders = {
            f"{start}@{version}": f"{folder}/part={start}" for start, _ in counts
        }
        return folders, {f"{start}@{version}": size for start, size in counts}


def _group_parts_by_range(commit: Commit) -> dict[int, list[str]]:
    """Map each range's lower bound to its part names, oldest first."""
    parts_by_range = {_MIN_KEY: []}
    for name in commit.parts:
        parts_by_range.setdefault(int(name.partition("@")[0]), []).append(name)
    return parts_by_range


def _compute_range_size(n_rows: int) -> int:
    return RANGE_GROWTH * max(math.isqrt(n_rows // RANGE_GROWTH), 1)


def _with_version_metadata(
    rows: DataFrame, version: int, delete_flag: str | None = None
) -> DataFrame:
    is_deleted = F.expr(f"`{delete_flag}` IS TRUE" if delete_flag else "false")
    versioned_df = rows.withColumns(
        {"_version": F.expr(f"{version}L"), "_deleted": is_deleted}
    )
    return versioned_df.drop(delete_flag) if delete_flag else versioned_df


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter("NOT _deleted").drop("_version", "_deleted")


def repartition_by_part(df: DataFrame, name: Column) -> DataFrame:
    """Add the ``part`` column and repartition so that small parts get one file and large parts span many tasks.

    This triggers a count, so materialize ``df`` first if it is expensive to compute.
    """
    with_part_df = df.withColumns({"part": name, "_split": F.spark_partition_id()})
    return repartition_by_range(with_part_df, df.count(), "part", "_split").drop(
        "_split"
    )


def open_stored_table(
    spark: SparkSession, path: str
) -> StoredTable | KeyedTable | None:
    """Open the ``StoredTable`` or ``KeyedTable`` committed at ``path``, or return None if there is none."""
    if not files.contains(spark, str(path), "commits"):
        return None
    table = StoredTable(spark, path)
    return KeyedTable(spark, path, table.latest.keys) if table.latest.keys else table
