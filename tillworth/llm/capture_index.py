"""Build a globally sorted index of the captures in WARC archives using an external merge sort.

Each archive is read once into locally sorted runs of index lines. Boundaries sampled from the runs partition the key
space into ranges of bounded size, and a task merges the run slices of one range with a loser tree. Each line starts
with its URL key and timestamp and is unique, so a frequently captured URL is spread across several ranges.
"""

import json
import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, batched, groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworth.llm.frames import store
from tillworth.llm.loser_tree import merge_runs
from tillworth.llm.shards import map_rows
from tillworth.llm.warc import CAPTURE_SCHEMA, map_archives
from tillworth.operators.ranking import get_shuffle_partitions, with_row_number

RUN_LINES = 20_000
RANGE_LINES = 200_000

_SAMPLES_PER_RANGE = 16
_URL = re.compile(
    r"(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"(?P<host>[^/?#]*?)(?P<port>:\d*)?(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#|\Z)"
)


def url_key(url: str | None) -> str:
    """Canonicalize a URL to a SURT key that sorts by site (``org,example)/path?a=1&b=2``), or ``-`` if missing.

    Ignores case, scheme, user info, ``www``, default port, trailing slash, query parameter order and fragment.
    """
    if not url:
        return "-"
    host, port, path, query = _URL.match(
        quote(url, safe="%/:?#@&=+,;[]!$'()*").lower()
    ).groups("")
    site = ",".join(reversed(host.rstrip(".").split("."))) + (
        "" if port in (":", ":80", ":443") else port
    )
    return f"{site}){path.rstrip('/') or '/'}{'?' * bool(query)}{'&'.join(sorted(query.split('&')))}"


def index_captures(
    spark: SparkSession,
    archive_dir: str,
    run_lines: int = RUN_LINES,
    range_lines: int = RANGE_LINES,
) -> DataFrame:
    """Return every capture under a directory with its ``url_key``, 14-digit ``timestamp`` and sort ``position``.

    Positions are consecutive from 1, ordered by URL key and timestamp, so a URL's captures are contiguous. Ties are
    broken by record id, then by location in the archives. Run and range sizes bound task memory and do not affect
    the result. A directory with no archives yields an empty index.
    """
    field_names = StructType.fromDDL(CAPTURE_SCHEMA).names

    def build_sorted_runs(
        captures: Iterator[tuple[tuple, bytes]],
    ) -> Iterator[list[tuple]]:
        lines = (
            _index_line(dict(zip(field_names, capture, strict=True)))
            for capture, _ in captures
        )
        return ([(sorted(run),)] for run in batched(lines, run_lines))

    runs = store(
        map_archives(spark, archive_dir, build_sorted_runs, "lines array<string>")
    )
    bounds = _sample_range_boundaries(runs, range_lines)

    def split_runs(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        for (run,) in rows:
            yield [
                (range_id, list(lines))
                for range_id, lines in groupby(
                    run, lambda line: bisect_right(bounds, line)
                )
            ]

    slices = store(map_rows(runs, split_runs, "range int, lines array<string>"))
    range_sizes = dict(slices.groupBy("range").agg(F.sum(F.size("lines"))).collect())
    offsets = list(
        accumulate(
            (range_sizes.get(range_id, 0) for range_id in range(len(bounds))), initial=1
        )
    )

    def merge_slices(rows: Iterator[tuple]) -> Iterator[tuple[tuple, ...]]:
        for range_id, group in groupby(rows, itemgetter(0)):
            yield from batched(
                enumerate(merge_runs([lines for _, lines in group]), offsets[range_id]),
                run_lines,
            )

    partitioned = slices.repartition(
        get_shuffle_partitions(slices), "range"
    ).sortWithinPartitions("range")
    merged = map_rows(
        partitioned, merge_slices, "position bigint, line string"
    ).withColumn("fields", F.split("line", " ", 3))
    capture = F.from_json(F.col("fields")[2], CAPTURE_SCHEMA).alias("capture")
    parsed = merged.select(
        "position",
        F.expr("fields[0] AS url_key"),
        F.expr("fields[1] AS timestamp"),
        capture,
    )
    return parsed.select("position", "url_key", "timestamp", "capture.*")


def _index_line(capture: dict) -> str:
    timestamp = re.sub(r"\D", "", capture["captured_at"] or "")[:14].ljust(14, "0")
    return f"{url_key(capture['url'])} {timestamp} {json.dumps(capture)}"


def _sample_range_boundaries(runs: DataFrame, range_lines: int) -> list[str]:
    """Pick the range partition boundaries from a sample whose size depends only on the number of ranges."""
    n_lines = runs.agg(F.sum(F.size("lines"))).first()[0] or 0
    n_ranges = max(math.ceil(n_lines / range_lines), get_shuffle_partitions(runs))
    modulus = max(n_lines // (n_ranges * _SAMPLES_PER_RANGE), 1)
    sample = runs.select(F.explode("lines").alias("line")).filter(
        F.pmod(F.xxhash64("line"), F.lit(modulus)) == 0
    )
    numbered = with_row_number(sample, ["line"], "number")
    return sorted(
        row.line
        for row in numbered.filter(F.col("number") % _SAMPLES_PER_RANGE == 0).collect()
    )
