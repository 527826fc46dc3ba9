"""Tests for log and export readers, model persistence, scratch space and output directories."""

import csv
import gzip
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_matches_sql, assert_rows, query_duckdb
from tests.made_up import EXPORT_HEADERS, TAB_HEADER
from tillworth.operators.exports import with_headers
from tillworth.plans import exports, exports_sql, valuation, valuation_sql
from tillworth.schemas import EXPORT_ARCHIVE
from tillworth.sources.export_files import number_lines, restore_exports, scan_exports
from tillworth.sources.models import load_coefficients, save_coefficients
from tillworth.sources.output import Output, run_concurrently
from tillworth.sources.scratch import (
    iterate,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tillworth.sources.tables import (
    DamagedLogError,
    MissingColumnsError,
    read_delimited,
    read_log,
    read_table,
)


def _write_text(path, rows, delimiter="\t"):
    with gzip.open(path, "wt", newline="", encoding="utf-8") as file:
        csv.writer(file, delimiter=delimiter).writerows(rows)
    return str(path)


def test_gzipped_text_log_matches_source_table(spark, small_retail, tmp_path):
    lines = query_duckdb(
        small_retail, "SELECT * EXCLUDE (line_id) FROM transaction_lines"
    ).fetchall()
    _write_text(tmp_path / "a.csv.gz", [EXPORT_HEADERS, *lines[:1000]])
    _write_text(tmp_path / "b.csv.gz", [EXPORT_HEADERS, *lines[1000:]])
    assert_rows(read_log(spark, str(tmp_path / "*.gz")).drop("line_id"), lines)
    assert_matches_sql(
        valuation.clv_saved_model(spark, str(tmp_path)),
        small_retail,
        valuation_sql.SAVED_MODEL_VALUES,
    )


def test_text_log_resolves_columns_by_header_and_preserves_line_order(spark, tmp_path):
    rows = [
        ("till", *EXPORT_HEADERS[::-1]),
        (4, "1.5", 2, "web", 'a "b", c', "007", 20170101, 9),
        (4, "NA", "", "NA", "", "", "NA", ""),
    ]
    log_df = read_log(spark, _write_text(tmp_path / "log.csv.gz", rows, ","))
    expected = [
        (9, 20170101, "007", 'a "b", c', "web", 2, Decimal("1.50")),
        (None,) * 7,
    ]
    assert log_df.orderBy("line_id").drop("line_id").collect() == expected


@pytest.mark.parametrize("split_bytes", ["700", "1g"])
def test_text_line_ids_are_independent_of_split_size(spark, tmp_path, split_bytes):
    lines = [(n, 20170101, "A", "Mug", "web", 1, "2.50") for n in range(1, 301)]
    _write_text(tmp_path / "a.csv.gz", [EXPORT_HEADERS, *lines[:20]])
    (tmp_path / "b.tsv").write_text(
        "\n".join(
            "\t".join(map(str, line)) for line in [EXPORT_HEADERS, *lines[20:200]]
        )
    )
    _write_text(tmp_path / "c.csv.gz", [EXPORT_HEADERS, *lines[200:]])
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        assert_rows(
            read_log(spark, str(tmp_path)).select("line_id", "cust_key"),
            [(n, n) for n in range(1, 301)],
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("amount", ["12.345", "1e3", "two"])
def test_malformed_number_in_text_log_raises_with_file_name(spark, tmp_path, amount):
    with pytest.raises(
        DamagedLogError, match=f"log.csv.gz has a malformed number in gross: {amount}"
    ):
        read_log(
            spark,
            _write_text(
                tmp_path / "log.csv.gz",
                [EXPORT_HEADERS, (1, 20170101, "A", "Mug", "web", 1, amount)],
            ),
        )


def test_preview_stops_reading_early_and_writes_nothing(spark, tmp_path):
    lines = [
        TAB_HEADER,
        "",
        "damaged",
        *(f"{number}\t20170101\tA\tMug\tweb\t1\t2.50" for number in range(4, 50_000)),
    ]
    # The file is deliberately truncated, so a full read would fail.
    (tmp_path / "cut 1+1%.csv.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode())[:3000]
    )
    scratch_before = set(Path(get_shared_folder(spark)).iterdir())
    expected = [
        ("cut 1+1%.csv.gz", n - 2, n, "tab", lines[n - 1]) for n in range(3, 13)
    ]
    assert_rows(exports.preview_exports(spark, str(tmp_path)), expected)
    trial_df = exports.trial_load_exports(spark, str(tmp_path), size=2).select(
        "outcome", "cust_key", "gross"
    )
    assert_rows(trial_df, [("field_count", None, None), ("loaded", 4, Decimal("2.50"))])
    assert set(Path(get_shared_folder(spark)).iterdir()) == scratch_before


def test_preview_of_restored_files_matches_archive_preview(spark, awkward):
    restored_dir = exports.resolve_export_folder(spark, awkward)
    assert_matches_sql(
        exports.preview_exports(spark, restored_dir), awkward, exports_sql.PREVIEW
    )


def test_read_delimited_infers_schema(spark, tmp_path):
    path = _write_text(
        tmp_path / "log.csv.gz",
        [("a", "b", "c"), (1, "2.5", "x"), ("NA", "", "NA"), (3, 4, "z")],
    )
    preview_df = read_delimited(spark, path, infer_types=True).limit(2)
    assert preview_df.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]
    assert preview_df.collect() == [(1, 2.5, "x"), (None, None, None)]


def test_missing_column_raises_with_column_name(spark, awkward, tmp_path):
    with pytest.raises(MissingColumnsError, match="custKey"):
        read_log(
            spark, _write_text(tmp_path / "log.csv.gz", [EXPORT_HEADERS[1:], range(6)])
        )
    read_log(spark, awkward).drop("gross").write.parquet(str(tmp_path / "narrow"))
    with pytest.raises(MissingColumnsError, match=r"\['gross'\]"):
        read_log(spark, str(tmp_path / "narrow"))


def test_read_log_supports_catalog_table(spark, awkward):
    read_log(spark, awkward).selectExpr("*", "1 AS extra").createOrReplaceTempView(
        "sales"
    )
    assert_matches_sql(
        read_log(spark, "table:sales"), awkward, "FROM transaction_lines"
    )


@pytest.mark.usefixtures("cluster_like")
def test_restored_exports_round_trip_across_part_files(spark, awkward, tmp_path):
    archive_df = with_headers(read_table(spark, awkward, EXPORT_ARCHIVE))
    restore_exports(archive_df, str(tmp_path / "files"), lines_per_piece=100)
    part_files = list(tmp_path.rglob("part-*.gz"))
    assert (
        max(
            gzip.decompress(part_file.read_bytes()).count(b"\n")
            for part_file in part_files
        )
        == 101
    )
    assert_rows(
        number_lines(scan_exports(spark, str(tmp_path / "files"))).select(
            archive_df.columns
        ),
        archive_df.collect(),
    )


def test_export_line_numbers_are_correct_across_input_splits(spark, tmp_path):
    lines = [
        TAB_HEADER,
        *(f"{number}\t20170101\tA\tMug\tweb\t1\t2.50" for number in range(2, 2001)),
    ]
    (tmp_path / "plain 1+1%.tsv").write_text("\n".join(lines))
    (tmp_path / "windows.csv.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode())
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        loaded_df = exports.load_tab_exports(spark, str(tmp_path)).select(
            "file_name", "line_no", "cust_key"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(
        loaded_df,
        [
            (name, n, n)
            for name in ("plain 1+1%.tsv", "windows.csv.gz")
            for n in range(2, 2001)
        ],
    )


def test_coefficients_round_trip_and_are_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "model.json")
    coefficients = {"intercept": 1 / 3, "gross": -3.9e-17, "timelag": None}
    save_coefficients(spark, path, coefficients)
    with pytest.raises(FileExistsError):
        save_coefficients(spark, path, {"intercept": 0.0})
    assert load_coefficients(spark, path) == coefficients


@pytest.mark.parametrize(
    "text",
    ["{}", '{"coefficients": {"gross": NaN}}', '{"coefficients": {"1) + (2": 1}}'],
)
def test_invalid_model_file_is_rejected(spark, tmp_path, text):
    # The file contents are synthetic test data.
    (tmp_path / "model.json").write_text(text)
    with pytest.raises(ValueError, match="model.json"):
        load_coefficients(spark, str(tmp_path / "model.json"))


def test_output_table_is_never_overwritten(spark, tmp_path):
    written_df = Output(spark, str(tmp_path)).write("numbers", spark.range(3))
    with pytest.raises(FileExistsError, match="not empty"):
        Output(spark, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        Output(spark, str(tmp_path), resume=True).write("numbers", spark.range(1))
    assert written_df.count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(stub_spark)


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    dir_before = create_scratch_folder(spark)
    with scratch_scope():
        scoped_dirs = [
            create_scratch_folder(spark),
            *run_concurrently(spark, lambda: create_scratch_folder(spark)),
        ]
    dir_after = create_scratch_folder(spark)
    assert [Path(path).exists() for path in (dir_before, *scoped_dirs, dir_after)] == [
        True,
        False,
        False,
        True,
    ]


def test_iterate_retains_only_latest_table_until_enclosing_scope_exits(spark):
    def halve(df):
        if df.count() > 1:
            halved_df = materialize(df.selectExpr("id div 2 AS id").distinct())
            written_paths.append(Path(halved_df.inputFiles()[0].removeprefix("file:")))
            return halved_df

    with scratch_scope():
        written_paths = []
        assert_rows(iterate(spark.range(8), halve), [(0,)])
        assert [path.exists() for path in written_paths] == [False, False, True]
    assert not written_paths[-1].exists()
