"""Test the pipeline on injected bad records, and all jobs on empty tables. Toxic terms and credentials are fake."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    document_rows,
    make_documents,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
    write_corpus,
)
from tests.stops import Stopped
from tillworth.functions.literals import literal_table
from tillworth.llm import jobs, model_jobs
from tillworth.llm.decontamination import REMOVAL_MARKER
from tillworth.llm.secret_scan import REDACTED
from tillworth.llm.tables import DOCUMENTS
from tillworth.sources import files


def test_each_stage_catches_its_injected_bad_records(spark, tmp_path):
    rng = random.Random(19)
    question = random_text(rng, 25)
    story = random_text(rng, 200)
    texts = [
        f"{random_text(rng, 40)} {'zurk vrash ' * (n % 5 == 0)}{random_text(rng, 5)}"
        for n in range(200)
    ]
    injected = {
        "toxic": f"{random_text(rng, 30)} vrash zurk",
        "story": story,
        "copy": story,
        "near copy": f"{story} The end.",
        "leak": f"{random_text(rng, 30)} {question} {random_text(rng, 30)}",
        "secret": f"{random_text(rng, 30)} password=madeup12345",
        "hexadecimal": EDGE_CASE_TEXTS[-1],
    }
    ids = {name: len(texts) + index for index, name in enumerate(injected)}
    input_dir = write_corpus(
        spark,
        tmp_path / "in",
        documents=document_rows([*texts, *injected.values(), *EDGE_CASE_TEXTS[1:-1]]),
        labels=[(n, int(n % 5 == 0)) for n in range(200)],
        benchmark=[("q1", question)],
    )
    mixed_rows = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out")).collect()

    stage_dfs = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    stage_dfs += [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == list(DOCUMENTS.types.items()) for df in stage_dfs)
    stage_rows = [set(df.collect()) for df in stage_dfs]
    affected_ids = [
        {row.doc_id for row in before - after}
        for before, after in zip(stage_rows, stage_rows[1:])
    ]
    assert affected_ids[0] == {*range(0, 200, 5), ids["toxic"]}
    assert affected_ids[1:] == [
        {ids["copy"], ids["near copy"]},
        {ids["leak"]},
        {ids["secret"], ids["hexadecimal"]},
    ]
    assert not any(
        forbidden in row.text
        for row in mixed_rows
        for forbidden in ("zurk", question[:60], "madeup12345")
    )
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    n_words, n_mixed_words = (
        sum(len(row.text.encode().split()) for row in rows)
        for rows in (stage_rows[-1], mixed_rows)
    )
    assert n_mixed_words == pytest.approx(1.5 * n_words, rel=2e-3)


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_nulls_long_texts_duplicate_rows_and_clashing_columns(
    spark, tmp_path, name, stage
):
    rng = random.Random(20)
    question = random_text(rng, 25)
    long_text = random_text(rng, 100_000)
    examples = [
        f"{random_text(rng, 20)} {'zurk vrash ' * (n % 5 == 0)}{random_text(rng, 5)}"
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    input_dir = write_corpus(
        spark,
        tmp_path,
        documents=document_rows(examples),
        labels=labels,
        benchmark=[("", question)],
    )
    dirty_text = f"{long_text} {'zurk vrash ' * 5}{question} password=madeup12345"
    rows = [
        (1, None),
        (2, ""),
        (3, "twice here"),
        (3, "twice here"),
        (None, "no id"),
        (4, long_text),
        (5, dirty_text),
    ]
    docs = literal_table(
        spark, [(*row, None, None, None) for row in rows], DOCUMENTS.schema
    )
    output_rows = stage(spark, with_clashing_columns(docs), input_dir).collect()
    assert preserves_clashing_columns(
        output_rows, but="use_no" if name == "mixing" else None
    )

    actual = Counter((row.doc_id, row.text) for row in output_rows)
    expected = {
        "toxicity": rows[:-1],
        "near_duplicates": [rows[0], *rows[3:-1]],
        "decontamination": [
            *rows[:-1],
            (5, dirty_text.replace(question, REMOVAL_MARKER)),
        ],
        "secrets": [*rows[:-1], (5, dirty_text.replace("madeup12345", REDACTED))],
    }
    if name in expected:
        assert actual == Counter(expected[name])
    else:
        assert {doc_id for doc_id, _ in actual} == {3, None, 4, 5} and actual[
            3, "twice here"
        ] in (2, 4)
        n_words, n_mixed_words = (
            sum(len((text or "").split()) for _, text in records)
            for records in (rows, actual.elements())
        )
        assert n_mixed_words == pytest.approx(1.5 * n_words, abs=10)


def test_preserves_undeclared_columns_and_recovers_from_crash_after_rename(
    spark, tmp_path, monkeypatch
):
    input_dir = write_corpus(spark, tmp_path / "in")
    output_dir = str(tmp_path / "out")
    original_rename = files.rename
    licensed_df = make_documents(spark, "ab").selectExpr("*", "'open' AS license")
    licensed_df.write.mode("overwrite").parquet(f"{input_dir}/documents.parquet")

    def rename_and_crash(spark, path, new_path):
        original_rename(spark, path, new_path)
        if new_path.endswith("/only"):
            raise Stopped

    monkeypatch.setattr(files, "rename", rename_and_crash)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("only", lambda _spark, docs, _input_dir: docs)]
    )
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, input_dir, output_dir)
    assert sorted(
        corpus_pipeline.run(spark, input_dir, output_dir).collect()
    ) == sorted(licensed_df.collect())


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_dir = write_corpus(spark, tmp_path / "in", documents=document_rows("abc"))
    output_dir = str(tmp_path / "out")
    first_stage = ("first", lambda _spark, docs, _input_dir: docs.filter("doc_id > 0"))
    failing_stage = (
        "second",
        lambda _spark, docs, _input_dir: docs.filter(
            "assert_true(doc_id < 2, 'stop') IS NULL"
        ),
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, failing_stage])
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, input_dir, output_dir)

    completed_stage = ("first", lambda *_: pytest.fail("A finished stage ran again."))
    second_stage = (
        "second",
        lambda _spark, docs, _input_dir: docs.filter("doc_id < 2"),
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [completed_stage, second_stage])
    assert [
        row.text for row in corpus_pipeline.run(spark, input_dir, output_dir).collect()
    ] == ["b"]

    make_documents(spark, ["d"]).write.mode("append").parquet(
        f"{input_dir}/documents.parquet"
    )
    with pytest.raises(FileExistsError, match="not made from these inputs"):
        corpus_pipeline.run(spark, input_dir, output_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.benchmark_contamination,
        jobs.page_texts,
        jobs.repeated_passages,
        jobs.source_mix,
        jobs.toxicity_scores,
        jobs.token_counts,
        jobs.near_duplicate_classes,
        jobs.secret_findings,
        jobs.archived_captures,
        jobs.document_fingerprints,
        model_jobs.whitened_vectors,
        model_jobs.whitening_report,
        model_jobs.ranked_documents,
        model_jobs.language_model_fit,
        model_jobs.document_languages,
        corpus_pipeline.run,
    ],
    ids=lambda job: job.__name__,
)
def test_job_returns_no_rows_for_empty_tables(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
