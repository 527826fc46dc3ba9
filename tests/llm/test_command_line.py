"""Tests for running the corpus jobs through the CLI."""

from collections import Counter

import pandas as pd
import pytest

from tests.llm.made_up import document_rows, write_corpus
from tillworth.cli import build_parser, jobs, main
from tillworth.llm.__main__ import CORPUS


def _run(job, input_path, output, *options):
    return main(
        [job, "--input", input_path, "--output", str(output), "--show", "0", *options],
        CORPUS,
    )


@pytest.mark.parametrize("job", jobs(CORPUS))
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser(CORPUS).parse_args([job, "--help"])
    assert "--input" in capsys.readouterr().out


def test_source_mix_respects_weights_option(spark, tmp_path):
    rows = [
        *document_rows(["a b c d"] * 5, "books"),
        *document_rows(["e f g h"] * 5, "web"),
    ]
    input_dir = write_corpus(spark, tmp_path / "in", documents=rows)
    assert (
        _run(
            "source_mix",
            input_dir,
            tmp_path / "out",
            "--weights",
            '{"books": 3, "web": 1}',
            "--volume",
            "1",
        )
        == 0
    )
    sampled_tokens = (
        pd.read_parquet(tmp_path / "out" / "source_mix").groupby("source").taken.sum()
    )
    assert sampled_tokens.to_dict() == {"books": 30, "web": 10}


def test_saved_model_scores_unlabelled_documents_consistently_with_fit_report(
    spark, small_corpus, tmp_path
):
    assert _run("toxicity_model_fit", small_corpus, tmp_path / "fit") == 0
    model_path = str(tmp_path / "fit" / "toxicity_model.json")
    assert (
        _run(
            "toxicity_scores",
            f"{small_corpus}/documents.parquet",
            tmp_path / "use",
            "--model",
            model_path,
        )
        == 0
    )
    scores = pd.read_parquet(tmp_path / "use" / "toxicity_scores")
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{small_corpus}/labels.parquet")
    )
    reported = (
        pd.read_parquet(tmp_path / "fit" / "held_out_counts")
        .set_index(["toxic", "predicted"])
        .n_documents
    )
    assert len(held_out) and reported.to_dict() == Counter(
        zip(held_out.toxic, held_out.predicted, strict=True)
    )


def test_saved_whitening_model_projects_new_vectors_into_same_space(
    spark, small_corpus, tmp_path
):
    assert (
        _run("whitened_vectors", small_corpus, tmp_path / "fit", "--components", "4")
        == 0
    )
    first_row = pd.read_parquet(f"{small_corpus}/embeddings.parquet").iloc[0]
    input_dir = write_corpus(
        spark, tmp_path / "in", embeddings=[(7, first_row.embedding.tolist())]
    )
    assert (
        _run(
            "whitened_vectors",
            input_dir,
            tmp_path / "use",
            "--model",
            str(tmp_path / "fit" / "whitening.json"),
        )
        == 0
    )
    fitted, applied = (
        pd.read_parquet(tmp_path / run / "whitened_vectors").set_index("vec_id")
        for run in ("fit", "use")
    )
    assert len(applied.whitened[7]) == 4 and applied.whitened[7] == pytest.approx(
        fitted.whitened[first_row.vec_id]
    )


def test_saved_index_is_searchable_without_source_documents(spark, tmp_path):
    input_dir = write_corpus(
        spark,
        tmp_path / "in",
        documents=document_rows(["green tea", "black tea", "black ink", ""]),
    )
    assert _run("search_index", input_dir, tmp_path / "built") == 0
    query_dir = write_corpus(spark, tmp_path / "asked", benchmark=[("q", "Black tea?")])
    index_dir = tmp_path / "built"
    assert (
        _run(
            "ranked_documents",
            query_dir,
            tmp_path / "use",
            "--index",
            str(index_dir / "lexical_index"),
            "--top",
            "2",
        )
        == 0
    )
    assert pd.read_parquet(tmp_path / "use" / "ranked_documents").sort_values(
        "rank"
    ).doc_id.tolist() == [1, 0]


def test_missing_model_prints_error_and_exits_nonzero(
    spark, small_corpus, tmp_path, capsys
):
    assert (
        _run(
            "toxicity_scores",
            small_corpus,
            tmp_path,
            "--model",
            str(tmp_path / "none.json"),
        )
        == 1
    )
    assert "no toxicity model" in capsys.readouterr().err
