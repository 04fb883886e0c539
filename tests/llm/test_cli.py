"""Tests for the text-processing CLI commands, run on the shared Spark session."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pagetide.llm import cli
from pagetide.llm.tokens import default_tokenizer_path
from tests.llm.corpus import make_prose, write_corpus


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    """Provide a function that runs a CLI command on tables under ``tmp_path`` and returns the rows written."""
    monkeypatch.setattr(cli, "cluster_session", lambda name: spark)

    def run_command(command_line: str) -> list[dict] | None:
        command, source, target, *options = command_line.split()
        cli.main([command, str(tmp_path / source), str(tmp_path / target), *options])
        return (
            pq.read_table(tmp_path / target).to_pylist()
            if (tmp_path / target).is_dir()
            else None
        )

    return run_command


def test_end_to_end_pipeline_produces_tokens_that_decode_to_clean_texts(run, tmp_path):
    # The navigation menu and the credential are synthetic test data.
    texts = [
        (1, f"Home | News | Sport\n{make_prose(1)}", "a"),
        (2, make_prose(1), "a"),
        (3, "Too short.", "a"),
    ]
    write_corpus(
        tmp_path,
        [
            *texts,
            (4, f"Set token=made-up-for-tests here. {make_prose(4)}", "b"),
            (5, make_prose(5), "c"),
        ],
    )
    run("clean documents.parquet cleaned")
    run("deduplicate cleaned distinct --threshold 0.8")
    assert all(
        row["n_chars"] == len(row["text"]) for row in run("redact distinct redacted")
    )
    run("mix redacted mixed --weights a=1 b=1 --volume 2")
    sequences = run("pack mixed sequences --tokens 1024 --end-id 50256")

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    pieces = [
        ids
        for row in sequences
        for ids in np.split(np.frombuffer(row["token_ids"], "<u4"), row["offsets"][1:])
    ]
    expected = [make_prose(1), f"Set token=[REDACTED] here. {make_prose(4)}"] * 2
    assert sorted(tokenizer.decode(ids.tolist()) for ids in pieces) == sorted(expected)


def test_trained_model_is_saved_and_reused_for_filtering(run, tmp_path):
    # The low-quality texts are synthetic test data.
    texts = [
        (n, make_prose(n) if n % 2 else make_prose(n).replace(" ", " | "))
        for n in range(40)
    ]
    write_corpus(tmp_path, texts, labels=[(n, n % 2, 0) for n in range(30)])
    run(
        f"learn-quality documents.parquet rules.json --labels {tmp_path}/labels.parquet"
    )
    high_quality_rows = run(
        f"score documents.parquet good --model {tmp_path}/rules.json --min-score 0.5"
    )
    assert sorted(row["doc_id"] for row in high_quality_rows) == list(range(1, 40, 2))


@pytest.mark.parametrize(
    "line, column, expected",
    [
        ("extract pages.parquet", "text", "Made up."),
        (
            "licenses documents.parquet",
            "licenses",
            [dict(label="mit", start=0, is_name=True, coverage=1.0)],
        ),
        ("group documents.parquet", "component_id", 7),
        ("fingerprint documents.parquet", "doc_id", 7),
        ("chat conversations.parquet", "text", "<|user|>\nMade up.</s>\n"),
    ],
)
def test_command_writes_operator_output(run, tmp_path, line, column, expected):
    # The page and the chat turn are synthetic test data.
    pages = [(1, "https://example.org/", "<nav>Home</nav><p>Made up.")]
    turns = [(1, 0, "user", "Made up.")]
    write_corpus(tmp_path, [(7, "MIT License")], pages=pages, conversations=turns)
    assert [row[column] for row in run(f"{line} result")] == [expected]


@pytest.mark.parametrize(
    "line, message",
    [
        ("clean documents.parquet labels.parquet", "exists already"),
        ("score documents.parquet result --model missing.json", "no model"),
        ("group documents.parquet result --threshold 2", "at most 1"),
        ("mix documents.parquet result --weights web=-1", "invalid source_weight"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    run, tmp_path, capsys, line, message
):
    write_corpus(tmp_path)
    with pytest.raises(SystemExit):
        run(line)
    assert message in capsys.readouterr().err
