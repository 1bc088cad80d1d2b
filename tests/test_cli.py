"""Tests for the command-line interface."""

import tomllib

import pytest

from notchwork import cli


def test_runs_job_with_settings_file_and_writes_result(spark, small_data, tmp_path):
    settings_path = tmp_path / "job.toml"
    result_path = str(tmp_path / "result")
    settings_path.write_text("n = 1")
    cli.main(
        [
            "topic_top_keywords",
            small_data,
            "--settings",
            str(settings_path),
            "--result",
            result_path,
        ]
    )
    assert {row["rank"] for row in spark.read.parquet(result_path).collect()} == {1}


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["latest_rating", "data", "--output", "out"], "has no setting output"),
        (["pretrained_sentiment_inference", "data"], "model_folder"),
    ],
)
def test_reports_invalid_arguments_before_spark_starts(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err
