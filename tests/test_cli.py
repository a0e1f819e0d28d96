import pytest

from tablecontext.cli import jobs, main


def test_job_accepts_options_and_writes_output(spark, tiny, tmp_path):
    main(
        [
            "worst_misses",
            "--tables",
            tiny,
            "--k",
            "2",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert {
        row.place for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {1, 2}


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(jobs()) <= set(help_tokens)
