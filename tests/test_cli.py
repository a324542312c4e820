import pytest

from holdfast import cli


@pytest.fixture
def run(spark, tiny_dir, tmp_path, configure):
    configure("spark.holdfast.output.dir", str(tmp_path))
    return lambda *args: cli.main(
        [*args, "--data", tiny_dir, "--output", str(tmp_path)]
    )


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_prints_and_publishes_result(spark, run, tmp_path, capsys):
    run("run", "class_weights")
    assert "prior_log_odds" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/results/class_weights/v*/rows").count() == 2


def test_data_errors_exit_with_message(run):
    with pytest.raises(SystemExit, match="break constraints"):
        run("run", "constraint_check", "--strict")
    with pytest.raises(SystemExit, match="No trial log"):
        run("train", "--tuned")
