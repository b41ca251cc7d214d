"""End-to-end CLI tests, from input files to printed output. All reviews are synthetic."""

import json

import pytest

from aftertaste.cli import main


@pytest.fixture
def files(spark, tmp_path):
    business = {"business_id": "b", "state": "CA", "categories": "Thai, Restaurants"}
    reviews = [
        {"review_id": f"r{i}", "business_id": "b", "stars": stars, "text": text}
        for i, (stars, text) in enumerate([(5, "So fresh"), (1, "So cold")] * 10)
    ]
    contents = {
        "businesses": json.dumps(business),
        "reviews": "\n".join(map(json.dumps, reviews)),
        "positive-words": "fresh\n",
        "negative-words": "cold\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    return {name: f"--{name}={tmp_path / name}" for name in contents}


def read_stdout_without_spaces(capsys):
    return capsys.readouterr().out.replace(" ", "")


def test_list_prints_job_names(capsys):
    main(["list"])
    assert "text_length_report" in read_stdout_without_spaces(capsys)


def test_analyze(files, tmp_path, capsys):
    main(["analyze", *files.values(), f"--output={tmp_path / 'out'}"])
    assert (
        "|positive_common_count|NULL|NULL|fresh|NULL|10|"
        in read_stdout_without_spaces(capsys)
    )


def test_train_then_predict(files, tmp_path, capsys):
    model_arg = f"--model={tmp_path / 'model'}"
    main(["train", files["reviews"], model_arg])
    assert "|0|1.0|" in read_stdout_without_spaces(capsys)
    main(["predict", model_arg, "--text", "Fresh", "--text", "cold"])
    assert "|0|Fresh|1.0|\n|1|cold|0.0|" in read_stdout_without_spaces(capsys)


def test_run_saves_the_result(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "restaurant_selection_funnel",
            "--data",
            odd_dir,
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


def test_run_rejects_unsupported_job_option(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "review_topics", "--data", odd_dir, "--output", "anywhere"])
    assert "takes no output_dir" in capsys.readouterr().err
