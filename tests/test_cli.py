"""Tests for the command-line interface."""

import pytest

from flowlens.catalog import all_jobs
from flowlens.cli import main
from tests.support import read_csv_rows


def test_list_shows_every_job_with_options_and_description(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert len(listing.splitlines()) == 2 * len(all_jobs())
    assert "top_entry_points year=2023 k=10\n    List a year's busiest" in listing


@pytest.mark.usefixtures("spark")
def test_run_passes_options_and_saves_the_result(small_dir, tmp_path):
    main(
        [
            "run",
            "top_entry_points",
            small_dir,
            "year=2021",
            "k=2",
            "--csv",
            str(tmp_path),
        ]
    )
    assert sorted(row["rank"] for row in read_csv_rows(tmp_path)) == ["1", "2"]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["nothing", "data"], "unknown job nothing"),
        (["gender_split", "data", "k=2"], "has no option k"),
        (["gender_split", "data", "2021"], "expected name=value"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert complaint in capsys.readouterr().err
