from datetime import datetime
from fractions import Fraction

import pytest

from almoner.cli import build_parser, main
from almoner.jobs import find_jobs
from tests.support import request_log, sorted_tuples


def test_every_job_is_listed_in_help_and_has_a_docstring():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in find_jobs().items())


def test_options_are_parsed_to_job_parameter_types():
    def parse_args(*args):
        return build_parser().parse_args([*args, "--data-dir", "anywhere"])

    assert parse_args("past_events", "--as-of", "2024-02-03 10:00").as_of == datetime(
        2024, 2, 3, 10
    )
    assert (
        abs(parse_args("upcoming_events").as_of - datetime.now()).total_seconds() < 60
    )
    assert parse_args("campaign_state", "--campaign-id", "7").campaign_id == 7
    assert parse_args(
        "similar_campaigns", "--min-jaccard", "0.4"
    ).min_jaccard == Fraction(2, 5)
    assert (
        parse_args(
            "donor_annual_statements", "--year", "2024", "--output-dir", "elsewhere"
        ).year
        == 2024
    )
    with pytest.raises(SystemExit):
        parse_args("add_donations")


def test_write_is_visible_to_subsequent_query(spark, export, output, tmp_path, capsys):
    log = request_log(
        ("add_donation", {"donor_id": 1, "amount": "12.5"}),
        ("add_donation", {"amount": "ten"}),
    )
    args = [
        "add_donations",
        "--data-dir",
        export(donors=[(1, "Ann")], requests=log),
        "--output-dir",
        output,
    ]
    with pytest.raises(SystemExit, match="bad_value"):
        main([*args, "--strict"])
    main(args)
    assert "accepted" in capsys.readouterr().out

    result_dir = str(tmp_path / "result")
    main(
        [
            "sql",
            "--data-dir",
            output,
            "--query",
            "SELECT * FROM Q5",
            "--result-dir",
            result_dir,
        ]
    )
    assert sorted_tuples(spark.read.parquet(result_dir)) == [("Ann", 12.5)]
