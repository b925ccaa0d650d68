from datetime import date

import pytest

from tests.builders import rows, make_snapshot
from viewtide import cli
from viewtide.functions.dates import Period


def test_options_are_derived_from_job_parameters():
    parse = cli.build_parser().parse_args
    args = parse("migrate_snapshots data --apply --channels a b --limit 3".split())
    assert (args.apply, args.overwrite, args.channels, args.limit) == (
        True,
        False,
        ["a", "b"],
        3,
    )
    assert parse("new_arrivals data --today 2027-01-02".split()).today == date(
        2027, 1, 2
    )
    assert parse("quiz_answer_key data --questions a:b:2 :4".split()).questions == [
        ("a:b", 2),
        ("", 4),
    ]
    assert parse(
        "period_slice data --period 2027-01-01..2027-12-31".split()
    ).period == Period.of_year(2027)


def test_streaming_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["stream_latest_gains", "data"])
    assert "--output-dir" in capsys.readouterr().err


def test_help_lists_job_descriptions():
    assert "flagging coverage under 80%." in " ".join(
        cli.build_parser().format_help().split()
    )


def test_save_option_writes_result_as_parquet(spark, tables, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    data_dir = tables(
        video_snapshots=[
            make_snapshot("a", "20270101", 1),
            make_snapshot("a", "20270105", 9),
        ]
    )
    cli.main(
        ["period_gains", data_dir, "--window", "2027-01-01..2027-01-31", "--save", out]
    )
    assert rows(spark.read.parquet(out), "video_id", "views_gained") == [("a", 8)]
