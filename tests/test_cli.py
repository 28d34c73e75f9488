"""End-to-end CLI tests of the daily pipeline, from landed files to published tables."""

import pytest

from reckonry.cli import main
from reckonry.errors import CheckFailed
from reckonry.sources.topics import UNITS
from tests import builders
from tests.builders import event, installment, line, make_loan_state, values


def test_daily_pipeline_runs_end_to_end(spark, lake, tmp_path):
    landing = tmp_path / "landing"
    raw = builders.write_tables(
        tmp_path / "raw", partner_roster=builders.make_roster("V1")
    )
    payment_data = {"amount_paise": 1000, "payment_ref": "T1"}
    state = make_loan_state(installment("2025-06-01"))
    loan_event = event("L1", 1, "2025-06-30 07:00", data=payment_data, state=state)
    builders.land_events(landing, "2025-06-30", "a.parquet", [loan_event])
    builders.land_partner_file(
        landing, "V1", "2025-06-30", [line("T1", on="2025-06-30")]
    )
    settlement = {"settlement_id": "S1", "amount": "1", "settled_on": "2025-06-30"}
    builders.land_gateway_page(landing, "2025-06-30 20:00", "page_1.json", [settlement])

    def run_cli(command: str) -> None:
        args = [
            arg.format(raw=raw, landing=landing, day="2025-06-30")
            for arg in command.split()
        ]
        main([*args, "--lake", lake.root])

    for command in ("load-events --landing {landing} --run-date {day}", "cycle"):
        with pytest.raises(CheckFailed, match="stopped arriving: 3 findings"):
            run_cli(command + " --raw {raw} --now {day}T07:00")
    for command in (
        "load-legacy --raw {raw}",
        "load-partners --raw {raw} --landing {landing} --run-date {day}",
        "load-gateway --raw {raw} --landing {landing} --run-date {day}",
        "load-fee-sheet --landing {landing}",
        "build-finance --raw {raw} --run-date {day}",
        "build-lending --raw {raw} --run-date {day}",
        "audit-loads --raw {raw} --now {day}T23:00 --code-version abc123",
        "check-tables --run-date {day}",
        "close-books --now 2025-07-03T00:00",
        "map-fields --fields state.share_bps=integer,data.note=text",
        "prune --run-date {day} --years funnel_daily=2",
        "rebuild --raw {raw} --into {raw}-rebuilt",
    ):
        run_cli(command)

    results = values(lake["reconciliation_items"].read(), "result")
    assert results == ["MATCHED_EXACT", "MATCHED_EXACT", "MISSING_INTERNALLY"]
    assert values(lake["loan_daily"].read(), "dpd") == [30]
    assert values(lake["closed_movements"].read(), "amount_paise") == [1000]
    assert values(lake["run_manifest"].read(), "input_rows", "code_version") == [
        (1, "abc123")
    ]
    assert set(values(lake["quality_report"].read(), "status")) == {"PASS"}


def test_report_uses_requested_run_date(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "out")
    command = "report --name funnel_daily --run-date 2025-05-31".split()
    main([*command, "--raw", awkward_dir, "--out", output_path])
    assert set(values(spark.read.parquet(output_path), "measured_on")) == {
        builders.day("2025-05-31")
    }


def test_stream_processes_backlog_for_all_units_and_terminates(lake, tmp_path):
    for unit in UNITS:
        builders.write_table(
            tmp_path / "in" / unit / "1.parquet", f"{unit}_events", [event("E1")]
        )
    main(
        [
            "stream",
            "--keep",
            "latest-state",
            "--landing",
            f"{tmp_path}/in",
            "--lake",
            lake.root,
        ]
    )
    assert values(lake["latest_state"].read(), "business_unit") == sorted(UNITS)


def test_daily_command_requires_run_date(capsys):
    with pytest.raises(SystemExit):
        main(["build-finance", "--lake", "somewhere", "--raw", "elsewhere"])
    assert "--run-date" in capsys.readouterr().err
