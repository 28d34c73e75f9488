"""Tests for physical plan properties that determine scalability on a large cluster."""

import re

import pytest

from reckonry import plans
from reckonry.operators import entities, schedules
from reckonry.sources.raw import RawTables


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def as_if_large(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.maxMetadataStringLength", 10_000)
    setting("spark.sql.debug.maxToStringFields", 1_000)


@pytest.fixture
def plan(spark, awkward_dir):
    return lambda name: get_executed_plan(plans.get_report(name)(spark, awkward_dir))


@pytest.mark.parametrize(
    "name",
    """reconciliation_pairs customer_features loan_book_as_known roll_rates offset_continuity
    sequence_audit partner_record_changes app_customer_profile hop_counts portfolio_daily
    """.split(),
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(plan, name):
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan(name))


def test_delivery_checks_do_not_read_payloads(plan):
    for name in ("offset_continuity", "source_freshness", "lateness_profile"):
        assert "payload" not in plan(name)


def test_plan_pushes_down_topic_filter_and_deduplicates_before_each_shuffle(plan):
    plan_text = plan("loan_milestones")
    assert "EqualTo(topic,lending.loan.events)" in plan_text
    assert len(re.findall("WindowGroupLimit.*Partial", plan_text)) == 2


@pytest.mark.parametrize(
    "name",
    ["collections_daily", "npa_spells", "portfolio_at_risk", "customer_loan_summary"],
)
def test_schedule_is_parsed_once(spark, awkward_dir, plan, name):
    loans_df = entities.current_state(
        entities.LOAN, RawTables.in_folder(spark, awkward_dir).events()
    )
    baseline_plan = get_executed_plan(schedules.installments(loans_df))
    assert plan(name).count("from_json") == baseline_plan.count("from_json")


def test_all_snapshots_are_diffed_with_one_shuffle_and_one_sort(plan):
    plan_text = plan("partner_snapshot_as_of")
    assert (
        plan_text.count("Exchange hashpartitioning"),
        plan_text.count("- Sort "),
    ) == (1, 1)
