"""The 15-minute cycle: load new events into history, current state, movements and app profiles.

Rows are selected by load time, never by event time, so late-arriving events are not dropped. The
checkpoint is committed last, so the next run reprocesses an interrupted one.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from reckonry.alerts import alert_on
from reckonry.functions.business_days import to_business_date
from reckonry.jobs import cleaning
from reckonry.operators import customers, delivery
from reckonry.operators.entities import ENTITIES, LOAN, ORDER, POLICY, PROFILE, Entity
from reckonry.operators.groups import KeySet, union_by_name
from reckonry.session import run_concurrently
from reckonry.sources.raw import RawTables, union_business_units, repartition_small_scan
from reckonry.sources.topics import UNITS
from reckonry.storage.folders import Folder
from reckonry.storage.lake import Lake
from reckonry.storage.scratch import materialize

WATERMARK_OVERLAP = timedelta(minutes=30)

_ACCOUNT_ENTITIES = (LOAN, POLICY, ORDER)


def run_cycle(lake: Lake, raw: RawTables, until: datetime) -> None:
    """Process all events loaded up to ``until`` and export the app profiles they changed.

    Events are read from the lake's own raw tables if they exist, and otherwise from ``raw``.
    """
    freshness_table = lake["source_freshness"]
    checkpoint = freshness_table.notes
    if until.isoformat() < checkpoint.get("until", ""):
        return
    previous_freshness = freshness_table.read() if checkpoint else None
    batch = _read_new_messages(lake, raw, previous_freshness, until)

    non_loan_entities = [entity for entity in ENTITIES if entity is not LOAN]
    freshness_report, *_ = run_concurrently(
        lake.spark,
        partial(_compute_freshness, batch, previous_freshness, until),
        partial(cleaning.update_loans, lake, batch),
        partial(cleaning.merge_movements, lake, batch),
        *(
            partial(cleaning.upsert_state, lake, entity, batch)
            for entity in non_loan_entities
        ),
    )
    run_concurrently(
        lake.spark,
        partial(cleaning.replace_installments, lake, batch),
        lambda: _refresh_customers(lake, _get_affected_customers(lake, batch)),
    )

    batch_ids = {entity.table: lake[entity.table].batch for entity in _ACCOUNT_ENTITIES}
    freshness_table.overwrite(
        freshness_report, {"until": until.isoformat(), "batches": batch_ids}
    )
    alert_on(freshness_report.filter("status != 'PASS'"), "no recent events")


def get_pending_tables(lake: Lake) -> set[str]:
    """Return the account tables that a cycle has written but not yet checkpointed.

    Their superseded rows identify the previous owners that the next cycle must still refresh.
    """
    checkpointed = lake["source_freshness"].notes.get("batches", {})
    return {
        name for name, batch_id in checkpointed.items() if lake[name].batch != batch_id
    }


def _read_new_messages(
    lake: Lake, raw: RawTables, known: DataFrame | None, until: datetime
) -> DataFrame:
    """Read each business unit's rows since its watermark, with an overlap for late commits."""
    watermarks = (
        {}
        if known is None
        else dict(known.select("business_unit", "data_as_of").collect())
    )

    def read_unit(unit: str) -> DataFrame:
        since = (
            watermarks[unit] - WATERMARK_OVERLAP
            if watermarks.get(unit)
            else datetime.min
        )
        name = f"{unit}_events"
        table = lake[name]
        df = (
            table.read(lambda day: day >= to_business_date(since))
            if table.exists
            else raw[name]
        )
        return materialize(
            repartition_small_scan(delivery.filter_by_load_time(df, since, until))
        )

    batches = run_concurrently(
        lake.spark, *(partial(read_unit, unit) for unit in UNITS)
    )
    return union_business_units(dict(zip(UNITS, batches)))


def _compute_freshness(
    batch: DataFrame, known: DataFrame | None, until: datetime
) -> DataFrame:
    load_times = batch.select("business_unit", "_loaded_at", "kafka_ts")
    if known is not None:
        load_times = load_times.union(
            known.select("business_unit", "data_as_of", "newest_arrival")
        )
    return materialize(delivery.freshness(load_times, until))


def _get_affected_customers(lake: Lake, batch: DataFrame) -> KeySet:
    """Return current and previous owners of the batch's accounts, plus its profile customers."""
    owners = [
        batch.filter(PROFILE.topic.condition).selectExpr("aggregate_id AS customer_id")
    ]
    batch_keys = KeySet(batch.select("aggregate_id").distinct())
    for entity in _ACCOUNT_ENTITIES:
        versions = batch_keys.pick(lake[entity.table].read_unmerged(), entity.key)
        owners.append(versions.select("customer_id"))
    return KeySet(union_by_name(*owners).dropna().distinct())


def _get_accounts_by_owner(lake: Lake, entity: Entity, owners: KeySet) -> DataFrame:
    """Return the owners' current accounts, merging only the accounts they have ever owned."""
    table = lake[entity.table]
    candidate_keys = KeySet(owners.pick(table.read_unmerged()).select(entity.key))
    return owners.pick(table.read(keys=candidate_keys))


def _refresh_customers(lake: Lake, customer_keys: KeySet) -> None:
    profiles = lake[PROFILE.table].read(keys=customer_keys)
    loans, policies, orders = run_concurrently(
        lake.spark,
        *(
            partial(_get_accounts_by_owner, lake, entity, customer_keys)
            for entity in _ACCOUNT_ENTITIES
        ),
    )
    summaries = materialize(customers.build_loan_summary(loans))
    app_profiles = materialize(
        customers.app_profiles(profiles, summaries, policies, orders)
    )
    run_concurrently(
        lake.spark,
        partial(lake["customer_loan_summary"].replace_keys, summaries, customer_keys),
        partial(lake["app_customer_profile"].replace_keys, app_profiles, customer_keys),
        partial(export_changed_profiles, lake, app_profiles),
    )


def export_changed_profiles(lake: Lake, profiles: DataFrame) -> DataFrame:
    """Export the stored profiles that changed since their last push as JSON, and return them.

    Each push is written to its own staging folder, published atomically as ``push=N`` with one row
    per customer, and then recorded. If a run fails between publishing and recording, the next run
    records that push first, so that any later change is pushed after it.
    """
    pushed_table = lake["pushed_profiles"]
    export_folder = Folder(lake.spark, lake.path("exports/app_profiles"))
    push_id = pushed_table.notes.get("push", 0) + 1
    if export_folder.has(f"push={push_id}"):
        unrecorded = lake.spark.read.schema(profiles.schema).json(
            f"{export_folder.path}/push={push_id}"
        )
        pushed_table.upsert(unrecorded, {"push": push_id})
        push_id += 1
    if pushed_table.exists:
        last_push = pushed_table.read(
            keys=KeySet(profiles.select("customer_id"), is_stored=True)
        )
    else:
        last_push = profiles.filter("false")
    changed = materialize(customers.find_changed_profiles(profiles, last_push))
    staging_dir = export_folder.new_name("_attempt-")
    changed.write.json(f"{export_folder.path}/{staging_dir}", ignoreNullFields=False)
    export_folder.publish_own(staging_dir, f"push={push_id}")
    pushed_table.upsert(changed.drop("change_type"), {"push": push_id})
    return changed
