"""Month-end snapshot jobs for opportunities and accounts: full rebuild, incremental refresh, reports.

The stored snapshot is Parquet partitioned by month end. The full job
replaces it whole; the incremental job stages its delta first, stamps
deletions on history, then replaces only the months after the mark, so a
second run in the same month changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quarterline.operators import snapshots as S
from quarterline.operators.joins import broadcast_checked
from quarterline.operators.snapshots import ACCOUNT, OPPORTUNITY, Entity
from quarterline.sources.sinks import run_dir, stage
from quarterline.sources.snapshot_store import StoredSnapshot
from quarterline.sources.tables import HUB, SATELLITE, Tables

DEFAULT_START = dt.date(2019, 8, 1)
DEFAULT_END = dt.date(2026, 12, 31)
DEFAULT_AS_OF = dt.date(2027, 1, 1)
DEFAULT_AT = "2026-06-30 23:59:59.999999"
FULL = S.SnapshotRange(DEFAULT_START, DEFAULT_END)


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def snapshot_table(spark: SparkSession, path: str, entity: Entity = OPPORTUNITY) -> StoredSnapshot:
    """The stored snapshot at ``path``, partitioned by month end."""
    return StoredSnapshot(spark, path, entity)


# -- steps of the full job ---------------------------------------------------

def localize_timestamps(spark: SparkSession, base: str) -> DataFrame:
    return S.localize_timestamps(_t(spark, base)[SATELLITE]).select(*OPPORTUNITY.satellite_columns)


def _versions(spark: SparkSession, base: str, rng: S.SnapshotRange = FULL) -> DataFrame:
    t = _t(spark, base)
    return S.satellite_versions(t[SATELLITE], t[HUB], rng.start, rng.end)


def satellite_versions(spark: SparkSession, base: str) -> DataFrame:
    return _versions(spark, base)


def latest_version_per_month(spark: SparkSession, base: str) -> DataFrame:
    return S.latest_per_period(_versions(spark, base))


def entity_lifespan(spark: SparkSession, base: str) -> DataFrame:
    return S.entity_lifespan(_versions(spark, base))


def entity_month_spine(spark: SparkSession, base: str) -> DataFrame:
    spine = S.entity_period_spine(S.entity_lifespan(_versions(spark, base)), FULL)
    return spine.select("opportunity_hashkey", "opportunity_id", "created_day", "dv_hard_deleted_date",
                        "fiscal_month_end_date", "fiscal_quarter_start_date", "fiscal_quarter_end_date",
                        "fiscal_month_start_date", "fiscal_month", "date_key", "fiscal_mo_end_ind")


def fill_month_ends(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return S.snapshot_full(t[SATELLITE], t[HUB], FULL)


# -- full rebuild ------------------------------------------------------------

def rebuild(spark: SparkSession, base: str, path: str, rng: S.SnapshotRange = FULL, fill: str = "column",
            carry_in: bool = False, entity: Entity = OPPORTUNITY, sat: DataFrame | None = None) -> DataFrame:
    """Rebuild the snapshot of ``entity`` for ``rng``, replace the stored table whole, and read it back."""
    t = _t(spark, base)
    snap = S.snapshot_full(t[entity.satellite] if sat is None else sat, t[entity.hub], rng, fill=fill, carry_in=carry_in, entity=entity,
                           gathered=True)
    table = snapshot_table(spark, path, entity)
    table.replace_all(snap, gathered=True)
    return table.read()


def snapshot_full_rebuild(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    return rebuild(spark, base, path or run_dir(spark, "snapshot"))


def account_snapshot_rebuild(spark: SparkSession, base: str, path: str | None = None, rng: S.SnapshotRange = FULL) -> DataFrame:
    """The month-end snapshot of CRM accounts: segment, geography, type and owner as they stood."""
    return rebuild(spark, base, path or run_dir(spark, "account_snapshot"), rng, entity=ACCOUNT)


def snapshot_full_carry_in(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    return rebuild(spark, base, path or run_dir(spark, "snapshot"), carry_in=True)


def snapshot_full_row_fill(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    return rebuild(spark, base, path or run_dir(spark, "snapshot"), fill="row")


# -- incremental refresh -----------------------------------------------------

def incremental_window(spark: SparkSession, base: str, path: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Satellite rows loaded after the stored snapshot's mark, up to the last closed month end."""
    snap = snapshot_table(spark, path).read()
    return S.incremental_window(snap, _t(spark, base)[SATELLITE], as_of).select(*OPPORTUNITY.satellite_columns)


def snapshot_delta(spark: SparkSession, base: str, path: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, base)
    return S.snapshot_delta(snapshot_table(spark, path).read(), t[SATELLITE], t[HUB], as_of)


def staged_delta(spark: SparkSession, base: str, path: str, as_of: dt.date = DEFAULT_AS_OF,
                 sat: DataFrame | None = None, fill: str = "column", entity: Entity = OPPORTUNITY) -> DataFrame:
    """The delta written to its own folder and read back, before the stored table changes."""
    t = _t(spark, base)
    sat = t[entity.satellite] if sat is None else sat
    delta = S.snapshot_delta(snapshot_table(spark, path, entity).read(), sat, t[entity.hub], as_of, fill=fill, entity=entity)
    return stage(delta, run_dir(spark, "snapshot_delta"))


def publish_delta(spark: SparkSession, path: str, delta: DataFrame, entity: Entity = OPPORTUNITY) -> DataFrame:
    """Replace the months holding new delta rows; seed month and history untouched."""
    table = snapshot_table(spark, path, entity)
    table.publish(S.published_rows(delta))
    return table.read()


def backfill_deletes(spark: SparkSession, path: str, delta: DataFrame, entity: Entity = OPPORTUNITY) -> DataFrame:
    """Stamp each key's latest real delete date from the delta on all its stored rows, without writing them again."""
    table = snapshot_table(spark, path, entity)
    table.stamp(S.delta_deletes(delta, entity), S.high_water_mark(table.read()))
    return table.read()


def refresh(spark: SparkSession, base: str, path: str, as_of: dt.date = DEFAULT_AS_OF,
            sat: DataFrame | None = None, fill: str = "column", entity: Entity = OPPORTUNITY) -> DataFrame:
    """Monthly incremental refresh of the stored snapshot at ``path``, filled as it was built.

    Order matters for repeatability: the delta is staged before anything is
    written, deletions are stamped on history next, and the new months are
    published last, which moves the mark.
    """
    delta = staged_delta(spark, base, path, as_of, sat, fill, entity)
    backfill_deletes(spark, path, delta, entity)
    return publish_delta(spark, path, delta, entity)


def repair_late_versions(spark: SparkSession, base: str, path: str, rng: S.SnapshotRange = FULL,
                         entity: Entity = OPPORTUNITY) -> DataFrame:
    """Replace the stored rows of every entity with late versions by what a full rebuild has for it.

    Only these entities are rebuilt, and only months in which they change are
    written. All other rows stay as stored. A second run changes nothing.
    """
    t = _t(spark, base)
    sat = t[entity.satellite]
    keys = stage(S.late_entities(sat, rng.end, entity=entity), run_dir(spark, "late_entities"))
    rows = stage(S.snapshot_full(sat.join(keys, entity.key, "left_semi"), t[entity.hub], rng, entity=entity, gathered=True),
                 run_dir(spark, "late_rows"))
    table = snapshot_table(spark, path, entity)
    table.replace_entities(keys, rows, rng.end)
    return table.read()


# -- point in time and reports -----------------------------------------------

def opportunity_state_as_of(spark: SparkSession, base: str, at: str = DEFAULT_AT) -> DataFrame:
    t = _t(spark, base)
    return S.state_as_of(t[SATELLITE], t[HUB], at)


def snapshot_of(spark: SparkSession, base: str, path: str | None = None, rng: S.SnapshotRange = FULL,
                entity: Entity = OPPORTUNITY) -> DataFrame:
    """The snapshot stored at ``path``, or one computed from the vault tables."""
    if path:
        return snapshot_table(spark, path, entity).read()
    t = _t(spark, base)
    return S.snapshot_full(t[entity.satellite], t[entity.hub], rng, entity=entity)


def month_end_forecast_by_stage(spark: SparkSession, base: str, path: str | None = None,
        rng: S.SnapshotRange = FULL) -> DataFrame:
    """Forecast by stage from the stored snapshot at ``path`` (or a fresh rebuild)."""
    return S.month_end_forecast_by_stage(snapshot_of(spark, base, path, rng))


def stage_moves_month_over_month(spark: SparkSession, base: str, path: str | None = None,
        rng: S.SnapshotRange = FULL) -> DataFrame:
    """Stage moves between consecutive month ends of the stored snapshot (or a fresh rebuild)."""
    return S.stage_moves(snapshot_of(spark, base, path, rng))


def stage_conversion(spark: SparkSession, base: str, path: str | None = None,
        rng: S.SnapshotRange = FULL) -> DataFrame:
    """Three-month win rate of open opportunities by month end and stage, from the stored snapshot."""
    return S.stage_conversion(snapshot_of(spark, base, path, rng))


def quarter_end_pipeline(spark: SparkSession, base: str, path: str | None = None,
        rng: S.SnapshotRange = FULL) -> DataFrame:
    """Opportunities and forecast per fiscal quarter end and stage, against the previous quarter end."""
    return S.quarter_end_pipeline(snapshot_of(spark, base, path, rng))



def forecast_accuracy(spark: SparkSession, base: str, path: str | None = None,
        rng: S.SnapshotRange = FULL) -> DataFrame:
    """Forecast at the first month end of each fiscal quarter against the value won by its last, per owner."""
    return S.forecast_accuracy(snapshot_of(spark, base, path, rng), rng)


def snapshot_drift_audit(spark: SparkSession, base: str, path: str, rng: S.SnapshotRange = FULL) -> DataFrame:
    """Differences between the stored snapshot at ``path`` and a rebuild, to decide when a rebuild is due.

    Entities that differ at all are found by prints of their rows; only these are
    then compared column by column.
    """
    t = _t(spark, base)
    stored, sat = snapshot_table(spark, path).read(), t[SATELLITE]
    found = stage(S.drifted_entities(stored, S.snapshot_full(sat, t[HUB], rng)), run_dir(spark, "drifted_entities"))

    def drifted(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_entity", S.key_print()).join(broadcast_checked(found), "_entity", "left_semi").drop("_entity")

    return S.snapshot_drift(drifted(stored), S.snapshot_full(drifted(sat), t[HUB], rng))
