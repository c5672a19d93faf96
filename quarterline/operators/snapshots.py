"""Month-end snapshots of a versioned entity, from a Data Vault hub and satellite.

The satellite holds one row per loaded version of an entity; the snapshot
holds one row per entity and month end while the entity is alive, taken from
the month's last version or, for a month without one, filled from earlier
months. The full job rebuilds every month of a range; the incremental job
seeds from the stored snapshot's last month and catches up the closed months
since. ``Entity`` tells which tables and columns an entity has.

Plan shape, with scale in mind:

* The satellite is read once per job. One aggregation by (key, load month)
  picks each month's last version as ``max(struct(order keys, values))`` and
  also keeps the per-month minima the lifespan needs, so both are
  pre-aggregated on the map side; the one entity with far more versions than
  the rest spreads over its months.
* Windows per entity over these few rows find its lifespan, the month of its
  next version and the values to fill with. Each version is then repeated for
  the months until the next one. So there is no join with a calendar or a
  list of months, and no window over the filled rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions.fiscal import OPEN_END, FiscalCalendar, date_key
from quarterline.operators.calendar import previous_month_end

MONTH = "fiscal_month_end_date"
LOCAL_TZ = "America/Los_Angeles"

# Times stored in UTC wall-clock that reports show in local time.
LOCALIZED = ("created_date", "last_modified_date", "system_modstamp")

PERIOD_COLUMNS = ["fiscal_quarter_start_date", "fiscal_quarter_end_date", "fiscal_month_start_date",
                  MONTH, "date_key", "fiscal_month", "fiscal_mo_end_ind"]

# Version order: latest load, then latest system stamp, then latest change.
VERSION_ORDER = ["load_date", "system_modstamp", "last_modified_date"]


@dataclass(frozen=True)
class Entity:
    """An entity of the vault: ``name`` gives its tables and keys, ``attributes`` the columns that its snapshot keeps, with their types."""

    name: str
    attributes: dict[str, str]
    # Satellite columns after the key and the times, in stored order; by default the attributes.
    details: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.name}_hashkey"

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def hub(self) -> str:
        return f"{self.name}_hub"

    @property
    def satellite(self) -> str:
        return f"{self.name}_sat"

    @property
    def satellite_columns(self) -> list[str]:
        return [self.key, "load_date", "dv_hard_deleted_date", "created_date", "last_modified_date", "system_modstamp",
                *(self.details or self.attributes)]

    @property
    def version_columns(self) -> list[str]:
        return [self.key, self.id, "load_date", "load_day", "load_month_end", "created_date", "created_day", "created_month_end",
                "last_modified_date", "system_modstamp", "dv_hard_deleted_day", "deleted_month_end", *(self.details or self.attributes)]

    @property
    def filled(self) -> dict[str, str]:
        """Snapshot column -> version column, for the columns filled from earlier months."""
        return {"load_date_timestamp": "load_date", "last_modified_timestamp": "last_modified_date", "system_modstamp": "system_modstamp",
                **{c: c for c in self.attributes}}

    @property
    def snapshot_columns(self) -> list[str]:
        return [self.key, self.id, "created_date", "dv_hard_deleted_date", *PERIOD_COLUMNS, *self.filled, "rowtype"]

    @property
    def snapshot_schema(self) -> str:
        """Types of the stored snapshot, which an empty one can't tell by itself."""
        types = {"date_key": "int", "fiscal_month": "string", "fiscal_mo_end_ind": "string", "rowtype": "string", self.key: "string",
                 self.id: "string", "load_date_timestamp": "timestamp_ntz", "last_modified_timestamp": "timestamp_ntz",
                 "system_modstamp": "timestamp_ntz", **self.attributes}
        return ", ".join(f"{c} {types.get(c, 'date')}" for c in self.snapshot_columns)


_INFLUENCED = {f"influenced_value_{by}": "decimal(18,2)" for by in ("customer_success", "marketing", "partner", "sdr")}
OPPORTUNITY = Entity(
    "opportunity",
    {"name": "string", "sourced_by": "string", "stage_name": "string", "type": "string", "lead_source": "string", "close_date": "date",
     "forecast_sales_acv": "decimal(18,2)", "influenced_by": "string", **_INFLUENCED, "account_id": "string", "owner_id": "string"},
    details=("close_date", "name", "sourced_by", "stage_name", "type", "lead_source", "influenced_by", "account_id", "owner_id",
             "forecast_sales_acv", *_INFLUENCED, "is_deleted", "dv_hard_deleted"))
ACCOUNT = Entity("account", dict.fromkeys(["name", "industry", "account_geo", "account_segment", "type", "owner_id"], "string"))

# The opportunity reports below read these columns.
KEY = OPPORTUNITY.key


@dataclass(frozen=True)
class SnapshotRange:
    """Month ends ``start <= M <= end`` covered by a snapshot."""

    start: dt.date
    end: dt.date

    @property
    def first_month_start(self) -> dt.date:
        return self.start.replace(day=1)

    @property
    def last_month_start(self) -> dt.date:
        m = self.end.replace(day=1)
        if previous_month_end(self.end + dt.timedelta(days=1)) == self.end:
            return m
        return previous_month_end(m).replace(day=1)


def ts_literal(d: dt.date) -> Column:
    """Midnight of ``d`` as a zone-free timestamp literal."""
    return F.lit(d.isoformat() + " 00:00:00").cast("timestamp_ntz")


def localize_timestamps(sat: DataFrame, cols=LOCALIZED, src: str = "UTC", dst: str = LOCAL_TZ) -> DataFrame:
    """Replace UTC wall-clock times in ``cols`` by the same instants in ``dst`` wall-clock time."""
    return sat.withColumns({c: F.convert_timezone(F.lit(src), F.lit(dst), F.col(c)) for c in cols})


def _month_in(day: Column, start: dt.date, end: dt.date) -> Column:
    return F.when(day.between(F.lit(start), F.lit(end)), F.last_day(day))


def satellite_versions(sat: DataFrame, hub: DataFrame, start: dt.date, end: dt.date, entity: Entity = OPPORTUNITY) -> DataFrame:
    """Versions loaded on or before ``end``, localized, with business id and months.

    The load filter compares the raw load time, so it reaches the Parquet scan.
    """
    s = sat.filter(F.col("load_date") < ts_literal(end + dt.timedelta(days=1)))
    s = localize_timestamps(s)
    # Versions are wide and the hub is narrow: hashing the hub's rows spares sorting the versions for the join, which would spill,
    # and leaves them together by entity for all that follows.
    s = s.join(hub.select(entity.key, F.col("id").alias(entity.id)).hint("shuffle_hash"), entity.key, "left")
    load_day = F.to_date("load_date")
    del_day = F.to_date("dv_hard_deleted_date")
    created_day = F.to_date("created_date")
    s = s.withColumns({
        "load_day": load_day,
        "load_month_end": _month_in(load_day, start, end),
        "created_day": created_day,
        "created_month_end": F.last_day(created_day),
        "dv_hard_deleted_day": del_day,
        "deleted_month_end": F.when(del_day == F.lit(OPEN_END), F.lit(OPEN_END))
                              .otherwise(_month_in(del_day, start, end)),
    })
    return s.select(*entity.version_columns)


def _version_struct(cols: list[str]) -> Column:
    rest = [c for c in cols if c not in VERSION_ORDER]
    return F.struct(*VERSION_ORDER, *rest)


def version_months(versions: DataFrame, entity: Entity = OPPORTUNITY) -> DataFrame:
    """One row per (key, load month), NULL month included: the month's last version and minima.

    ``max`` over a struct led by the order keys picks the latest version
    (NULLs lowest; identical repeats collapse), and runs as a partial
    aggregation before the shuffle.
    """
    cols = [c for c in versions.columns if c not in (entity.key, "load_month_end")]
    return (versions.groupBy(entity.key, "load_month_end")
            .agg(F.max(_version_struct(cols)).alias("_v"),
                 F.max(entity.id).alias("_id"),
                 F.min("created_day").alias("_created_day"),
                 F.min("dv_hard_deleted_day").alias("_del_day"),
                 F.min("deleted_month_end").alias("_del_month")))


def latest_per_period(versions: DataFrame, entity: Entity = OPPORTUNITY) -> DataFrame:
    """The last loaded version of each entity in each load month (loads in range only)."""
    picked = version_months(versions, entity).filter(F.col("load_month_end").isNotNull())
    return picked.select(entity.key, "load_month_end", "_v.*").select(*entity.version_columns)


def entity_lifespan(versions: DataFrame, entity: Entity = OPPORTUNITY) -> DataFrame:
    """Per entity: earliest creation day and month, earliest delete date and delete month."""
    return (versions.groupBy(entity.key)
            .agg(F.max(entity.id).alias(entity.id),
                 F.min("created_day").alias("created_day"),
                 F.min("dv_hard_deleted_day").alias("dv_hard_deleted_date"),
                 F.min("deleted_month_end").alias("deleted_month_end"))
            .select(entity.key, entity.id, "created_day", F.last_day("created_day").alias("created_month_end"),
                    "dv_hard_deleted_date", "deleted_month_end"))


def period_columns(month_end: Column, cal: FiscalCalendar) -> dict[str, Column]:
    """The calendar columns of a month-end row."""
    return {
        "fiscal_quarter_start_date": cal.quarter_start(month_end),
        "fiscal_quarter_end_date": cal.quarter_end(month_end),
        "fiscal_month_start_date": cal.month_start(month_end),
        "date_key": date_key(month_end),
        "fiscal_month": cal.fiscal_month_label(month_end),
        "fiscal_mo_end_ind": F.lit("Y"),
    }


def entity_period_spine(lifespans: DataFrame, rng: SnapshotRange, cal: FiscalCalendar | None = None,
                        entity: Entity = OPPORTUNITY) -> DataFrame:
    """One row per entity and month end in range with creation month <= M < deletion month.

    An entity without a creation or deletion month has no rows.
    """
    cal = cal or FiscalCalendar()
    # greatest() and least() skip NULLs, so such an entity would live from or to the range's bound.
    lifespans = lifespans.dropna(subset=["created_month_end", "deleted_month_end"])
    lo = F.greatest(F.trunc("created_month_end", "month"), F.lit(rng.first_month_start))
    hi = F.least(F.lit(rng.last_month_start), F.add_months(F.trunc("deleted_month_end", "month"), -1))
    starts = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    spine = (lifespans.withColumn("_ms", F.explode(starts))
             .withColumn(MONTH, F.last_day("_ms")))
    return spine.select(entity.key, entity.id, "created_day", "dv_hard_deleted_date", MONTH,
                        *[e.alias(n) for n, e in period_columns(F.col(MONTH), cal).items()])


def _version_states(months: DataFrame, month: Column, entity: Entity) -> DataFrame:
    """The rows of ``version_months`` as states of their entity from ``month`` on, under the snapshot's column names."""
    return months.select(entity.key, month.alias("_month"), "_id", "_created_day", "_del_day", "_del_month", F.lit(2).alias("_pr"),
                         F.lit("Transaction").alias("_rowtype"), *[F.col(f"_v.{source}").alias(c) for c, source in entity.filled.items()])


def _by_year(runs: DataFrame) -> DataFrame:
    """Runs of months from ``_low`` to ``_high``, cut at calendar years and brought together by year.

    A stored snapshot is partitioned by month, so its rows have to lie together by
    period. A run is a small part of the rows that it stands for, so runs are
    shuffled and repeated for their months only then.
    """
    years = F.when(F.col("_low") <= F.col("_high"), F.sequence(F.trunc("_low", "year"), "_high", F.expr("INTERVAL 1 YEAR")))
    return (runs.withColumn("_year", F.explode(years))
            .withColumns({"_low": F.greatest("_low", "_year"), "_high": F.least("_high", F.add_months("_year", 11))})
            .hint("rebalance", "_year"))


def fill_periods(states: DataFrame, rng: SnapshotRange, entity: Entity = OPPORTUNITY, fill: str = "column",
                 cal: FiscalCalendar | None = None, before: dt.date | None = None, gathered: bool = False) -> DataFrame:
    """One row per entity and month end in range with creation month <= M < deletion month, from its first state on.

    A month with a state of its own keeps that state's values. The months up to
    the next state are Generated: with ``fill`` 'column' each column takes its last
    non-NULL value so far, with 'row' the last state is repeated as it is. States
    outside the entity's lifespan don't count, except those of the month
    ``before``. Every row of ``states``, also one without a month, counts for the
    lifespan; an entity without a creation or deletion month has no rows. With
    ``gathered``, rows of the same year lie together, ready to be stored by month.
    """
    if fill not in ("column", "row"):
        raise ValueError(f"fill must be 'column' or 'row', not {fill!r}")
    cal = cal or FiscalCalendar()
    own, columns = Window.partitionBy(entity.key), list(entity.filled)
    born, gone = F.last_day("created_date"), F.col("_gone")
    lived = states.withColumns({
        entity.id: F.max("_id").over(own), "created_date": F.min("_created_day").over(own),
        "dv_hard_deleted_date": F.min("_del_day").over(own), "_gone": F.min("_del_month").over(own)})
    inside = (F.col("_month") >= born) & (F.col("_month") < gone)
    if before:
        inside |= (F.col("_month") == F.lit(before)) & born.isNotNull() & gone.isNotNull()
    in_order = own.orderBy("_month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A state's own value is the carried one, or NULL where ``_blank`` says so; thus each value is kept once.
    carried = [F.last(c, ignorenulls=True).over(so_far).alias(c) if fill == "column" else F.col(c) for c in columns]

    def month_before(day: Column) -> Column:
        return F.add_months(F.trunc(day, "month"), -1)

    low = F.greatest(F.trunc("_month", "month"), F.trunc(born, "month"), F.lit(rng.first_month_start))
    high = F.least(F.lit(rng.last_month_start), month_before(gone), month_before(F.col("_next")))
    runs = (lived.filter(inside).withColumn("_next", F.lead("_month").over(in_order))
            .select(entity.key, entity.id, "created_date", "dv_hard_deleted_date", "_month", "_rowtype", "_pr",
                    low.alias("_low"), high.alias("_high"), F.array(*[F.col(c).isNull() for c in columns]).alias("_blank"), *carried))
    if gathered:
        runs = _by_year(runs)
    months = F.when(F.col("_low") <= F.col("_high"), F.sequence("_low", "_high", F.expr("INTERVAL 1 MONTH")))
    rows = runs.withColumn("_start", F.explode(months)).withColumn(MONTH, F.last_day("_start"))
    itself = F.col(MONTH) == F.col("_month")
    return rows.select(
        entity.key, entity.id, "created_date", "dv_hard_deleted_date", MONTH,
        *[e.alias(n) for n, e in period_columns(F.col(MONTH), cal).items()],
        *[F.when(~(itself & F.col("_blank")[i]), F.col(c)).alias(c) for i, c in enumerate(columns)],
        F.when(itself, F.col("_rowtype")).otherwise("Generated").alias("rowtype"),
        F.when(itself, F.col("_pr")).otherwise(2).alias("pr"))


def snapshot_full(sat: DataFrame, hub: DataFrame, rng: SnapshotRange, fill: str = "column", carry_in: bool = False,
                  cal: FiscalCalendar | None = None, entity: Entity = OPPORTUNITY, gathered: bool = False) -> DataFrame:
    """Every entity at every month end of the range.

    With ``carry_in``, each entity's last version loaded before the range
    seeds the months until its first version in range. ``gathered`` is for rows
    that are stored, as in ``fill_periods``.
    """
    months = version_months(satellite_versions(sat, hub, rng.start, rng.end, entity), entity)
    month, seed_month = F.col("load_month_end"), None
    if carry_in:
        seed_month = rng.first_month_start - dt.timedelta(days=1)
        # Only versions loaded before the range have no month.
        month = F.coalesce(month, F.lit(seed_month))
    states = _version_states(months, month, entity)
    return fill_periods(states, rng, entity, fill, cal, before=seed_month, gathered=gathered).select(*entity.snapshot_columns)


# ---------------------------------------------------------------------------
# Incremental maintenance
# ---------------------------------------------------------------------------

class EmptySnapshotError(RuntimeError):
    """The stored snapshot has no rows, so it has no high-water mark."""


def high_water_mark(snapshot: DataFrame) -> dt.date:
    """Latest month end in the stored snapshot; an empty snapshot is an error."""
    mark = snapshot.agg(F.max(MONTH)).first()[0]
    if mark is None:
        raise EmptySnapshotError("the stored snapshot is empty; rebuild it with the full job first")
    return mark


def incremental_window(snapshot: DataFrame, sat: DataFrame, as_of: dt.date,
                       mark: dt.date | None = None) -> DataFrame:
    """Satellite rows loaded after the mark and up to the last closed month end."""
    mark = high_water_mark(snapshot) if mark is None else mark
    window_end = previous_month_end(as_of)
    return sat.filter((F.col("load_date") >= ts_literal(mark + dt.timedelta(days=1)))
                      & (F.col("load_date") < ts_literal(window_end + dt.timedelta(days=1))))


def snapshot_delta(snapshot: DataFrame, sat: DataFrame, hub: DataFrame, as_of: dt.date,
                   cal: FiscalCalendar | None = None, fill: str = "column", entity: Entity = OPPORTUNITY) -> DataFrame:
    """Seed month plus every closed month since, from the seed rows and new versions; one column more than the snapshot.

    Seed rows (the stored rows at the mark, read by partition) act as versions
    of the mark month with priority 1, treated as not deleted; they keep their
    values and row type. New versions have priority 2. Months count from the mark,
    so a deletion earlier in the mark month, loaded after it, leaves the seed row
    in place for its date to be stamped.
    """
    mark = high_water_mark(snapshot)
    window_end = previous_month_end(as_of)
    new = satellite_versions(incremental_window(snapshot, sat, as_of, mark), hub, mark, window_end, entity)
    states = _version_states(version_months(new, entity), F.col("load_month_end"), entity)
    open_end = F.lit(OPEN_END)
    seeds = snapshot.filter(F.col(MONTH) == F.lit(mark)).select(
        entity.key, F.col(MONTH).alias("_month"), F.col(entity.id).alias("_id"), F.col("created_date").alias("_created_day"),
        open_end.alias("_del_day"), open_end.alias("_del_month"), F.lit(1).alias("_pr"), F.col("rowtype").alias("_rowtype"), *entity.filled)
    filled = fill_periods(states.unionByName(seeds), SnapshotRange(mark, window_end), entity, fill, cal)
    return filled.select(*entity.snapshot_columns, "pr")


def late_entities(sat: DataFrame, end: dt.date, hours: int = 720, entity: Entity = OPPORTUNITY) -> DataFrame:
    """Keys of entities with a version that was loaded, by ``end``, more than ``hours`` after its last change.

    Such a version may have reached the satellite after its month was closed. The
    incremental refresh never picks it up.
    """
    late = F.col("load_date") > F.col("last_modified_date") + F.make_dt_interval(F.lit(0), F.lit(hours))
    return sat.filter((F.col("load_date") < ts_literal(end + dt.timedelta(days=1))) & late).select(entity.key).distinct()


def delta_deletes(delta: DataFrame, entity: Entity = OPPORTUNITY) -> DataFrame:
    """Per key, the latest real delete date among the delta's rows, seed rows included."""
    return (delta.filter(F.col("dv_hard_deleted_date") < F.lit(OPEN_END))
            .groupBy(entity.key).agg(F.max("dv_hard_deleted_date").alias("dv_hard_deleted_date")))


def published_rows(delta: DataFrame) -> DataFrame:
    """The delta rows to publish: priority 2, without the priority column."""
    return delta.filter(F.col("pr") == 2).drop("pr")


# ---------------------------------------------------------------------------
# Point-in-time state and snapshot reports
# ---------------------------------------------------------------------------

def state_as_of(sat: DataFrame, hub: DataFrame, at: str) -> DataFrame:
    """Each entity's last version loaded at or before ``at``, with a deleted flag.

    ``at`` is a zone-free timestamp string compared with the stored load time.
    """
    at_ts = F.lit(at).cast("timestamp_ntz")
    s = localize_timestamps(sat.filter(F.col("load_date") <= at_ts))
    value_cols = [c for c in OPPORTUNITY.satellite_columns if c != KEY and c not in ("is_deleted", "dv_hard_deleted")]
    deleted = ((F.col("dv_hard_deleted_date") != ts_literal(OPEN_END)) & (F.col("dv_hard_deleted_date") <= at_ts))
    picked = (s.groupBy(KEY)
              .agg(F.max(_version_struct(value_cols + ["is_deleted", "dv_hard_deleted"])).alias("_v"),
                   F.max(F.coalesce(deleted, F.lit(False))).alias("deleted"))
              .select(KEY, *[F.col(f"_v.{c}").alias(c) for c in value_cols], "deleted"))
    h = hub.select(F.col("opportunity_hashkey"), F.col("id").alias("opportunity_id"))
    return picked.join(h, KEY, "left").select(KEY, *value_cols, "opportunity_id", "deleted")


def month_end_forecast_by_stage(snapshot: DataFrame) -> DataFrame:
    """Live opportunities and forecast value per month end and stage."""
    return (snapshot.groupBy(MONTH, "stage_name")
            .agg(F.count(F.lit(1)).alias("opportunities"),
                 F.count(F.when(F.col("rowtype") == "Transaction", 1)).alias("transaction_rows"),
                 F.sum("forecast_sales_acv").alias("forecast_sales_acv")))


def stage_moves(snapshot: DataFrame) -> DataFrame:
    """Opportunities whose stage changed between consecutive month ends, by from- and to-stage."""
    w = Window.partitionBy(KEY).orderBy(MONTH)
    rows = snapshot.select(KEY, MONTH, "stage_name").withColumns({
        "_prev_month": F.lag(MONTH).over(w),
        "from_stage": F.lag("stage_name").over(w),
    })
    moved = rows.filter((F.col("_prev_month") == F.last_day(F.add_months(F.col(MONTH), -1)))
                        & ~F.col("from_stage").eqNullSafe(F.col("stage_name")))
    return (moved.groupBy(MONTH, "from_stage", F.col("stage_name").alias("to_stage"))
            .agg(F.count(F.lit(1)).alias("moves")))


def stage_conversion(snapshot: DataFrame, horizon: int = 3, won_stage: str = "6-Closed Won") -> DataFrame:
    """Share of open opportunities at each stage and month end that are won within ``horizon`` month ends.

    An opportunity counts in (month end, stage) when its stage there is not
    the won stage; it converts when a later row within the next ``horizon``
    month ends has the won stage. The look-ahead is a range frame over a
    month number on the opportunity's own rows, so gaps in its months are
    respected and no opportunity's window holds more than its own months.
    """
    month_no = F.year(MONTH) * 12 + F.month(MONTH)
    w = Window.partitionBy(KEY).orderBy("_m").rangeBetween(1, horizon)
    won = F.col("stage_name") == F.lit(won_stage)
    rows = (snapshot.select(KEY, MONTH, "stage_name")
            .withColumn("_m", month_no)
            .withColumn("_won_later", F.max(F.coalesce(won, F.lit(False))).over(w)))
    open_rows = rows.filter(~F.coalesce(won, F.lit(False)))
    converted = F.coalesce(F.col("_won_later"), F.lit(False))
    out = (open_rows.groupBy(MONTH, "stage_name")
           .agg(F.count(F.lit(1)).alias("open_opportunities"),
                F.count(F.when(converted, True)).alias("won_within_horizon")))
    return out.withColumn("conversion_rate",
                          F.round(F.col("won_within_horizon") / F.col("open_opportunities"), 6))


def quarter_end_pipeline(snapshot: DataFrame) -> DataFrame:
    """Pipeline per fiscal quarter end and stage, with the same stage one quarter end earlier.

    Keeps the snapshot rows of months that close a fiscal quarter, counts
    opportunities and sums their forecast per stage, then looks one quarter
    back per stage. The look-back runs on the aggregated rows (stages x
    quarters), never on opportunity rows.
    """
    q_end = F.col("fiscal_quarter_end_date")
    at_close = snapshot.filter(F.col(MONTH) == q_end)
    per_stage = (at_close.groupBy(q_end.alias("quarter_end_date"), "stage_name")
                 .agg(F.count(F.lit(1)).alias("opportunities"),
                      F.sum("forecast_sales_acv").alias("forecast_sales_acv")))
    w = Window.partitionBy("stage_name").orderBy("quarter_end_date")
    prev_end = F.lag("quarter_end_date").over(w)
    prev_acv = F.lag("forecast_sales_acv").over(w)
    expected_prev = F.last_day(F.add_months(F.col("quarter_end_date"), -3))
    return per_stage.select(
        "quarter_end_date", "stage_name", "opportunities", "forecast_sales_acv",
        F.when(prev_end == expected_prev, prev_acv).alias("prior_quarter_forecast_sales_acv"))



def forecast_accuracy(snapshot: DataFrame, rng: SnapshotRange, won_stage: str = "6-Closed Won",
                      lost_stage: str = "7-Closed Lost", cal: FiscalCalendar | None = None) -> DataFrame:
    """Forecast at each quarter's first month end against the value won by its last, per owner.

    Only quarters whose first and last month ends lie in ``rng`` count. An
    opportunity belongs to its owner at the first month end, or at the last if it
    wasn't there yet.
    """
    cal = cal or FiscalCalendar()
    quarter_end, first_end = F.col("fiscal_quarter_end_date"), F.last_day("fiscal_quarter_start_date")
    at = F.struct("owner_id", "stage_name", "forecast_sales_acv")
    ends = (snapshot.filter((F.col(MONTH) == first_end) | (F.col(MONTH) == quarter_end))
            .filter((first_end >= F.lit(rng.start)) & (quarter_end <= F.lit(rng.end)))
            .groupBy(KEY, "fiscal_quarter_end_date")
            .agg(F.max(F.when(F.col(MONTH) == first_end, at)).alias("first"), F.max(F.when(F.col(MONTH) == quarter_end, at)).alias("last")))
    stage = F.col("first.stage_name")
    rows = ends.select(
        cal.fiscal_quarter_label(quarter_end).alias("fiscal_quarter"),
        F.when(F.col("first").isNotNull(), F.col("first.owner_id")).otherwise(F.col("last.owner_id")).alias("owner_id"),
        F.coalesce(~stage.isin(won_stage, lost_stage), F.lit(False)).alias("open"),
        (F.col("last.stage_name").eqNullSafe(F.lit(won_stage)) & ~stage.eqNullSafe(F.lit(won_stage))).alias("won"),
        F.col("first.forecast_sales_acv").alias("forecast"), F.col("last.forecast_sales_acv").alias("value"))

    def total(which: Column, amount: str) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col(amount))), F.lit(0)).cast("decimal(28,2)")

    is_open, won = F.col("open"), F.col("won")
    return (rows.filter(is_open | won).groupBy("fiscal_quarter", "owner_id")
            .agg(F.count(F.when(is_open, 1)).alias("open_opportunities"), total(is_open, "forecast").alias("forecast_acv"),
                 total(won, "value").alias("won_acv"), total(won & is_open, "value").alias("won_from_open_acv")))


def row_prints(rows: DataFrame, by: list[Column]) -> DataFrame:
    """Per group ``by``, a print of 128 bits of its rows in any order, so that only prints are shuffled to compare large tables."""
    columns = sorted(rows.columns)
    # The hash skips NULLs, so it has to be told where they are.
    parts = [F.array(*[F.col(c).isNull() for c in columns]), *columns]
    hashed = rows.select(*by, F.xxhash64(*parts).alias("_a"), F.xxhash64(F.lit(1), *parts).alias("_b"))
    return hashed.groupBy(*[c for c in hashed.columns if c not in ("_a", "_b")]).agg(
        F.struct(F.count("*").alias("rows"), F.bit_xor("_a").alias("a"), F.bit_xor("_b").alias("b")).alias("print"))


def key_print(entity: Entity = OPPORTUNITY) -> Column:
    """A short stand-in for the entity's key. Two entities may share it, so it only narrows down what is compared in full."""
    return F.xxhash64(entity.key).alias("_entity")


def drifted_entities(stored: DataFrame, rebuilt: DataFrame, entity: Entity = OPPORTUNITY) -> DataFrame:
    """``key_print`` of every entity whose rows differ between the two snapshots in any month."""
    old, new = (row_prints(rows.select(*entity.snapshot_columns), [key_print(entity)]) for rows in (stored, rebuilt))
    both = old.withColumnRenamed("print", "old").join(new.withColumnRenamed("print", "new"), "_entity", "full")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select("_entity")


def snapshot_drift(stored: DataFrame, rebuilt: DataFrame, entity: Entity = OPPORTUNITY) -> DataFrame:
    """Rows in which a stored snapshot differs from a rebuilt one, with the names of the differing columns."""
    keys = [entity.key, MONTH]
    columns = sorted(c for c in entity.snapshot_columns if c not in keys)
    old = stored.select(*keys, F.struct(*columns).alias("old"))
    new = rebuilt.select(*keys, F.struct(*columns).alias("new"))
    changed = F.concat_ws(",", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns])
    difference = (F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "extra").when(changed != "", "changed"))
    return (old.join(new, keys, "full").withColumn("difference", difference).filter(F.col("difference").isNotNull())
            .select(*keys, "difference", F.when(F.col("difference") == "changed", changed).alias("changed_columns")))
