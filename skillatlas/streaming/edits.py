"""Incrementally maintain the processed, profile and gap tables from a row-level change feed.

Updates may be late, out of order or duplicated. For each employee and skill, the latest
``changed_at`` wins, with ties broken by the highest ``update_id``. Any update supersedes the
initial row.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from skillatlas import schemas
from skillatlas.operators.cleaning import drop_null_keys, normalize_and_score
from skillatlas.operators.gaps import PRIORITIES, add_gap_and_priority, required_totals
from skillatlas.operators.profiles import METRIC_TYPES
from skillatlas.plans.lineage import measure
from skillatlas.plans.sieve import with_suspects
from skillatlas.schemas import RECORD_KEY, CLEAN_COLUMNS
from skillatlas.sources.buckets import BUCKET_BYTES, BucketedVersionStore
from skillatlas.streaming.follower import Follower

_KEY_COLUMNS = list(RECORD_KEY)
_ORDERING_COLUMNS = ("changed_at", "last_update_id")
_ENTRY_COLUMNS = (*CLEAN_COLUMNS, *_ORDERING_COLUMNS, "is_deleted")
_ENTRY_SCHEMA = f"{schemas.CLEAN_SCHEMA}, changed_at timestamp_ntz, last_update_id bigint, is_deleted boolean"
_CHANGE_SCHEMA = f"{_ENTRY_SCHEMA}, old_score int, old_years int"
_SUM_COLUMNS = ("employee_count", "score_sum", "years_sum", "years_count")
_PROFILE_STATE_SCHEMA = (
    f"{schemas.PROFILE_SCHEMA}, score_sum bigint, years_sum bigint, years_count bigint"
)
_GAP_MONITOR_SCHEMA = (
    "skill string, required bigint, start_gap bigint, start_priority string, "
    "current bigint, gap bigint, priority string, is_alert boolean"
)


@dataclass(frozen=True)
class CompactionPolicy:
    """Compaction settings. Changes are compacted into one table every ``every`` batches, and merged
    into the base once they exceed ``fold_share`` of the rows in the affected buckets.
    """

    every: int = 32
    fold_share: float = 0.1
    bucket_bytes: int = BUCKET_BYTES


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per key. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [
        column
        for column in entries.columns
        if column not in (*_KEY_COLUMNS, *_ORDERING_COLUMNS)
    ]
    latest = F.max(struct(*_ORDERING_COLUMNS, *value_columns)).alias("entry")
    return entries.groupBy(*_KEY_COLUMNS).agg(latest).select(*_KEY_COLUMNS, "entry.*")


def _apply_changes(base_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the base table, shuffling only rows that may have changed."""
    flagged_df = with_suspects(base_df, changes, _KEY_COLUMNS)
    candidates = flagged_df.where("is_suspect").drop("is_suspect").unionByName(changes)
    return (
        flagged_df.where(~col("is_suspect"))
        .drop("is_suspect")
        .unionByName(_get_latest_entries(candidates))
    )


def updates_to_entries(updates: DataFrame) -> DataFrame:
    """Convert valid updates to table entries, normalized and scored like any other record."""
    valid_df = drop_null_keys(updates).where(
        col("action_type").isin("upsert", "delete")
    )
    return normalize_and_score(valid_df).select(
        *CLEAN_COLUMNS,
        "changed_at",
        col("update_id").alias("last_update_id"),
        (col("action_type") == "delete").alias("is_deleted"),
    )


class UpsertTable(Follower):
    """The processed table, maintained from a stream of upserts and deletes.

    Rows are stored in fixed-size hash buckets. Each batch reads only the buckets containing its
    keys, filters out unrelated rows without shuffling them, and writes only the changed rows with
    their previous values. Buckets are rewritten only when changes are large relative to their size.
    Deletes are kept as tombstones, so an older upsert cannot restore a deleted row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        policy: CompactionPolicy = CompactionPolicy(),
    ):
        super().__init__(spark, path)
        self.upkeep = policy
        self._bases = BucketedVersionStore(
            spark, f"{path}/base", _ENTRY_SCHEMA, RECORD_KEY, policy.bucket_bytes
        )
        self._gathered = self._versions("gathered", _ENTRY_SCHEMA)
        self._changes = self._versions("changes", _CHANGE_SCHEMA)

    def start_from(self, clean_df: DataFrame):
        """Write the initial snapshot unless the table is already initialized, and return ``self``."""
        initial_metadata = {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "last_update_id": lit(None).cast("bigint"),
            "is_deleted": lit(False),
        }
        if not self._bases.numbers():
            self._bases.lay_out(
                0, clean_df.select(*CLEAN_COLUMNS).withColumns(initial_metadata)
            )
        return self

    def read(self) -> DataFrame:
        """Return the current clean rows, each with the ``last_update_id`` applied to it."""
        entries = _apply_changes(self._bases.read(), self._unfolded())
        return entries.where(~col("is_deleted")).select(
            *CLEAN_COLUMNS, "last_update_id"
        )

    def views(self) -> dict[str, DataFrame]:
        return {schemas.PROCESSED_TABLE: self.read().drop("last_update_id")}

    def absorb(self, batch: DataFrame, version: int) -> None:
        if not self._bases.numbers():
            raise RuntimeError(
                f"{self.path} has no starting rows yet; call start_from first."
            )
        self._changes.write_once(version, lambda: self._accepted(batch, version))
        if version % self.upkeep.every == 0 and version not in self._bases.numbers():
            self._gathered.write_once(
                version, lambda: _get_latest_entries(self._unfolded(version + 1))
            )
            self._fold_if_due(self._gathered.read([version]), version)

    def _fold_if_due(self, changes: DataFrame, version: int) -> None:
        """Merge changes into the base if over the threshold, rebucketing if buckets are too large."""
        num_buckets, capacity = self._bases.layout(version)
        bucket_id = self._bases.bucket(num_buckets)
        change_count, affected_buckets = changes.agg(
            count("*"), collect_set(bucket_id)
        ).first()
        base_df = self._bases.read(version, set(affected_buckets))
        base_count = base_df.count()
        if change_count <= self.upkeep.fold_share * base_count:
            return
        if (base_count + change_count) * num_buckets > 2 * capacity * len(
            affected_buckets
        ):
            self._bases.lay_out(
                version, _apply_changes(self._bases.read(version), changes)
            )
        else:
            self._bases.write(version, _apply_changes(base_df, changes), num_buckets)

    def _unfolded(self, before: int | None = None) -> DataFrame:
        """Return the changes not yet merged into the base table."""
        base_version = max(self._bases.numbers(before), default=0)
        compacted_versions = [
            v for v in self._gathered.numbers(before)[-1:] if v > base_version
        ]
        pending_versions = [
            v
            for v in self._changes.numbers(before)
            if v > max([base_version, *compacted_versions])
        ]
        pending_changes = self._changes.read(pending_versions).select(*_ENTRY_COLUMNS)
        return self._gathered.read(compacted_versions).union(pending_changes)

    def _accepted(self, batch: DataFrame, version: int) -> DataFrame:
        """Return the updates that supersede the stored state, with the previous score and years."""
        affected_buckets = collect_set(
            self._bases.bucket(self._bases.layout(version)[0])
        )
        incoming = measure(
            _get_latest_entries(updates_to_entries(batch)), buckets=affected_buckets
        )
        is_active = ~col("is_deleted")
        base_df = self._bases.read(version, set(incoming.totals["buckets"]))
        stored_df = base_df.unionByName(self._unfolded(version)).select(
            *_KEY_COLUMNS,
            *_ORDERING_COLUMNS,
            when(is_active, col("proficiency_score")).alias("old_score"),
            when(is_active, col("years_experience")).alias("old_years"),
        )
        candidates = with_suspects(stored_df, incoming.frame, _KEY_COLUMNS).where(
            "is_suspect"
        )
        previous_df = _get_latest_entries(candidates).select(
            *_KEY_COLUMNS,
            struct(*_ORDERING_COLUMNS).alias("old_rank"),
            "old_score",
            "old_years",
        )
        return (
            incoming.frame.join(previous_df, _KEY_COLUMNS, "left")
            .where(isnull("old_rank") | (struct(*_ORDERING_COLUMNS) > col("old_rank")))
            .select(*_ENTRY_COLUMNS, "old_score", "old_years")
        )


class EditedProfile(UpsertTable):
    """Upsert table that also maintains the profile by adding new values and retracting old ones."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        policy: CompactionPolicy = CompactionPolicy(),
    ):
        super().__init__(spark, path, policy)
        self._profiles = self._versions("profile", _PROFILE_STATE_SCHEMA)

    def start_from(self, clean_df: DataFrame):
        super().start_from(clean_df)
        self._profiles.write_once(
            0, lambda: _aggregate_deltas(_compute_deltas(self._bases.read(before=1), 1))
        )
        return self

    def profile(self) -> DataFrame:
        return self._profiles.latest().select("skill", *METRIC_TYPES)

    def views(self) -> dict[str, DataFrame]:
        return super().views() | {schemas.PROFILE_TABLE: self.profile()}

    def absorb(self, batch: DataFrame, version: int) -> None:
        super().absorb(batch, version)
        changes = self._changes.read([version])
        additions = _compute_deltas(changes.where(~col("is_deleted")), 1)
        retractions = _compute_deltas(
            changes.where(isnotnull("old_score")), -1, "old_score", "old_years"
        )
        previous_df = self._profiles.read([version - 1]).select("skill", *_SUM_COLUMNS)
        self._profiles.write_once(
            version,
            lambda: _aggregate_deltas(previous_df.union(additions).union(retractions)),
        )


class GapMonitor(EditedProfile):
    """Incremental profile that also maintains gaps and flags skills above their initial priority."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        requirements: DataFrame,
        policy: CompactionPolicy = CompactionPolicy(),
    ):
        super().__init__(spark, path, policy)
        self._requirements = requirements
        self._gaps = self._versions("gaps", _GAP_MONITOR_SCHEMA)

    def start_from(self, clean_df: DataFrame):
        super().start_from(clean_df)
        gaps = self._rate(required_totals(self._requirements), 0)
        baseline_df = gaps.withColumns(
            {"start_gap": col("gap"), "start_priority": col("priority")}
        )
        self._gaps.write_once(0, lambda: _with_alerts(baseline_df))
        return self

    def gaps(self) -> DataFrame:
        return self._gaps.latest()

    def views(self) -> dict[str, DataFrame]:
        return super().views() | {schemas.GAP_TABLE: self.gaps()}

    def absorb(self, batch: DataFrame, version: int) -> None:
        super().absorb(batch, version)
        baseline_df = self._gaps.read([0]).select(
            "skill", "required", "start_gap", "start_priority"
        )
        self._gaps.write_once(
            version, lambda: _with_alerts(self._rate(baseline_df, version))
        )

    def _rate(self, demand_df: DataFrame, version: int) -> DataFrame:
        supply_df = self._profiles.read([version]).select(
            "skill", col("employee_count").alias("current")
        )
        return add_gap_and_priority(demand_df.join(supply_df, "skill", "left"))


def _compute_deltas(
    df: DataFrame,
    sign: int,
    score_column: str = "proficiency_score",
    years_column: str = "years_experience",
) -> DataFrame:
    """Return each row's signed contribution to its skill's running totals."""
    values = (
        lit(1),
        col(score_column),
        coalesce(years_column, lit(0)),
        isnotnull(years_column),
    )
    return df.select(
        "skill",
        *[
            (sign * v.cast("bigint")).alias(name)
            for v, name in zip(values, _SUM_COLUMNS)
        ],
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("skill").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )
    return totals.where(col("employee_count") > 0).withColumns(
        {
            "avg_proficiency": col("score_sum") / col("employee_count"),
            "avg_experience": try_divide("years_sum", "years_count"),
        }
    )


def _with_alerts(gaps: DataFrame) -> DataFrame:
    def get_priority_rank(column: str):
        return array_position(lit(list(PRIORITIES)), col(column))

    return gaps.withColumn(
        "is_alert", get_priority_rank("priority") > get_priority_rank("start_priority")
    )
