"""A keyed Parquet table with atomic, idempotent batch upserts.

Plain Parquet cannot be updated in place, so each batch (a "delivery") writes only its changed rows to a
new directory, followed by an empty commit marker. Readers ignore directories without a marker, which
makes upserts atomic; an existing marker makes replaying a batch a no-op. Deltas are periodically
compacted into one directory to keep reads fast; the full table is only rewritten once they reach a
significant fraction of its size. Concurrent writers are not supported.

The cost of an upsert scales with the rows it affects. Rows are clustered within each directory by *bucket*,
a hash of their key, so lookups can skip irrelevant Parquet row groups. Each commit's manifest lists the
directories to read, and the latest commit is found by binary search, so reads never list the full history.
"""

import json
import operator
import re
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.functions.names import column
from ledgerlake.operators.joins import get_conf_bytes
from ledgerlake.sources import files
from ledgerlake.sources.parquet import replace_table

# Minimum ratio of total delta size to base size at which compaction writes a new snapshot.
SNAPSHOT_RATIO = 0.25
NUM_BUCKETS = 1 << 24
# Lookups that span more buckets than this fall back to a full table scan.
MAX_PRUNING_BUCKETS = 100_000

_SNAPSHOT = "snapshot"
_ROLLUP = "rollup"
_DELIVERY_PREFIX = "delivery-"


class _Commit(NamedTuple):
    version: int
    label: str

    @property
    def name(self) -> str:
        return f"{self.version:08d}-{self.label}"

    @classmethod
    def named(cls, name: str) -> "_Commit":
        version, label = name.split("-", 1)
        return cls(int(version), label)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table at ``path``. An upsert replaces all rows for each key in the batch; keys may be null.

    ``located_by`` sets the bucketing columns (default: all keys). Lookups that include them skip most files.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    max_folders: int = 16
    located_by: Sequence[str] = ()

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return self._commit_of(batch_id) is not None

    def deliveries(self) -> list[str]:
        """Return the committed batch IDs, oldest first. Unlike ``has``, this scans the full commit history."""
        labels = (commit.label for commit in self._history())
        return [
            label.removeprefix(_DELIVERY_PREFIX)
            for label in labels
            if label.startswith(_DELIVERY_PREFIX)
        ]

    def upsert(
        self, batch_id: str, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key and delete the existing rows for the keys in ``cleared``."""
        if not re.fullmatch(r"[\w.-]+", batch_id, re.ASCII):
            raise ValueError(
                f"A delivery name takes letters, digits, '_', '.' and '-', not {batch_id!r}."
            )
        if self.has(batch_id):
            return
        changes_df = df.withColumn("_cleared", F.lit(False))
        if cleared is not None:
            tombstones_df = cleared.select(*self.keys, F.lit(True).alias("_cleared"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(_DELIVERY_PREFIX + batch_id, changes_df)
        self._compact()

    def read(self, matching: DataFrame | None = None) -> DataFrame | None:
        """Return the current rows, or None before the first commit.

        If given, ``matching`` filters the result with a null-safe semi join on all of its columns.
        """
        live_commits = self._live()
        return (
            _get_active_rows(self._latest(live_commits, matching))
            if live_commits
            else None
        )

    def written_by(self, batch_id: str) -> DataFrame:
        """Return the rows written by a committed batch."""
        return _get_active_rows(self._rows([self._commit_of(batch_id)]))

    def superseded_folders(self) -> list[str]:
        """Return directories a retention job can delete: those not needed for reads or to replay the last batch."""
        commits = self._history()
        last_batch = [
            commit for commit in commits if commit.label.startswith(_DELIVERY_PREFIX)
        ][-1:]
        retained_commits = {*self._live(), *last_batch}
        return [
            self._folder(commit) for commit in commits if commit not in retained_commits
        ]

    def _latest(
        self, commits: list[_Commit], matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest version of each key's rows across ``commits``, including tombstones."""
        bucket_filter = (
            F.lit(True) if matching is None else self._in_buckets_of(matching, commits)
        )
        df = self._rows(commits).where(bucket_filter)
        if matching is not None:
            df = df.join(
                _add_other_prefix(matching),
                _build_null_safe_join_condition(matching.columns),
                "left_semi",
            )
        if len(commits) == 1:
            return df
        deltas_df = self._rows(commits[1:]).where(bucket_filter)
        is_superseded = _build_null_safe_join_condition(self.keys) & (
            F.col("_version") < F.col("_other__version")
        )
        return df.join(
            _add_other_prefix(deltas_df.select(*self.keys, "_version")),
            is_superseded,
            "left_anti",
        )

    def _in_buckets_of(self, matching: DataFrame, commits: list[_Commit]) -> Column:
        """Build a bucket-pruning predicate for Parquet pushdown. Tables that fit in one task are not pruned."""
        total_bytes = sum(
            files.get_total_bytes(self.spark, self._folder(commit))
            for commit in commits
        )
        is_large = total_bytes > get_conf_bytes(
            self.spark, "spark.sql.files.maxPartitionBytes"
        )
        if not is_large or not set(self.located_by or self.keys) <= set(
            matching.columns
        ):
            return F.lit(True)
        buckets = matching.select(self._bucket).distinct().take(MAX_PRUNING_BUCKETS + 1)
        if not 0 < len(buckets) <= MAX_PRUNING_BUCKETS:
            return F.lit(bool(buckets))
        return F.expr(f"_bucket in ({', '.join(str(bucket) for (bucket,) in buckets)})")

    @property
    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(*map(column, self.located_by or self.keys)), F.lit(NUM_BUCKETS)
        ).cast("int")

    def _rows(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType.fromJson(self._manifest(commits[-1])["schema"])
        return self.spark.read.schema(schema).parquet(*map(self._folder, commits))

    def _compact(self) -> None:
        live_commits = self._live()
        if len(live_commits) <= self.max_folders:
            return
        base_size, *delta_sizes = (
            files.get_total_bytes(self.spark, self._folder(commit))
            for commit in live_commits
        )
        if sum(delta_sizes) >= SNAPSHOT_RATIO * base_size:
            self._commit(
                _SNAPSHOT, self._latest(live_commits).where(~F.col("_cleared"))
            )
        else:
            self._commit(_ROLLUP, self._latest(live_commits[1:]))

    def _commit(self, label: str, df: DataFrame) -> None:
        live_commits = self._live()
        commit = _Commit(live_commits[-1].version + 1 if live_commits else 0, label)
        df = df.withColumns(
            {"_version": F.lit(commit.version), "_bucket": self._bucket}
        )
        replace_table(
            df.hint("rebalance", "_bucket").sortWithinPartitions("_bucket"),
            self._folder(commit),
        )

        retained_commits = {_SNAPSHOT: [], _ROLLUP: live_commits[:1]}.get(
            label, live_commits
        )
        manifest = {
            "live": [c.name for c in (*retained_commits, commit)],
            "schema": df.schema.jsonValue(),
        }
        files.write_bytes(
            self.spark,
            f"{self._folder(commit)}/_manifest",
            json.dumps(manifest).encode(),
        )
        # The latest commit is found through its marker. Add it to the label index before a new commit succeeds it.
        for previous in live_commits[-1:]:
            if not files.exists(
                self.spark,
                index_path := f"{self.path}/_labels/{previous.label}/{previous.name}",
            ):
                files.write_marker(self.spark, index_path)
        files.write_marker(
            self.spark, f"{self.path}/_commits/{commit.version:08d}/{commit.name}"
        )

    def _live(self) -> list[_Commit]:
        """Return the commits to read: the base (latest snapshot or first batch) and all subsequent deltas."""
        last_commit = self._last()
        return (
            [_Commit.named(name) for name in self._manifest(last_commit)["live"]]
            if last_commit
            else []
        )

    def _last(self) -> _Commit | None:
        upper = 1
        while self._at(upper - 1):
            upper *= 2
        count = bisect_left(
            range(upper),
            True,
            upper // 2,
            upper - 1,
            key=lambda version: not self._at(version),
        )
        return self._at(count - 1) if count else None

    def _history(self) -> list[_Commit]:
        last_commit = self._last()
        return (
            [self._at(version) for version in range(last_commit.version + 1)]
            if last_commit
            else []
        )

    def _commit_of(self, batch_id: str) -> _Commit | None:
        label = _DELIVERY_PREFIX + batch_id
        last_commit = self._last()
        return (
            last_commit
            if last_commit and last_commit.label == label
            else self._marked(f"_labels/{label}")
        )

    def _at(self, version: int) -> _Commit | None:
        return self._marked(f"_commits/{version:08d}")

    def _marked(self, folder: str) -> _Commit | None:
        return next(
            map(_Commit.named, files.list_names(self.spark, f"{self.path}/{folder}")),
            None,
        )

    def _manifest(self, commit: _Commit) -> dict:
        return json.loads(
            files.read_bytes(self.spark, f"{self._folder(commit)}/_manifest")
        )

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.name}"


def _get_active_rows(df: DataFrame) -> DataFrame:
    return df.where(~F.col("_cleared")).drop("_version", "_cleared", "_bucket")


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"_other_{name}" for name in df.columns))


def _build_null_safe_join_condition(join_keys: Sequence[str]) -> Column:
    return reduce(
        operator.and_,
        (column(key).eqNullSafe(column(f"_other_{key}")) for key in join_keys),
    )
