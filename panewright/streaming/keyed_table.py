"""A serving table on plain Parquet that supports micro-batch upserts and deletes."""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from panewright.operators import combiners
from panewright.operators.combiners import Measures
from panewright.operators.running import top_k_per_group
from panewright.storage import SharedPath, cached
from panewright.streaming.sinks import BatchFolder

DELETED = "_deleted"

_VERSION = "_version"
_PARTITION = "section"
_SCHEMA_FILE = "_schema"


class _PartitionedVersions(BatchFolder):
    """Versioned folders, each with one subfolder per partition written in that version."""

    def __init__(self, path: SharedPath):
        super().__init__(path, [_PARTITION])
        self._listed: dict[int, set[str]] = {}

    def versions(self) -> dict[str, list[int]]:
        """Map each partition to the versions that contain it, oldest first."""
        self._listed = {
            v: self._listed.get(v) or self._sections(v) for v in self.batch_ids()
        }
        versions_by_partition = defaultdict(list)
        for version, partitions in self._listed.items():
            for partition in partitions:
                versions_by_partition[partition].append(version)
        return versions_by_partition

    def read_parts(self, schema: str, parts: list[tuple[str, int]]) -> DataFrame:
        """Read the given (partition, version) pairs."""
        paths = [
            (self.batch(version) / f"{_PARTITION}={name}").uri
            for name, version in parts
        ]
        return self.path.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def forget_section(self, partition: str, before: int) -> None:
        """Delete the versions of a partition that are older than `before`, if this run wrote them."""
        for version, output in list(self._written.items()):
            partitions = self._listed.get(version, set())
            if version < before and partition in partitions:
                partitions.remove(partition)
                output.discard(f"{_PARTITION}={partition}")
                if not partitions:
                    self._written.pop(version).discard()

    def _sections(self, version: int) -> set[str]:
        return {
            name.partition("=")[2]
            for name in self.batch(version).names()
            if "=" in name
        }


class KeyedTable:
    """A merge-on-read table with one row per non-null key.

    Each partition is stored as a snapshot plus later changes. `partition_expr` maps each key to a
    short partition name of letters, digits and dashes, such as its day or the result of
    `hash_partition`. A merge reads only the affected partitions and writes only the changed rows.
    After `compact_every` changes, a partition is compacted into a new snapshot; other partitions
    are not rewritten. Each version is committed atomically, so readers never see a partial batch.
    """

    def __init__(
        self,
        path: SharedPath,
        keys: Sequence[str],
        partition_expr: Column | None = None,
        compact_every: int = 16,
    ):
        self.keys = list(keys)
        self.compact_every = compact_every
        self._section = lit("all") if partition_expr is None else partition_expr
        self._snapshots = _PartitionedVersions(path / "snapshots")
        self._changes = _PartitionedVersions(path / "changes")

    def create_if_missing(self, df: DataFrame) -> None:
        """Write `df` as the initial snapshot, unless the table already exists."""
        if not self._snapshots.batch_ids():
            self._write_snapshot(0, df)

    def sections(self) -> set[str]:
        return {*self._snapshots.versions(), *self._changes.versions()}

    def read(self, sections: Collection[str] | None = None) -> DataFrame:
        """Read the latest version. It stays readable until a partition is compacted twice more."""
        base_versions, change_versions = self._layout()
        partitions = (
            {*base_versions, *change_versions} if sections is None else set(sections)
        )
        latest_snapshot = self._snapshots.batch(self._snapshots.batch_ids()[-1])
        schema = (latest_snapshot / _SCHEMA_FILE).read_line()
        base_df = self._snapshots.read_parts(
            schema, [(p, base_versions[p]) for p in partitions if p in base_versions]
        )
        parts = [
            (name, version)
            for name in partitions
            for version in change_versions.get(name, [])
        ]
        if not parts:
            return base_df
        changes_df = self._changes.read_parts(
            f"{schema}, {DELETED} boolean, {_VERSION} long", parts
        )
        upserts_df = top_k_per_group(changes_df, self.keys, [desc(_VERSION)], 1).where(
            ~col(DELETED)
        )
        return upserts_df.select(base_df.columns).unionByName(
            base_df.join(changes_df, self.keys, "left_anti")
        )

    def merge(
        self,
        batch_id: int,
        compute_changes: Callable[[DataFrame], DataFrame],
        sections: Collection[str] | None = None,
    ) -> None:
        """Merge a micro-batch idempotently, skipping it if it has already been applied.

        `compute_changes` receives the current rows of the partitions in `sections`. It returns the
        rows to write, one per key, with a boolean `DELETED` column that marks deletes.
        """
        version = batch_id + 1
        if version <= max([*self._snapshots.batch_ids(), *self._changes.batch_ids()]):
            return
        changes_df = compute_changes(self.read(sections)).withColumn(
            _VERSION, lit(version).cast("long")
        )
        self._changes.write(version, self._by_section(changes_df))
        base_versions, change_versions = self._layout()
        if to_compact := [
            name
            for name, versions in change_versions.items()
            if len(versions) >= self.compact_every
        ]:
            self._write_snapshot(version, self.read(to_compact), to_compact)
            for name in to_compact:
                self._snapshots.forget_section(name, before=base_versions.get(name, 0))
                self._changes.forget_section(
                    name, before=base_versions.get(name, 0) + 1
                )

    def accumulate(
        self, batch_id: int, partials_df: DataFrame, measures: Measures
    ) -> None:
        """Upsert partial aggregates, merging them into existing keys and inserting new ones."""

        def merge_partials(current_df: DataFrame) -> DataFrame:
            matched_df = current_df.join(partials_df, self.keys, "left_semi")
            grouped = partials_df.unionByName(matched_df).groupBy(*self.keys)
            return grouped.agg(
                *combiners.merge_aggregates(measures), lit(False).alias(DELETED)
            )

        # Materializing the cache first also gives Spark its size, so a small batch is broadcast.
        with cached(partials_df):
            self.merge(
                batch_id,
                merge_partials,
                distinct_partitions(partials_df, self._section),
            )

    def superseded(self) -> list[str]:
        """List the folders that the latest version no longer references.

        A run deletes only files that it wrote itself. Obsolete folders from earlier runs are listed
        here for the table owner to clean up.
        """
        base_versions, change_versions = self._layout()
        referenced = {
            self._snapshots: {name: [base_versions[name]] for name in base_versions},
            self._changes: change_versions,
        }
        return [
            (folder.batch(version) / f"{_PARTITION}={name}").uri
            for folder, active_versions in referenced.items()
            for name, versions in folder.versions().items()
            for version in versions
            if version not in active_versions[name]
        ]

    def _layout(self) -> tuple[dict[str, int], dict[str, list[int]]]:
        """Return each partition's latest snapshot version and the change versions since then."""
        base_versions = {
            name: versions[-1] for name, versions in self._snapshots.versions().items()
        }
        change_versions = {
            name: [
                version for version in versions if version > base_versions.get(name, 0)
            ]
            for name, versions in self._changes.versions().items()
        }
        return base_versions, change_versions

    def _by_section(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_PARTITION, self._section).hint("rebalance", _PARTITION)

    def _write_snapshot(
        self, version: int, df: DataFrame, sections: Sequence[str] = ()
    ) -> None:
        with self._snapshots.writing(version) as staging:
            self._by_section(df).write.partitionBy(_PARTITION).parquet(staging.path.uri)
            (staging.path / _SCHEMA_FILE).write_line(df.schema.toDDL())
            for name in sections:
                (staging.path / f"{_PARTITION}={name}").make_folder()


def hash_partition(key: str, sections: int) -> Column:
    """Hash `key` into one of `sections` partitions. The count is fixed for the table's lifetime."""
    return pmod(xxhash64(key), lit(sections)).cast("string")


def distinct_partitions(df: DataFrame, partition_expr: Column) -> list[str]:
    """Return the distinct partition names for the rows in `df`."""
    return [row[0] for row in df.select(partition_expr).distinct().collect()]
