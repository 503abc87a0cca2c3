"""Slowly changing dimension (SCD Type 2) history of each player's name and team.

An *observation* is one participant in a battle, and a *version* is a run of a player's consecutive
observations with the same name and team. Observations are also stored, partitioned by time, because
an out-of-order battle may split an existing version.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_seconds,
)

from panewright.functions.clock import ARRIVAL_COL, MINUTE, SEQ_COL, floor_time
from panewright.operators.skew import dealt, estimated_rows
from panewright.operators.transforms import fan_out
from panewright.sources import records
from panewright.sources.tables import BATTLE_HISTORY, BATTLE_MESSAGES
from panewright.storage import cached, cached_on_disk
from panewright.streaming.job import Job
from panewright.streaming.keyed_table import (
    DELETED,
    KeyedTable,
    distinct_partitions,
    hash_partition,
)
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions

PROFILE_COLUMNS = ("player_name", "team_id")
OBSERVATION_ORDER = (ARRIVAL_COL, SEQ_COL, "is_live", "has_lost")

# Time span of each partition of the observations table.
OBSERVATION_BUCKET_SECONDS = 15 * MINUTE

_PLAYER_MINUTE_KEY = ["player_id", "minute"]


def extract_player_observations(battles: DataFrame, live: bool) -> DataFrame:
    """Return deduplicated winner and loser observations that have an id, a name and a team.

    Archived rows are deduplicated in a shuffle by player and `minute`, and `versions_of` can reuse
    that partitioning. Live rows would not benefit, since they are unioned with stored rows first.
    """

    def project_participant(*columns: str, lost: bool) -> dict[str, Column]:
        return dict(
            zip(("player_id", *PROFILE_COLUMNS), map(col, columns)), has_lost=lit(lost)
        )

    winner = project_participant("player_id", "player_name", "team_id", lost=False)
    loser = project_participant("loser_id", "loser_name", "loser_team_id", lost=True)
    participants = fan_out(battles, [ARRIVAL_COL, SEQ_COL], winner, loser).withColumn(
        "is_live", lit(live)
    )
    is_complete = (
        (col("player_id") != "") & (col("player_name") != "") & (col("team_id") != "")
    )
    observations = participants.where(is_complete)
    if not live:
        observations = dealt(
            _ensure_minute_column(observations),
            _PLAYER_MINUTE_KEY,
            2 * estimated_rows(battles),
        )
    return observations.distinct()


def versions_of(
    observations: DataFrame, base_versions: DataFrame | None = None
) -> DataFrame:
    """Build versions from `observations`, continuing from each player's row in `base_versions`.

    Runs are merged within each minute first, so a very active player does not skew a single task.
    """
    unit_fragments = _ensure_minute_column(observations).withColumn(
        "n_sightings", lit(1)
    )
    defaults = {
        "version_index": lit(0).cast("long"),
        "n_onwards": lit(None).cast("long"),
    }
    fragments = _merge_consecutive_fragments(
        unit_fragments, _PLAYER_MINUTE_KEY
    ).withColumns(defaults)
    if base_versions is not None:
        base_versions = base_versions.withColumnRenamed("valid_from", ARRIVAL_COL)
        fragments = fragments.unionByName(base_versions, allowMissingColumns=True)
    player_window = Window.partitionBy("player_id").orderBy(*OBSERVATION_ORDER)
    version_index = (
        first("version_index").over(player_window)
        + row_number().over(player_window)
        - 1
    )
    return _merge_consecutive_fragments(
        fragments, ["player_id"], col("n_onwards")
    ).select(
        "player_id",
        version_index.alias("version_index"),
        *PROFILE_COLUMNS,
        col(ARRIVAL_COL).alias("valid_from"),
        lead(ARRIVAL_COL).over(player_window).alias("valid_to"),
        "n_sightings",
    )


def get_replay_cutoffs(new_observations: DataFrame) -> DataFrame:
    """Return the earliest arrival time and the count of each player's new observations."""
    by_player = new_observations.groupBy("player_id")
    return by_player.agg(F.min(ARRIVAL_COL).alias("cut"), count("*").alias("n_fresh"))


def build_revised_versions(
    stored_versions: DataFrame,
    stored_observations: DataFrame,
    new_observations: DataFrame,
    cutoffs: DataFrame,
) -> DataFrame:
    """Build the versions to upsert for `new_observations`.

    Each player's observations are replayed from their cutoff, so `stored_observations` must cover
    that time onwards. The last version starting before the cutoff is the base. Its `n_onwards`
    counts all observations since it began, so it retains those not assigned to a later version.
    Adding observations never reduces the number of versions, so no deletes are needed.
    """
    replayed = stored_observations.join(cutoffs, "player_id").where(
        col(ARRIVAL_COL) >= col("cut")
    )
    affected_versions = stored_versions.join(cutoffs, "player_id").where(
        coalesce("valid_to", "cut") >= col("cut")
    )
    stored_count = F.sum("n_sightings").over(Window.partitionBy("player_id"))
    base_versions = (
        affected_versions.withColumn("n_onwards", stored_count + col("n_fresh"))
        .where(col("valid_from") < col("cut"))
        .select(
            "player_id", "version_index", *PROFILE_COLUMNS, "valid_from", "n_onwards"
        )
    )
    return versions_of(
        new_observations.select(stored_observations.columns).union(
            replayed.select(stored_observations.columns)
        ),
        base_versions,
    )


def player_roster_history(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    sections: int = 16,
) -> DataFrame:
    """Backfill player name and team history from the archive, then update it from the live feed."""
    job = Job(spark, data_dir, options)
    time_partition = unix_seconds(
        floor_time(ARRIVAL_COL, OBSERVATION_BUCKET_SECONDS)
    ).cast("string")
    player_partition = hash_partition("player_id", sections)
    observations_table = KeyedTable(
        job.folder / "sightings", OBSERVATION_ORDER, time_partition
    )
    versions_table = KeyedTable(
        job.folder / "table", ["player_id", "version_index"], player_partition
    )

    def mark_as_upserts(df: DataFrame) -> DataFrame:
        return df.withColumn(DELETED, lit(False))

    def upsert_batch(battles: DataFrame, batch_id: int) -> None:
        with cached(extract_player_observations(battles, live=True)) as incoming:
            if not (partitions := distinct_partitions(incoming, time_partition)):
                return
            min_partition = min(map(int, partitions))
            stored_observations = observations_table.read(
                [
                    name
                    for name in observations_table.sections()
                    if int(name) >= min_partition
                ]
            )
            # A duplicate always falls in the same time partition as the original.
            deduplicated = incoming.join(
                observations_table.read(partitions),
                list(OBSERVATION_ORDER),
                "left_anti",
            )
            with cached(deduplicated) as new_observations, cached(
                get_replay_cutoffs(new_observations)
            ) as cutoffs:
                # Merge versions first, so a retry after a crash between the merges still sees
                # the same observations as new.
                versions_table.merge(
                    batch_id,
                    lambda stored_versions: mark_as_upserts(
                        build_revised_versions(
                            stored_versions,
                            stored_observations,
                            new_observations,
                            cutoffs,
                        )
                    ),
                    distinct_partitions(cutoffs, player_partition),
                )
                observations_table.merge(
                    batch_id, lambda _: mark_as_upserts(new_observations), sections=[]
                )

    # The archive may have changed since a previous run, and versions must match stored observations.
    is_restart = (job.folder / "sightings").exists()
    with cached_on_disk(
        extract_player_observations(job.load(BATTLE_HISTORY), live=False)
    ) as archived:
        observations_table.create_if_missing(archived.drop("minute"))
        versions_table.create_if_missing(
            versions_of(observations_table.read() if is_restart else archived)
        )
    job.add_sink(
        "merge",
        records.battles(job.read(BATTLE_MESSAGES), options.strict),
        upsert_batch,
    )
    job.run()
    return versions_table.read()


def _ensure_minute_column(observations: DataFrame) -> DataFrame:
    """Add the `minute` column if it is missing. Recomputing it would trigger another shuffle."""
    if "minute" in observations.columns:
        return observations
    return observations.withColumn("minute", floor_time(ARRIVAL_COL, MINUTE))


def _merge_consecutive_fragments(
    fragments: DataFrame, keys: list[str], precomputed_count: Column | None = None
) -> DataFrame:
    """Merge each group's consecutive fragments with equal `PROFILE_COLUMNS` into the first one.

    A run's observation count is the reverse cumulative count at its start minus that at the next
    run's start. A non-null `precomputed_count` overrides a fragment's reverse cumulative count.
    """
    desc_window = Window.partitionBy(*keys).orderBy(*map(desc, OBSERVATION_ORDER))
    reverse_cumsum = F.sum("n_sightings").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    profile = struct(*PROFILE_COLUMNS)
    remaining_count = col("n_onwards")
    is_run_start = ~profile.eqNullSafe(lead(profile).over(desc_window))
    temp_columns = {
        "starts": is_run_start,
        "n_onwards": coalesce(lit(precomputed_count), reverse_cumsum),
    }
    return (
        fragments.withColumns(temp_columns)
        .where("starts")
        .withColumn(
            "n_sightings",
            remaining_count - lag(remaining_count, default=0).over(desc_window),
        )
        .drop(*temp_columns)
    )
