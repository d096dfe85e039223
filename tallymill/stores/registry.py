"""Player registry: records keyed by nickname and updated from a command log.

Commands are applied in `seq` order, and duplicates are applied only once:

- 'upsert' requires all three fields and inserts or replaces the record for a nickname.
- 'delete' removes the record for a nickname, ignoring other fields. It can be reinserted later.
- 'get', 'list_all' and 'list_class' are read-only.

Incomplete commands and unknown ops are ignored. Nicknames and classes are matched exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.values import first_match
from tallymill.operators import timelines
from tallymill.operators.json_records import JsonField, RecordFormat
from tallymill.operators.keyed import latest_per_key
from tallymill.operators.running import LastNonNull, add_window_measures
from tallymill.operators.slicing import Slices

# JSON format of a player in API requests and responses.
PLAYER_RECORD = RecordFormat(
    (
        JsonField("nickname", "nickname", "string"),
        JsonField("characterClass", "character_class", "string"),
        JsonField("level", "player_level", "int32"),
    )
)

_FIELDS = ("character_class", "player_level")


def filter_upserts(commands: DataFrame) -> DataFrame:
    """Return the 'upsert' commands that have all required fields, including duplicates."""
    return commands.where(_is_upsert()).select("seq", *PLAYER_RECORD.columns)


def filter_deletes(commands: DataFrame) -> DataFrame:
    """Return the 'delete' commands with a non-null nickname, including duplicates."""
    return commands.where(_is_delete()).select("seq", "nickname")


def extract_writes(commands: DataFrame) -> DataFrame:
    """Return upserts and deletes, including duplicates. Deletes are tombstones with null fields."""
    return commands.where(_is_upsert() | _is_delete()).select(
        "seq", "nickname", *_write_value_columns()
    )


def _is_upsert() -> Column:
    has_name_and_class = F.isnotnull("nickname") & F.isnotnull("character_class")
    return (F.col("op") == "upsert") & has_name_and_class & F.isnotnull("player_level")


def _is_delete() -> Column:
    return (F.col("op") == "delete") & F.isnotnull("nickname")


def _write_value_columns() -> list[Column]:
    return [
        F.when(F.col("op") == "upsert", F.col(name)).alias(name) for name in _FIELDS
    ]


def get_latest_writes(records: DataFrame) -> DataFrame:
    """Return each nickname's latest write by `seq`, keeping tombstones to override late upserts."""
    return latest_per_key(records, "nickname", "seq")


def present(records: DataFrame) -> DataFrame:
    """Filter out tombstones (deleted records)."""
    return records.where(F.isnotnull("character_class"))


def replay_registry(registry: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply all commands to the registry. `last_seq` identifies a player's last upsert, if any."""
    records = registry.unionByName(extract_writes(commands), allowMissingColumns=True)
    return present(get_latest_writes(records)).withColumnRenamed("seq", "last_seq")


def net_changes(registry: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the log's net change per player: 'added', 'removed' or 'changed'."""
    old = registry.select(PLAYER_RECORD.columns).toDF(
        "nickname", "old_class", "old_level"
    )
    new = get_latest_writes(extract_writes(commands)).select(PLAYER_RECORD.columns)
    joined = new.toDF("nickname", "new_class", "new_level").join(
        old, "nickname", "left"
    )
    is_unchanged = F.struct("old_class", "old_level") == F.struct(
        "new_class", "new_level"
    )
    change_kind = first_match(
        [(F.isnull("old_class"), "added"), (F.isnull("new_class"), "removed")],
        "changed",
    )
    return joined.where(~is_unchanged).select(
        "nickname",
        change_kind.alias("change_kind"),
        "old_class",
        "old_level",
        "new_class",
        "new_level",
    )


def timeline(
    registry: DataFrame, commands: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Build the player timeline (see `operators.timelines`), including each row's `op`.

    The result has one row per stored player and per 'upsert', 'delete' and 'get'. `n_rows` is an
    optional upper bound on the number of commands.
    """
    is_get = F.col("op").eqNullSafe("get")
    command_log = commands.where(_is_upsert() | _is_delete() | is_get).select(
        "nickname", "seq", "op", *_write_value_columns()
    )
    slices = Slices.sample(command_log, "seq", key="nickname", n_rows=n_rows)
    deduplicated = slices.distinct(
        command_log.unionByName(registry, allowMissingColumns=True)
    )
    write_value = F.when(~is_get, F.struct(*_FIELDS))
    states = add_window_measures(
        deduplicated, slices, previous=LastNonNull(write_value, earlier_only=True)
    )

    def null_if_deleted(record: Column) -> Column:
        return F.when(record["character_class"].isNotNull(), record)

    return states.select(
        "nickname",
        "seq",
        "op",
        null_if_deleted(F.col("previous")).alias("before"),
        null_if_deleted(F.coalesce(write_value, "previous")).alias("after"),
    )


def build_change_timeline(registry: DataFrame, commands: DataFrame) -> DataFrame:
    """Build the timeline without lookups, for queries that depend only on writes."""
    return timeline(registry, commands.where(F.col("op") != "get"))


def build_lookup_replies(player_timeline: DataFrame) -> DataFrame:
    """Build the reply to each 'get': a `found` flag and the player's record as of that `seq`."""
    return player_timeline.where(F.col("op") == "get").select(
        "seq", "nickname", F.isnotnull("after").alias("found"), "after.*"
    )


def listings_of(player: Column) -> list[Column]:
    """Return the listing keys for a player record: 'all' and the key for its class."""
    return [
        F.when(player.isNotNull(), "all"),
        _class_listing_key(player["character_class"]),
    ]


def listing_requests(commands: DataFrame) -> DataFrame:
    """Return valid 'list_all' and 'list_class' commands with `listing`, including duplicates."""
    class_key = _class_listing_key(F.col("character_class"))
    listing = F.when(F.col("op") == "list_all", "all").otherwise(class_key)
    requests = commands.where(F.col("op").isin("list_all", "list_class"))
    return requests.select("seq", "op", listing.alias("listing")).dropna()


def _class_listing_key(character_class: Column) -> Column:
    return F.concat(F.lit("class:"), character_class)


def compute_listing_sizes(player_timeline: DataFrame, commands: DataFrame) -> DataFrame:
    """Return each listing request with its point-in-time record count, `n_records`."""
    requests = listing_requests(commands).distinct()
    return timelines.add_listing_sizes(player_timeline, requests, listings_of)


def get_listing_members(player_timeline: DataFrame) -> DataFrame:
    """Return each listing's player records, with the `seq` range in which each version is valid."""
    return timelines.build_listing_membership(player_timeline, "nickname", listings_of)


def get_listing_replies(player_timeline: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the players for all listing requests (see `timelines.build_listing_replies`)."""
    changes = timelines.listing_changes(player_timeline, listings_of)
    requests = listing_requests(commands).distinct()
    replies = timelines.build_listing_replies(changes, "nickname", requests)
    return replies.select("*", "record.*").drop("record")
