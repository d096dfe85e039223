"""Queries over the player registry's snapshot and typed command log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import records
from tallymill.operators import keyed, timelines
from tallymill.operators.running import sort_desc
from tallymill.plans import sql_fragments as sql
from tallymill.sinks.tables import publish
from tallymill.sources.feeds import feed
from tallymill.sources.tables import load_table, table_path
from tallymill.stores import registry
from tallymill.streaming.stores import StreamingPlayerRegistry
from tallymill.workspace import create_scratch_folder


def player_by_nickname(
    spark: SparkSession, data_dir: str, nickname: str = "grumble_newt77"
) -> DataFrame:
    """Return the stored player whose nickname matches exactly, if any."""
    return keyed.get_by_key(
        load_table(spark, data_dir, "players"), "nickname", nickname
    )


PLAYER_BY_NICKNAME_SQL = "SELECT * FROM players WHERE nickname = 'grumble_newt77'"


def players_by_class(
    spark: SparkSession, data_dir: str, character_class: str = "Mossguard"
) -> DataFrame:
    """Return the stored players whose character class matches exactly."""
    players = load_table(spark, data_dir, "players")
    return keyed.filter_equal(players, "character_class", character_class)


PLAYERS_BY_CLASS_SQL = "SELECT * FROM players WHERE character_class = 'Mossguard'"


def players_sorted_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored players by nickname in descending order."""
    return sort_desc(load_table(spark, data_dir, "players"), "nickname")


SORTED_PLAYERS_SQL = """
SELECT row_number() OVER (ORDER BY nickname DESC) - 1 AS sort_no, * FROM players
"""


def player_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registry as JSON Lines, one listing per class, and read it back."""
    output_path = create_scratch_folder(spark, "player-export")
    return records.export_players(spark, table_path(data_dir, "players"), output_path)


def player_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all upserts into the registry and publish the result as a new table."""
    players, commands = _store(spark, data_dir)
    merged = keyed.upsert(
        players, registry.filter_upserts(commands), "nickname", order_by="seq"
    )
    return publish(merged, create_scratch_folder(spark, "registry"))


MERGED_REGISTRY_SQL = f"""
WITH {sql.PLAYER_STATES}
SELECT DISTINCT ON (nickname) nickname, character_class, player_level
FROM writes
WHERE character_class IS NOT NULL
ORDER BY seq DESC NULLS LAST
"""


def player_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deletes to the registry and publish the result as a new table."""
    players, commands = _store(spark, data_dir)
    remaining = keyed.delete_keys(
        players, registry.filter_deletes(commands), "nickname"
    )
    return publish(remaining, create_scratch_folder(spark, "registry"))


REMAINING_PLAYERS_SQL = """
SELECT *
FROM players ANTI JOIN (SELECT nickname FROM player_commands WHERE op = 'delete') USING (nickname)
"""


def player_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all upserts and deletes and publish the registry as a new table."""
    replayed = registry.replay_registry(*_store(spark, data_dir))
    return publish(replayed, create_scratch_folder(spark, "registry"))


REPLAYED_REGISTRY_SQL = f"WITH {sql.PLAYER_STATES} SELECT * FROM replayed"


def stream_player_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the registry from a stream of out-of-order upserts and deletes."""
    players, commands = _store(spark, data_dir)
    job = StreamingPlayerRegistry(spark, create_scratch_folder(spark, "live-registry"))
    job.seed(players)
    return job.catch_up(feed(commands))


LIVE_REGISTRY_SQL = (
    f"WITH {sql.PLAYER_STATES} SELECT * EXCLUDE (last_seq) FROM replayed"
)


def player_lookup_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time reply to each nickname lookup."""
    return registry.build_lookup_replies(registry.timeline(*_store(spark, data_dir)))


LOOKUP_REPLIES_SQL = f"""
WITH {sql.PLAYER_STATES},
answers AS (
    SELECT c.seq, s.character_class, s.player_level
    FROM commands c JOIN states s USING (nickname)
    WHERE c.op = 'get' AND coalesce(s.seq < c.seq, true) AND coalesce(c.seq < s.next_seq, true)
)
SELECT seq, nickname, a.character_class IS NOT NULL AS found, a.character_class, a.player_level
FROM commands LEFT JOIN answers a USING (seq)
WHERE op = 'get'
"""


def player_list_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time player count for each listing request."""
    players, commands = _store(spark, data_dir)
    sizes = registry.compute_listing_sizes(
        registry.build_change_timeline(players, commands), commands
    )
    return sizes.drop("listing").withColumnRenamed("n_records", "n_players")


LIST_SIZES_SQL = f"""
WITH {sql.PLAYER_STATES}
SELECT c.seq, c.op, (
    SELECT count(s.character_class)
    FROM states s
    WHERE coalesce(s.seq < c.seq, true) AND coalesce(c.seq < s.next_seq, true)
      AND (c.op = 'list_all' OR s.character_class = c.character_class)
) AS n_players
FROM commands c
WHERE c.op = 'list_all' OR c.op = 'list_class' AND c.character_class IS NOT NULL
"""


def player_list_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player versions in each listing, with their `seq` validity intervals."""
    return registry.get_listing_members(
        registry.build_change_timeline(*_store(spark, data_dir))
    )


LIST_MEMBERS_SQL = f"""
WITH {sql.PLAYER_STATES},
versions AS (
    SELECT nickname, character_class, player_level, seq AS from_seq,
           lead(seq) OVER (PARTITION BY nickname ORDER BY seq NULLS FIRST) AS to_seq
    FROM states
    WHERE character_class IS DISTINCT FROM old_class OR player_level IS DISTINCT FROM old_level
)
SELECT unnest(['all', 'class:' || character_class]) AS listing, *
FROM versions
WHERE character_class IS NOT NULL
"""


def player_listing_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players for each listing request, collapsing consecutive identical replies."""
    players, commands = _store(spark, data_dir)
    replies = registry.get_listing_replies(
        registry.build_change_timeline(players, commands), commands
    )
    return publish(replies, create_scratch_folder(spark, "player-listings"))


def player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's version history (SCD Type 2), with `seq` validity intervals."""
    timeline = registry.build_change_timeline(*_store(spark, data_dir))
    history = timelines.build_version_history(timeline, "nickname")
    return publish(history, create_scratch_folder(spark, "player-history"))


PLAYER_HISTORY_SQL = f"""
WITH {sql.PLAYER_STATES}
SELECT nickname, count(character_class) OVER player AS version_no, character_class, player_level,
       seq AS from_seq, lead(seq) OVER player AS to_seq
FROM states
WHERE character_class IS DISTINCT FROM old_class OR player_level IS DISTINCT FROM old_level
WINDOW player AS (PARTITION BY nickname ORDER BY seq NULLS FIRST)
QUALIFY character_class IS NOT NULL
"""


def player_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the net changes between the registry snapshot and its final state."""
    changes = registry.net_changes(*_store(spark, data_dir))
    return publish(changes, create_scratch_folder(spark, "net-changes"))


NET_CHANGES_SQL = f"""
WITH {sql.PLAYER_STATES}
SELECT nickname,
       CASE WHEN p.nickname IS NULL THEN 'added'
            WHEN r.nickname IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       p.character_class AS old_class, p.player_level AS old_level,
       r.character_class AS new_class, r.player_level AS new_level
FROM players p FULL JOIN replayed r USING (nickname)
WHERE p.character_class IS DISTINCT FROM r.character_class
   OR p.player_level IS DISTINCT FROM r.player_level
"""


def _store(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "players"), load_table(
        spark, data_dir, "player_commands"
    )
