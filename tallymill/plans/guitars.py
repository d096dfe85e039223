"""Queries over the guitar store's inventory snapshot and typed command log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import records
from tallymill.operators import keyed, timelines
from tallymill.plans import sql_fragments as sql
from tallymill.sinks.tables import publish
from tallymill.sources.feeds import feed
from tallymill.sources.tables import load_table, table_path
from tallymill.stores import inventory
from tallymill.streaming.stores import StreamingInventory, StreamingGuitarStore
from tallymill.workspace import create_scratch_folder


def guitar_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored guitars without their ids."""
    guitars = load_table(spark, data_dir, "guitars")
    return keyed.list_records(guitars, inventory.GUITAR_RECORD.columns)


GUITAR_LIST_SQL = "SELECT make, model, quantity FROM guitars"


def guitar_stock_lists(
    spark: SparkSession, data_dir: str, in_stock: bool | None = None
) -> DataFrame:
    """Return the stored in-stock and out-of-stock guitars, optionally filtered by `in_stock`."""
    return inventory.filter_stock(load_table(spark, data_dir, "guitars"), in_stock)


STOCK_LISTS_SQL = "SELECT *, quantity > 0 AS in_stock FROM guitars WHERE quantity >= 0"


def guitar_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the inventory as JSON Lines and read it back."""
    output_path = create_scratch_folder(spark, "guitar-export")
    return records.export_guitars(spark, table_path(data_dir, "guitars"), output_path)


def guitar_bulk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all id lookups against the inventory snapshot."""
    return inventory.find_guitars(*_store(spark, data_dir))


BULK_LOOKUP_SQL = """
SELECT seq, guitar_id, make IS NOT NULL AS found, make, model, quantity
FROM (SELECT DISTINCT seq, guitar_id FROM guitar_commands WHERE op = 'find')
LEFT JOIN guitars USING (guitar_id)
"""


def guitar_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all new guitars with consecutive ids and publish the inventory as a new table."""
    updated = inventory.insert_guitars(*_store(spark, data_dir))
    return publish(updated, create_scratch_folder(spark, "inventory"))


INVENTORY_AFTER_INSERTS_SQL = f"WITH {sql.GUITAR_STATES} SELECT * FROM origins"


def guitar_add_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stock adjustments to the stored guitars and publish the result as a new table."""
    guitars, commands = _store(spark, data_dir)
    adjustments = inventory.filter_adjustments(commands).distinct()
    updated = keyed.add_quantity(guitars, adjustments, "guitar_id", "quantity")
    return publish(updated, create_scratch_folder(spark, "inventory"))


STOCK_BALANCES_SQL = f"""
WITH changes AS (
    SELECT DISTINCT seq, guitar_id, quantity AS change FROM guitar_commands WHERE op = 'adjust'
)
SELECT guitar_id, make, model, quantity + {sql.total("change")} AS quantity,
       count(change) AS n_changes
FROM guitars LEFT JOIN changes USING (guitar_id)
GROUP BY guitar_id, make, model, quantity
"""

ADJUSTED_INVENTORY_SQL = f"SELECT * EXCLUDE (n_changes) FROM ({STOCK_BALANCES_SQL})"


def stream_guitar_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the stored guitars' stock balances from an unordered stream of adjustments."""
    guitars, commands = _store(spark, data_dir)
    job = StreamingInventory(spark, create_scratch_folder(spark, "live-stock"))
    job.seed(guitars)
    return job.catch_up(feed(commands))


def guitar_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all creates and stock adjustments and publish the inventory as a new table."""
    replayed = inventory.replay_inventory(*_store(spark, data_dir))
    return publish(replayed, create_scratch_folder(spark, "inventory"))


REPLAYED_INVENTORY_SQL = f"WITH {sql.GUITAR_STATES} SELECT * FROM replayed"


def stream_guitar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the inventory from micro-batches of creates and stock adjustments."""
    guitars, commands = _store(spark, data_dir)
    job = StreamingGuitarStore(spark, create_scratch_folder(spark, "live-store"))
    job.seed(guitars)
    return job.catch_up(feed(commands, ascending="seq"))


def guitar_stock_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-stock, out-of-stock and oversold guitars per make in the replayed inventory."""
    return inventory.stock_by_make(inventory.replay_inventory(*_store(spark, data_dir)))


STOCK_BY_MAKE_SQL = f"""
WITH {sql.GUITAR_STATES}
SELECT make, count(*) AS n_guitars, count(*) FILTER (quantity > 0) AS n_in_stock,
       count(*) FILTER (quantity = 0) AS n_out_of_stock,
       count(*) FILTER (quantity < 0) AS n_negative, sum(quantity)::BIGINT AS net_quantity
FROM replayed
GROUP BY make
"""


def guitar_command_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time reply to each create, stock adjustment and lookup."""
    return inventory.build_command_replies(inventory.timeline(*_store(spark, data_dir)))


COMMAND_REPLIES_SQL = f"""
WITH {sql.GUITAR_STATES}
SELECT seq, c.op, if(c.op = 'create', s.guitar_id, c.guitar_id) AS guitar_id,
       s.make IS NOT NULL AS succeeded, s.make, s.model, s.quantity
FROM commands c LEFT JOIN states s USING (seq)
WHERE c.op IN ('create', 'adjust', 'find')
"""


def guitar_list_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time guitar count for each listing request."""
    guitars, commands = _store(spark, data_dir)
    sizes = inventory.compute_listing_sizes(
        inventory.build_change_timeline(guitars, commands), commands
    )
    return sizes.drop("listing").withColumnRenamed("n_records", "n_guitars")


LIST_SIZES_SQL = f"""
WITH {sql.GUITAR_STATES},
steps AS (
    SELECT seq, NULL AS op, NULL AS in_stock, (op = 'create')::INT AS to_all,
           (quantity > 0)::INT - coalesce(old_quantity > 0, false)::INT AS to_in,
           (quantity = 0)::INT - coalesce(old_quantity = 0, false)::INT AS to_out
    FROM states
    UNION ALL
    SELECT seq, op, in_stock, 0, 0, 0
    FROM commands
    WHERE op = 'list_all' OR op = 'list_stock' AND in_stock IS NOT NULL
)
SELECT seq, op,
       CASE WHEN op = 'list_all' THEN sum(to_all) OVER log
            WHEN in_stock THEN sum(to_in) OVER log
            ELSE sum(to_out) OVER log END::BIGINT AS n_guitars
FROM steps
WINDOW log AS (ORDER BY seq NULLS FIRST)
QUALIFY op IS NOT NULL
"""


def guitar_list_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guitar versions in each listing, with their `seq` validity intervals."""
    return inventory.get_listing_members(
        inventory.build_change_timeline(*_store(spark, data_dir))
    )


LIST_MEMBERS_SQL = f"""
WITH {sql.GUITAR_STATES},
versions AS (
    SELECT guitar_id, make, model, quantity, seq AS from_seq,
           lead(seq) OVER (PARTITION BY guitar_id ORDER BY seq NULLS FIRST) AS to_seq
    FROM states
    WHERE quantity IS DISTINCT FROM old_quantity
)
SELECT 'all' AS listing, * FROM versions
UNION ALL
SELECT if(quantity > 0, 'in_stock', 'out_of_stock'), * FROM versions WHERE quantity >= 0
"""


def guitar_listing_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guitars for each listing request, collapsing consecutive identical replies."""
    guitars, commands = _store(spark, data_dir)
    replies = inventory.get_listing_replies(
        inventory.build_change_timeline(guitars, commands), commands
    )
    return publish(replies, create_scratch_folder(spark, "guitar-listings"))


def guitar_lost_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock adjustments that the store silently ignores, with the reason for each."""
    return inventory.find_unapplied_adjustments(*_store(spark, data_dir))


UNAPPLIED_ADJUSTMENTS_SQL = f"""
WITH {sql.GUITAR_STATES}
SELECT seq, guitar_id, quantity::BIGINT AS quantity,
       CASE WHEN guitar_id IS NULL OR quantity IS NULL THEN 'incomplete'
            WHEN guitar_id IN (SELECT guitar_id FROM origins) THEN 'too_early'
            ELSE 'unknown_id' END AS reason
FROM commands ANTI JOIN applied USING (seq)
WHERE op = 'adjust'
"""


def guitar_stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each guitar's stockout intervals, with the number of lookups in each interval."""
    return inventory.find_stockout_intervals(
        inventory.timeline(*_store(spark, data_dir))
    )


STOCKOUT_INTERVALS_SQL = f"""
WITH {sql.GUITAR_STATES},
numbered AS (
    SELECT *, quantity = 0 AND old_quantity IS DISTINCT FROM 0 AS begins,
           count(*) FILTER (begins) OVER (PARTITION BY guitar_id ORDER BY seq NULLS FIRST)
               AS spell_no
    FROM states
    WHERE quantity = 0 OR old_quantity = 0
)
SELECT guitar_id, spell_no, max(seq) FILTER (begins) AS from_seq,
       max(seq) FILTER (quantity <> 0) AS to_seq, count(*) FILTER (op = 'find') AS n_finds
FROM numbered
GROUP BY guitar_id, spell_no
"""


def guitar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each guitar's stock level history (SCD Type 2), with `seq` validity intervals."""
    timeline = inventory.build_change_timeline(*_store(spark, data_dir))
    history = timelines.build_version_history(timeline, "guitar_id")
    return publish(history, create_scratch_folder(spark, "guitar-history"))


GUITAR_HISTORY_SQL = f"""
WITH {sql.GUITAR_STATES}
SELECT guitar_id, row_number() OVER guitar AS version_no, make, model, quantity,
       seq AS from_seq, lead(seq) OVER guitar AS to_seq
FROM states
WHERE quantity IS DISTINCT FROM old_quantity
WINDOW guitar AS (PARTITION BY guitar_id ORDER BY seq NULLS FIRST)
"""


def _store(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "guitars"), load_table(
        spark, data_dir, "guitar_commands"
    )
