"""Guitar store inventory, keyed by generated ids and updated from a command log.

Commands are deduplicated and applied in `seq` order:

- 'create' with a make and a model inserts a guitar with the next id. A null quantity defaults to 0.
- 'adjust' adds a signed quantity to a guitar that exists at that point. Stock can go negative.
- 'find', 'list_all' and 'list_stock' are read-only.

Incomplete commands and unknown ops have no effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.values import first_match
from tallymill.operators import timelines
from tallymill.operators.joins import lookup_many
from tallymill.operators.json_records import JsonField, RecordFormat
from tallymill.operators.keyed import (
    insert_records,
    next_free_id,
    assign_new_record_ids,
)
from tallymill.operators.running import RunningSum, add_window_measures
from tallymill.operators.slicing import Slices
from tallymill.workspace import materialize

# JSON format of a guitar in API requests and responses. The id is the key, not a record field.
GUITAR_RECORD = RecordFormat(
    (
        JsonField("make", "make", "string"),
        JsonField("model", "model", "string"),
        JsonField("quantity", "quantity", "int32", default=0),
    )
)


def filter_stock(inventory: DataFrame, in_stock: bool | None = None) -> DataFrame:
    """Return in-stock guitars, out-of-stock guitars or both (default), with an `in_stock` flag.

    Out of stock means a quantity of exactly 0. Oversold guitars are always excluded.
    """
    quantity = F.col("quantity")
    condition = {True: quantity > 0, False: quantity == 0, None: quantity >= 0}[
        in_stock
    ]
    return inventory.where(condition).withColumn("in_stock", quantity > 0)


def stock_by_make(inventory: DataFrame) -> DataFrame:
    """Count the in-stock, out-of-stock and oversold guitars for each make."""
    quantity = F.col("quantity")
    return inventory.groupBy("make").agg(
        F.count("*").alias("n_guitars"),
        F.count_if(quantity > 0).alias("n_in_stock"),
        F.count_if(quantity == 0).alias("n_out_of_stock"),
        F.count_if(quantity < 0).alias("n_negative"),
        F.sum(quantity).alias("net_quantity"),
    )


def is_create() -> Column:
    """Return a predicate matching complete 'create' commands, each of which consumes an id."""
    return (F.col("op") == "create") & F.isnotnull("make") & F.isnotnull("model")


def is_adjustment() -> Column:
    """Return a predicate matching complete 'adjust' commands."""
    return (
        (F.col("op") == "adjust") & F.isnotnull("guitar_id") & F.isnotnull("quantity")
    )


def filter_creates(commands: DataFrame) -> DataFrame:
    """Return the complete 'create' commands, including duplicates."""
    quantity = F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity")
    return commands.where(is_create()).select("seq", "make", "model", quantity)


def filter_adjustments(commands: DataFrame) -> DataFrame:
    """Return the complete 'adjust' commands, including duplicates."""
    quantity = F.col("quantity").cast("bigint")
    return commands.where(is_adjustment()).select("seq", "guitar_id", quantity)


def insert_guitars(inventory: DataFrame, commands: DataFrame) -> DataFrame:
    """Return existing and new guitars before adjustments. Only new ones have a `created_seq`."""
    all_guitars = insert_records(
        inventory, filter_creates(commands), "guitar_id", "seq"
    )
    return all_guitars.withColumnRenamed("seq", "created_seq")


def find_guitars(inventory: DataFrame, commands: DataFrame) -> DataFrame:
    """Look up the guitar for each 'find' command in the stored inventory snapshot."""
    finds = commands.where(F.col("op") == "find").select("seq", "guitar_id")
    slices = Slices.sample(finds, "seq", key="guitar_id")
    results = lookup_many(slices.distinct(finds), inventory, slices)
    return results.select("seq", "guitar_id", "found", *GUITAR_RECORD.columns)


def postings(commands: DataFrame, next_id: int) -> DataFrame:
    """Convert commands to inventory deltas that `settle` can aggregate in any order.

    A create becomes a guitar row with its new id; an adjustment has a null make and model.
    Ids are assigned sequentially from `next_id`, so the running count of creates shows whether an
    adjustment precedes its guitar's creation. This avoids a join on `guitar_id`.
    """
    adjustments = filter_adjustments(commands)
    is_for_new_id = F.col("guitar_id") >= next_id
    new_id_commands = filter_creates(commands).unionByName(
        adjustments.where(is_for_new_id), allowMissingColumns=True
    )
    slices = Slices.sample(new_id_commands, "seq")
    create_flag = F.isnotnull("make").cast("int")
    with_counts = add_window_measures(
        slices.distinct(new_id_commands), slices, n_created=RunningSum(create_flag)
    )
    last_assigned_id = F.col("n_created") - 1 + next_id
    new_id_deltas = (
        with_counts.withColumn("guitar_id", F.coalesce("guitar_id", last_assigned_id))
        .where(F.col("guitar_id") <= last_assigned_id)
        .drop("n_created")
    )
    old_id_deltas = adjustments.where(~is_for_new_id).distinct()
    return new_id_deltas.unionByName(old_id_deltas, allowMissingColumns=True).drop(
        "seq"
    )


def settle(rows: DataFrame) -> DataFrame:
    """Sum the deltas for each guitar. An id that has only adjustments keeps a null make."""
    sum_columns = [
        name for name in rows.columns if name not in ("guitar_id", "make", "model")
    ]
    return rows.groupBy("guitar_id").agg(
        F.max("make").alias("make"),
        F.max("model").alias("model"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )


def replay_inventory(inventory: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the inventory after applying all commands."""
    deltas = postings(commands, next_free_id(inventory, "guitar_id"))
    return settle(inventory.unionByName(deltas)).where(F.isnotnull("make"))


def find_unapplied_adjustments(inventory: DataFrame, commands: DataFrame) -> DataFrame:
    """Return rejected adjustments with a `reason`: 'incomplete', 'unknown_id' or 'too_early'."""
    adjustments = commands.where(F.col("op") == "adjust").select(
        "seq", "guitar_id", F.col("quantity").cast("bigint")
    )
    guitars = insert_guitars(inventory, commands).select("guitar_id", "created_seq")
    slices = Slices.sample(adjustments, "seq", key="guitar_id")
    joined = lookup_many(slices.distinct(adjustments), guitars, slices)
    reason = first_match(
        [
            (F.isnull("guitar_id") | F.isnull("quantity"), "incomplete"),
            (~F.col("found"), "unknown_id"),
            (F.col("created_seq") > F.col("seq"), "too_early"),
        ]
    )
    return joined.select(*adjustments.columns, reason.alias("reason")).where(
        F.isnotnull("reason")
    )


def timeline(
    inventory: DataFrame, commands: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Build the guitar timeline (see `operators.timelines`), including each row's `op`.

    It has one row per stored guitar and per 'create', 'adjust' and 'find' command. Failed commands
    have a null `before` and `after`. `n_rows` is an optional upper bound on the number of
    commands.
    """
    op = F.col("op")
    new_guitars = assign_new_record_ids(
        inventory, filter_creates(commands), "guitar_id", "seq", n_rows
    )
    initial_states = inventory.unionByName(
        materialize(new_guitars, "new-guitars"), allowMissingColumns=True
    )
    initial_rows = initial_states.select(
        "guitar_id",
        "seq",
        F.when(F.isnotnull("seq"), "create").alias("op"),
        _record(F.col("quantity")).alias("after"),
    )
    rejected = (
        commands.where((op == "create") & ~is_create()).select("seq", "op").distinct()
    )
    return (
        _build_command_timeline_rows(
            initial_states, commands.where(op.isin("adjust", "find")), n_rows
        )
        .unionByName(initial_rows, allowMissingColumns=True)
        .unionByName(rejected, allowMissingColumns=True)
    )


def build_change_timeline(inventory: DataFrame, commands: DataFrame) -> DataFrame:
    """Build the timeline without 'find' commands, for queries that depend only on changes."""
    return timeline(inventory, commands.where(F.col("op") != "find"))


def _build_command_timeline_rows(
    initial_states: DataFrame, commands: DataFrame, n_rows: int | None
) -> DataFrame:
    """Build timeline rows for commands that reference a guitar. A 'find' is a change of 0."""
    change = (
        F.when(F.col("op") == "find", 0).otherwise(F.col("quantity")).alias("change")
    )
    deltas = commands.select("guitar_id", "seq", "op", change)
    slices = Slices.sample(deltas, "seq", key="guitar_id", n_rows=n_rows)
    guitars = initial_states.withColumnRenamed("seq", "since")
    joined = lookup_many(slices.distinct(deltas), guitars, slices)

    exists = F.col("found") & (F.isnull("since") | (F.col("since") < F.col("seq")))
    applied = joined.withColumn("change", F.when(exists, F.col("change")))
    balances = add_window_measures(
        applied, slices, net_change=RunningSum(F.col("change"))
    )
    stock = F.col("quantity") + F.col("net_change")
    return balances.select(
        "guitar_id",
        "seq",
        "op",
        F.when(F.isnotnull("change"), _record(stock - F.col("change"))).alias("before"),
        F.when(F.isnotnull("change"), _record(stock)).alias("after"),
    )


def _record(quantity: Column) -> Column:
    return F.struct("make", "model", quantity.alias("quantity"))


def build_command_replies(guitar_timeline: DataFrame) -> DataFrame:
    """Build the reply to each 'create', 'adjust' and 'find': a `succeeded` flag and the guitar."""
    return guitar_timeline.where(F.isnotnull("seq")).select(
        "seq", "op", "guitar_id", F.isnotnull("after").alias("succeeded"), "after.*"
    )


def listings_of(guitar: Column) -> list[Column]:
    """Return the listings a guitar belongs to: 'all', plus one stock list unless it is oversold."""
    stock = guitar["quantity"]
    stock_list = first_match([(stock > 0, "in_stock"), (stock == 0, "out_of_stock")])
    return [F.when(guitar.isNotNull(), "all"), stock_list]


def listing_requests(commands: DataFrame) -> DataFrame:
    """Return complete 'list_all' and 'list_stock' commands with `listing`, including duplicates."""
    is_stock_list = F.col("op") == "list_stock"
    listing = first_match(
        [
            (F.col("op") == "list_all", "all"),
            (is_stock_list & F.col("in_stock"), "in_stock"),
            (is_stock_list & ~F.col("in_stock"), "out_of_stock"),
        ]
    )
    requests = commands.where(F.col("op").isin("list_all", "list_stock"))
    return requests.select("seq", "op", listing.alias("listing")).dropna()


def compute_listing_sizes(guitar_timeline: DataFrame, commands: DataFrame) -> DataFrame:
    """Return each listing request with its point-in-time result count, `n_records`."""
    requests = listing_requests(commands).distinct()
    return timelines.add_listing_sizes(guitar_timeline, requests, listings_of)


def get_listing_members(guitar_timeline: DataFrame) -> DataFrame:
    """Return the guitar records in each listing, with the `seq` interval in which each is valid."""
    return timelines.build_listing_membership(guitar_timeline, "guitar_id", listings_of)


def get_listing_replies(guitar_timeline: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the guitars for every listing request (see `timelines.build_listing_replies`)."""
    changes = timelines.listing_changes(guitar_timeline, listings_of)
    requests = listing_requests(commands).distinct()
    replies = timelines.build_listing_replies(changes, "guitar_id", requests)
    return replies.select("*", "record.*").drop("record")


def find_stockout_intervals(guitar_timeline: DataFrame) -> DataFrame:
    """Return each `seq` interval in which a guitar's stock was exactly 0, with its `n_finds`.

    `from_seq` is null if the guitar was out of stock in the stored inventory, and `to_seq` is null
    if the stockout is ongoing.
    """
    was_out_of_stock = F.col("before.quantity").eqNullSafe(0)
    is_out_of_stock = F.col("after.quantity").eqNullSafe(0)
    event_type = first_match(
        [
            (is_out_of_stock & ~was_out_of_stock, "begin"),
            (was_out_of_stock & ~is_out_of_stock, "end"),
            (is_out_of_stock & (F.col("op") == "find"), "find"),
        ]
    )
    classified = guitar_timeline.select("guitar_id", "seq", event_type.alias("kind"))
    events = materialize(classified.where(F.isnotnull("kind")), "stockout-events")

    is_start = F.col("kind") == "begin"
    is_end = F.col("kind") == "end"
    slices = Slices.sample(events, "seq", key="guitar_id")
    return (
        add_window_measures(events, slices, spell_no=RunningSum(is_start.cast("int")))
        .groupBy("guitar_id", "spell_no")
        .agg(
            F.max(F.when(is_start, F.col("seq"))).alias("from_seq"),
            F.max(F.when(is_end, F.col("seq"))).alias("to_seq"),
            F.count_if(F.col("kind") == "find").alias("n_finds"),
        )
    )
