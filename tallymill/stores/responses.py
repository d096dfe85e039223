"""Build a request log's HTTP responses: `seq`, `row_label`, `last_seq`, `status`, `body`, `listing`.

Each request produces one row labelled 'response'. An unknown route returns 404 and an invalid
argument returns 400. A write returns 200 with no body, even if its target record doesn't exist.
A lookup returns 404 for a missing guitar, and 200 with no body for a missing player.

Serializing the array for every listing request would duplicate the whole store each time. Instead,
the response references a `listing`, and each row labelled 'record:<key>' holds one member of that
listing, valid for all of its requests from `seq` to `last_seq`.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import ModuleType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.values import first_match
from tallymill.operators import timelines
from tallymill.operators.json_records import RecordFormat
from tallymill.stores import inventory, registry, requests
from tallymill.workspace import materialize, materialize_with_metrics

HTTP_STATUS_BY_OUTCOME = {"ok": 200, "bad_request": 400, "not_found": 404}
RESPONSE_LABEL = "response"
RECORD_LABEL = "record:"

_READ_OPS = ("find", "get", "list_all", "list_stock", "list_class")


def replay_requests(
    request_log: DataFrame, guitars: DataFrame, players: DataFrame, line_offset: int = 0
) -> DataFrame:
    """Replay a request log against both stores. 'get_offset' requests return `line_offset`."""
    decoded, n_rows = materialize_with_metrics(
        requests.decode_requests(request_log), "decoded"
    )
    guitar = _StoreReplay(
        "guitar", inventory, inventory.GUITAR_RECORD, "guitar_id", decoded
    )
    player = _StoreReplay(
        "player", registry, registry.PLAYER_RECORD, "nickname", decoded
    )
    guitar_timeline = guitar.timeline(guitars, n_rows)
    player_timeline = player.timeline(players, n_rows)

    responses = _build_stateless_responses(decoded, line_offset)
    responses = responses.union(guitar.listing_responses()).union(
        player.listing_responses()
    )
    responses = materialize(responses.distinct(), "responses")
    changes = guitar.listing_changes(guitar_timeline).union(
        player.listing_changes(player_timeline)
    )
    records = timelines.build_listing_replies(
        changes, "row_label", responses.where(F.isnotnull("listing"))
    )
    records = records.select(
        "first_seq", "row_label", "last_seq", F.lit(200), "record", "listing"
    )
    return (
        responses.union(guitar.lookups(guitar_timeline, "find", status_if_absent=404))
        .union(player.lookups(player_timeline, "get", status_if_absent=200))
        .union(records)
    )


def get_listing_records(responses: DataFrame, seq: int) -> DataFrame:
    """Return the `row_label` and `body` of each record for the listing request at `seq`."""
    is_response = F.col("row_label") == RESPONSE_LABEL
    response = responses.where(is_response & (F.col("seq") == seq)).first()
    if response is None or response.listing is None:
        raise LookupError(f"request {seq} asked for no listing")
    covers_seq = (F.col("seq") <= seq) & (F.col("last_seq") >= seq)
    records = responses.where(
        ~is_response & (F.col("listing") == response.listing) & covers_seq
    )
    return records.select("row_label", "body")


def iter_json_array(records: DataFrame) -> Iterator[str]:
    """Yield `get_listing_records` output as JSON array chunks, fetching one partition at a time."""
    yield "["
    for index, record in enumerate(records.select("body").toLocalIterator()):
        yield f",{record.body}" if index else record.body
    yield "]"


class _StoreReplay:
    """Replays one store's commands and serializes its keys and records for responses."""

    def __init__(
        self,
        name: str,
        store: ModuleType,
        record_format: RecordFormat,
        key: str,
        decoded: DataFrame,
    ) -> None:
        self._store = store
        self._record = record_format
        self._key = key
        self._listing = F.concat(F.lit(f"{name}/"), "listing").alias("listing")
        self._commands = requests.filter_valid_requests(
            decoded.select("seq", f"{name}.*")
        )

    def timeline(self, snapshot: DataFrame, n_rows: int) -> DataFrame:
        return materialize(
            self._store.timeline(snapshot, self._commands, n_rows), "timeline"
        )

    def lookups(self, timeline: DataFrame, op: str, status_if_absent: int) -> DataFrame:
        status = F.when(F.isnull("after"), status_if_absent).otherwise(200)
        return _build_responses(
            timeline.where(F.col("op") == op), status, self._json("after")
        )

    def listing_responses(self) -> DataFrame:
        listing_requests = self._store.listing_requests(self._commands)
        return _build_responses(
            listing_requests, F.lit(200), F.lit(None), self._listing
        )

    def listing_changes(self, timeline: DataFrame) -> DataFrame:
        label = F.concat(F.lit(RECORD_LABEL), F.col(self._key).cast("string")).alias(
            "row_label"
        )
        changes = timelines.listing_changes(timeline, self._store.listings_of)
        return changes.select(
            self._listing, label, "seq", *map(self._json, ("before", "after"))
        )

    def _json(self, state_column: str) -> Column:
        def get_field(name: str) -> Column:
            return F.col(name) if name == self._key else F.col(state_column)[name]

        return F.when(F.isnotnull(state_column), self._record.encode(get_field)).alias(
            state_column
        )


def _build_stateless_responses(decoded: DataFrame, line_offset: int) -> DataFrame:
    """Build the responses that don't require reading a store."""
    op, outcome = (
        F.coalesce(*(F.col(service)[name] for service in requests.SERVICE_PREFIXES))
        for name in ("op", "outcome")
    )
    status = first_match(
        [(outcome == name, code) for name, code in HTTP_STATUS_BY_OUTCOME.items()], 404
    )
    echo_payload = F.struct(
        "item.number1", "item.number2", F.col("item.item_id").alias("id")
    )
    body = first_match(
        [
            (F.col("item.outcome") == "ok", F.to_json(echo_payload)),
            (
                op == "get_offset",
                F.to_json(F.struct(F.lit(line_offset).alias("value"))),
            ),
        ]
    )
    reads_store = ((outcome == "ok") & op.isin(*_READ_OPS)).eqNullSafe(True)
    return _build_responses(decoded.where(~reads_store), status, body).distinct()


def _build_responses(
    df: DataFrame, status: Column, body: Column, listing: Column | None = None
) -> DataFrame:
    return df.select(
        "seq",
        F.lit(RESPONSE_LABEL).alias("row_label"),
        F.col("seq").alias("last_seq"),
        status.cast("bigint").alias("status"),
        body.cast("string").alias("body"),
        F.lit(listing).cast("string").alias("listing"),
    )
