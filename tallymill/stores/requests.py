"""Decode a raw HTTP request log into typed commands.

Decoding preserves the input columns of a service's requests and adds:

- `op`: the command matching the method and path, or null if no route matches;
- `outcome`: 'ok', 'not_found' for an unknown route, or 'bad_request' for an invalid argument;
- `reject_reason`: why the request was rejected, or null if the outcome is 'ok';
- the command's arguments, which are null unless the outcome is 'ok'.

Decoding is row by row, so it works on streams. Malformed requests never raise an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.uri import (
    decode_path_segment,
    decode_query_value,
    parse_boolean,
    parse_integer,
    extract_path,
    extract_raw_parameter,
)
from tallymill.functions.values import first_match
from tallymill.operators.json_records import ingest_json
from tallymill.operators.projection import compute_once
from tallymill.stores.inventory import GUITAR_RECORD
from tallymill.stores.registry import PLAYER_RECORD

RAW_COLUMNS = ("sent_at", "http_method", "uri", "body")

# URI prefix for each service.
SERVICE_PREFIXES = {
    "guitar": "/api/guitar",
    "player": "/api/player",
    "item": "/api/item",
    "control": "/api/test",
}
OTHER_SERVICE = "other"

# GET routes that control the word counter, mapped to their commands.
CONTROL_ROUTES = {
    "/api/test/start_process": "start",
    "/api/test/stop_process": "stop",
    "/api/test/resume_process": "resume",
    "/api/test/get_offset": "get_offset",
    "/api/test/check": "check",
    "/api/test/hello": "hello",
}


def get_service_name(uri: Column) -> Column:
    """Return the name of the service whose prefix matches the URI, or `OTHER_SERVICE`."""
    cases = [
        (uri.startswith(prefix), name) for name, prefix in SERVICE_PREFIXES.items()
    ]
    return first_match(cases, OTHER_SERVICE)


def decode(requests: DataFrame, service: str) -> DataFrame:
    """Filter the requests to a single service and decode them."""
    return _DECODERS[service](
        requests.where(F.col("uri").startswith(SERVICE_PREFIXES[service]))
    )


def decode_requests(requests: DataFrame) -> DataFrame:
    """Decode all requests in one pass into `seq` and one struct per service (null if unmatched)."""
    result = requests.select("seq", F.struct(*RAW_COLUMNS).alias("raw"))
    for service, decoder in _DECODERS.items():
        matches_service = F.col("raw.uri").startswith(SERVICE_PREFIXES[service])
        masked = result.withColumns(
            {name: F.when(matches_service, F.col("raw")[name]) for name in RAW_COLUMNS}
        )
        decoded = decoder(masked)
        command = F.when(
            matches_service, F.struct(*decoded.columns[len(masked.columns) :])
        )
        result = decoded.select(*result.columns, command.alias(service))
    return result.drop("raw")


def filter_valid_requests(decoded: DataFrame) -> DataFrame:
    """Return the valid requests, which form the command log for their store."""
    return decoded.where(F.col("outcome") == "ok")


def _decode_guitar_requests(requests: DataFrame) -> DataFrame:
    """Decode guitar store requests into `guitar_id`, `quantity`, `in_stock`, `make` and `model`.

    POST /api/guitar/inventory?id=&quantity=   adjust
    GET  /api/guitar/inventory?inStock=        list_stock
    POST /api/guitar                           create, from the body
    GET  /api/guitar                           list_all
    GET  /api/guitar?id=                       find
    """
    uri, op = F.col("uri"), F.col("op")
    is_get = _method_is("GET")
    is_post = _method_is("POST")
    is_store_path = extract_path(uri) == "/api/guitar"
    is_inventory_path = extract_path(uri) == "/api/guitar/inventory"
    with_params = requests.withColumns(
        {
            f"_{name}": extract_raw_parameter(uri, name)
            for name in ("id", "quantity", "inStock")
        }
    )
    routed = compute_once(
        with_params,
        op=first_match(
            [
                (is_inventory_path & is_post, "adjust"),
                (is_inventory_path & is_get, "list_stock"),
                (is_store_path & is_post, "create"),
                (is_store_path & is_get & ~uri.contains("?"), "list_all"),
                (is_store_path & is_get & F.isnotnull("_id"), "find"),
            ]
        ),
        _guitar_id=parse_integer(decode_query_value(F.col("_id")), "bigint"),
        _change=parse_integer(decode_query_value(F.col("_quantity")), "int"),
        _in_stock=parse_boolean(decode_query_value(F.col("_inStock"))),
    )
    requires_id = op.isin("adjust", "find")
    validation_error = first_match(
        [
            (op == "create", F.col("reject_reason")),
            (requires_id & F.isnull("_guitar_id"), "bad_id"),
            ((op == "adjust") & F.isnull("_change"), "bad_quantity"),
            ((op == "list_stock") & F.isnull("_in_stock"), "bad_in_stock"),
        ]
    )
    return _derive_outcome(
        ingest_json(routed, F.when(op == "create", F.col("body")), GUITAR_RECORD),
        requests.columns,
        validation_error,
        guitar_id=F.when(requires_id, F.col("_guitar_id")),
        quantity=F.when(op == "adjust", F.col("_change")).otherwise(F.col("quantity")),
        in_stock=F.when(op == "list_stock", F.col("_in_stock")),
        make=F.col("make"),
        model=F.col("model"),
    )


def _decode_player_requests(requests: DataFrame) -> DataFrame:
    """Decode player registry requests into `nickname`, `character_class` and `player_level`.

    GET    /api/player/class/{class}   list_class
    GET    /api/player/{nickname}      get
    GET    /api/player...?nickname=    get
    GET    /api/player                 list_all, with or without a trailing '/'
    POST   /api/player...              upsert, from the body
    DELETE /api/player...              delete, from the body, which must be a complete record
    """
    uri, op = F.col("uri"), F.col("op")
    is_get = _method_is("GET")
    with_params = requests.withColumns(
        {
            "_class_segment": F.regexp_extract(
                extract_path(uri), r"\A/api/player/class/([^/]+)\z", 1
            ),
            "_name_segment": F.regexp_extract(
                extract_path(uri), r"\A/api/player/([^/]+)\z", 1
            ),
            "_name_parameter": extract_raw_parameter(uri, "nickname"),
        }
    )
    has_class = F.col("_class_segment") != ""
    has_name = F.col("_name_segment") != ""
    routed = compute_once(
        with_params,
        op=first_match(
            [
                (is_get & has_class, "list_class"),
                (is_get & (has_name | F.isnotnull("_name_parameter")), "get"),
                (
                    is_get & extract_path(uri).isin("/api/player", "/api/player/"),
                    "list_all",
                ),
                (_method_is("POST"), "upsert"),
                (_method_is("DELETE"), "delete"),
            ]
        ),
        _argument=F.when(
            has_class | has_name,
            decode_path_segment(F.concat("_class_segment", "_name_segment")),
        ).otherwise(decode_query_value(F.col("_name_parameter"))),
    )
    requires_body = op.isin("upsert", "delete")
    argument = F.col("_argument")
    validation_error = first_match(
        [
            (requires_body, F.col("reject_reason")),
            ((op != "list_all") & argument.isNull(), "bad_escape"),
        ]
    )
    return _derive_outcome(
        ingest_json(routed, F.when(requires_body, F.col("body")), PLAYER_RECORD),
        requests.columns,
        validation_error,
        nickname=F.when(op == "get", argument).otherwise(F.col("nickname")),
        character_class=F.when(op == "list_class", argument).otherwise(
            F.col("character_class")
        ),
        player_level=F.col("player_level"),
    )


def _decode_item_requests(requests: DataFrame) -> DataFrame:
    """Decode item requests with any HTTP method into `number1`, `number2` and `item_id`.

    /api/item/{number1}/{number2}   echo_numbers, for two digit-only values that fit a 32-bit int
    /api/item?id=                   echo_id, for any string
    """
    uri, op = F.col("uri"), F.col("op")
    pattern = r"\A/api/item/([0-9]+)/([0-9]+)\z"
    with_params = compute_once(
        requests,
        _first=parse_integer(F.regexp_extract(extract_path(uri), pattern, 1), "int"),
        _second=parse_integer(F.regexp_extract(extract_path(uri), pattern, 2), "int"),
        _id=extract_raw_parameter(uri, "id"),
    )
    routed = compute_once(
        with_params,
        op=first_match(
            [
                (F.isnotnull("_first") & F.isnotnull("_second"), "echo_numbers"),
                ((extract_path(uri) == "/api/item") & F.isnotnull("_id"), "echo_id"),
            ]
        ),
        _item_id=decode_query_value(F.col("_id")),
    )
    return _derive_outcome(
        routed,
        requests.columns,
        F.when((op == "echo_id") & F.isnull("_item_id"), "bad_escape"),
        number1=F.when(op == "echo_numbers", F.col("_first")),
        number2=F.when(op == "echo_numbers", F.col("_second")),
        item_id=F.when(op == "echo_id", F.col("_item_id")),
    )


def _decode_control_requests(requests: DataFrame) -> DataFrame:
    """Decode word counter control requests (see CONTROL_ROUTES), which take no arguments."""
    path = extract_path(F.col("uri"))
    op = first_match([(path == route, name) for route, name in CONTROL_ROUTES.items()])
    routed = requests.withColumn("op", F.when(_method_is("GET"), op))
    return _derive_outcome(routed, requests.columns, F.lit(None))


_DECODERS = {
    "guitar": _decode_guitar_requests,
    "player": _decode_player_requests,
    "item": _decode_item_requests,
    "control": _decode_control_requests,
}


def _method_is(method: str) -> Column:
    return F.col("http_method") == method


def _derive_outcome(
    routed: DataFrame,
    input_columns: list[str],
    validation_error: Column,
    **arguments: Column,
) -> DataFrame:
    """Derive the outcome from `op` and `validation_error`; null out arguments of rejected rows."""
    validated = routed.withColumn(
        "_reason", F.when(F.isnull("op"), "no_route").otherwise(validation_error)
    )
    is_ok = F.isnull("_reason")
    outcome = first_match([(is_ok, "ok"), (F.isnull("op"), "not_found")], "bad_request")
    return validated.select(
        *input_columns,
        "op",
        outcome.alias("outcome"),
        F.col("_reason").alias("reject_reason"),
        *(F.when(is_ok, value).alias(name) for name, value in arguments.items()),
    )
