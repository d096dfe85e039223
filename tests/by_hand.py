"""Row-at-a-time reference implementations in plain Python, used to verify the Spark jobs."""

import json
import re
from operator import attrgetter
from types import SimpleNamespace
from urllib.parse import unquote_to_bytes

GUITAR_FIELDS = {"make": str, "model": str, "quantity": int}
PLAYER_FIELDS = {"nickname": str, "characterClass": str, "level": int}
INVALID_JSON = object()


def split_text(text, separator):
    parts = text.split(separator)
    while text and parts and parts[-1] == "":
        parts.pop()
    return parts


def word_count(text):
    return len(split_text(text, " "))


def sentences(line):
    return split_text(line, ". ")


def lines(text):
    return [line.decode() for line in (text or "").encode().splitlines()]


def tokens(line):
    return [token for token in line.split(" ") if token]


def folders(path):
    return [
        path[: index + 1] for index, character in enumerate(path) if character == "/"
    ]


def fits_signed_int(number, bits):
    return -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def parse_json_body(body, field_types):
    """Return the field values followed by the rejection reason (None for a valid body)."""
    document = parse_strict_json(body)
    if not isinstance(document, dict):
        return None, None, None, "malformed"
    document.setdefault("quantity", 0)
    if not field_types.keys() <= document.keys():
        return None, None, None, "missing_field"
    for name, field_type in field_types.items():
        if type(document[name]) is not field_type or (
            field_type is int and not fits_signed_int(document[name], 32)
        ):
            return None, None, None, "wrong_type"
    return *(document[name] for name in field_types), None


def unescape(text):
    if text is None or re.search("%(?![0-9a-fA-F]{2})", text):
        return None
    try:
        return unquote_to_bytes(text).decode()
    except UnicodeDecodeError:
        return None


def split_uri(uri):
    """Return the path and each query parameter's first value, decoded (None if undecodable)."""
    path, has_query, query = uri.partition("?")
    parameters = {}
    for pair in query.split("&") if has_query else ():
        name, _, value = pair.partition("=")
        parameters.setdefault(name, unescape(value.replace("+", " ")))
    return path, parameters


def parse_integer(text, bits):
    is_number = text is not None and re.fullmatch("[+-]?[0-9]+", text)
    return int(text) if is_number and fits_signed_int(int(text), bits) else None


def build_command(request, names, op=None, **arguments):
    outcome = (
        "not_found"
        if op is None
        else "bad_request" if None in arguments.values() else "ok"
    )
    values = dict.fromkeys(names) | (arguments if outcome == "ok" else {})
    return SimpleNamespace(seq=request.seq, op=op, outcome=outcome, **values)


def decode_guitar(request):
    names = ("guitar_id", "quantity", "in_stock", "make", "model")
    path, parameters = split_uri(request.uri)
    guitar_id = parse_integer(parameters.get("id"), 64)
    match request.http_method, path:
        case "POST", "/api/guitar/inventory":
            quantity = parse_integer(parameters.get("quantity"), 32)
            return build_command(
                request, names, "adjust", guitar_id=guitar_id, quantity=quantity
            )
        case "GET", "/api/guitar/inventory":
            in_stock = {"true": True, "false": False}.get(
                (parameters.get("inStock") or "").lower()
            )
            return build_command(request, names, "list_stock", in_stock=in_stock)
        case "POST", "/api/guitar":
            make, model, quantity, _ = parse_json_body(request.body, GUITAR_FIELDS)
            return build_command(
                request, names, "create", make=make, model=model, quantity=quantity
            )
        case "GET", "/api/guitar" if "?" not in request.uri:
            return build_command(request, names, "list_all")
        case "GET", "/api/guitar" if "id" in parameters:
            return build_command(request, names, "find", guitar_id=guitar_id)
    return build_command(request, names)


def decode_player(request):
    names = ("nickname", "character_class", "player_level")
    path, parameters = split_uri(request.uri)
    match request.http_method, path.removeprefix("/api/player").split("/"):
        case "GET", ["", "class", segment] if segment:
            return build_command(
                request, names, "list_class", character_class=unescape(segment)
            )
        case "GET", ["", segment] if segment:
            return build_command(request, names, "get", nickname=unescape(segment))
        case "GET", _ if "nickname" in parameters:
            return build_command(request, names, "get", nickname=parameters["nickname"])
        case "GET", [""] | ["", ""]:
            return build_command(request, names, "list_all")
        case "POST" | "DELETE", _:
            op = "upsert" if request.http_method == "POST" else "delete"
            return build_command(
                request,
                names,
                op,
                **dict(zip(names, parse_json_body(request.body, PLAYER_FIELDS))),
            )
    return build_command(request, names)


def decode_item(request):
    names = ("number1", "number2", "item_id")
    path, parameters = split_uri(request.uri)
    path_match = re.fullmatch("/api/item/([0-9]+)/([0-9]+)", path)
    if path_match and all(
        fits_signed_int(int(number), 32) for number in path_match.groups()
    ):
        first, second = map(int, path_match.groups())
        return build_command(
            request, names, "echo_numbers", number1=first, number2=second
        )
    if path == "/api/item" and "id" in parameters:
        return build_command(request, names, "echo_id", item_id=parameters["id"])
    return build_command(request, names)


def decode_requests(requests, service):
    decode = {"guitar": decode_guitar, "player": decode_player, "item": decode_item}[
        service
    ]
    sorted_requests = sorted(requests, key=attrgetter("seq"))
    return [
        decode(request)
        for request in sorted_requests
        if request.uri.startswith(f"/api/{service}")
    ]


class Store:
    """In-memory reference implementation of the guitar store."""

    def __init__(self, guitars):
        self.guitars = {g.guitar_id: (g.make, g.model, g.quantity) for g in guitars}

    def obey(self, command):
        """Apply one command. List commands return guitars; the others return (id, guitar)."""
        if command.op == "create":
            if None in (command.make, command.model):
                return None, None
            guitar_id = max(self.guitars, default=-1) + 1
            self.guitars[guitar_id] = (
                command.make,
                command.model,
                command.quantity or 0,
            )
            return guitar_id, self.guitars[guitar_id]
        if command.op == "adjust":
            if command.guitar_id not in self.guitars or command.quantity is None:
                return command.guitar_id, None
            make, model, quantity = self.guitars[command.guitar_id]
            self.guitars[command.guitar_id] = (make, model, quantity + command.quantity)
        if command.op in ("adjust", "find"):
            return command.guitar_id, self.guitars.get(command.guitar_id)
        if command.op == "list_all":
            return list(self.guitars.values())
        if command.op == "list_stock" and command.in_stock is not None:
            return [
                g
                for g in self.guitars.values()
                if (g[2] > 0 if command.in_stock else g[2] == 0)
            ]
        return None

    def rows(self):
        return [(guitar_id, *guitar) for guitar_id, guitar in self.guitars.items()]


class Registry:
    """In-memory reference implementation of the player registry."""

    def __init__(self, players):
        self.players = {
            player.nickname: tuple(vars(player).values()) for player in players
        }

    def obey(self, command):
        """Apply one command. List commands return players; a lookup returns a single player."""
        player = (command.nickname, command.character_class, command.player_level)
        if command.op == "upsert" and None not in player:
            self.players[command.nickname] = player
        elif command.op == "delete":
            self.players.pop(command.nickname, None)
        elif command.op == "get":
            return self.players.get(command.nickname)
        elif command.op == "list_all":
            return self.rows()
        elif command.op == "list_class" and command.character_class is not None:
            return [p for p in self.rows() if p[1] == command.character_class]
        return None

    def rows(self):
        return list(self.players.values())
