"""Small test tables with a high density of edge cases.

All content is synthetic, including the deliberately malformed requests and the addresses.
Every log has a hot key, nulls, a heavily duplicated row, and sequence numbers that range from
negative values to far beyond 32 bits.
"""

import json
import random
from datetime import datetime, timedelta
from urllib.parse import quote, quote_plus

import pyarrow.parquet as pq

from tallymill.sources.schemas import SCHEMAS
from tests.helpers import create_arrow_table

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
LONG_MAX = 2**63 - 1

TEXT_ATOMS = [
    "a",
    "b",
    "A",
    "é",
    "e\u0301",
    "ж",
    "🦔",
    " ",
    " ",
    " ",
    "  ",
    ". ",
    ". ",
    ".",
    "\t",
]
TEXT_ATOMS += [
    "\u00a0",
    "\u3000",
    "\u2028",
    "\u0085",
    "\f",
    "\ufeff",
    "ｚ",
    "%s",
    "{x}",
]
TERMINATORS = ["\n", "\n", "\r\n", "\r"]
PATHS = [
    "/a/b/c.txt",
    "/a/B/c.txt",
    "/a/d",
    "/top",
    "bare",
    "rel/x",
    "/a//e",
    "/ж/ y/",
    "",
    "/",
]
NICKNAMES = [
    "grumble_newt77",
    "Grumble_newt77",
    "grumble_newt77 ",
    "é",
    "e\u0301",
    "a/b",
    "a+b",
]
NICKNAMES += [
    "a b",
    "100%",
    'q"\\',
    "🦔",
    "ｚ",
    "\ufffd",
    "class",
    "a",
    "ab",
    "",
    "x\ny",
]
CLASSES = [
    "Mossguard",
    "mossguard",
    "Mossguard ",
    "",
    "all",
    "a/b=c",
    "Тень",
    "x" * 300,
]

JSON_VALUES = [
    '"x"',
    '""',
    '"7"',
    '" 7"',
    '"null"',
    r'"\u00e9\ud83e\udd94\n\/"',
    "7",
    "-0",
    "-7",
]
JSON_VALUES += [
    r'"\" \u0022 \"\u0022"',
    r'"\\u0022 \\\u0022 \\"',
    r'"\\\" "',
    "0",
    "null",
]
JSON_VALUES += [
    str(INT_MAX),
    str(INT_MIN),
    str(INT_MAX + 1),
    str(INT_MIN - 1),
    "1" + "0" * 45,
]
JSON_VALUES += [
    "2.0",
    "2.5",
    "1e3",
    "1E0",
    "1e999",
    "true",
    "[]",
    '["x"]',
    "{}",
    '{"make": "n"}',
]
JSON_VALUES += ['{"a": 1, "a": 2}', '[{"b": {"a": 1, "a": 2}, "level": 3}]']
BROKEN_JSON = [
    "",
    " ",
    "07",
    "+7",
    "7.",
    ".5",
    "-",
    "NaN",
    "Infinity",
    "'x'",
    '"x',
    '"a\tb"',
    "x",
]
BROKEN_JSON += [
    r'"\q"',
    r'"\u12"',
    "7 7",
    "7,7",
    "7]",
    "7}",
    '"x"]}',
    "[7,]",
    "/**/7",
    "\ufeff7",
]
BROKEN_JSON += ["\u00a07", "\f7", "True", "nul"]

NUMBERS = [
    "0",
    "3",
    "-1",
    "%2B4",
    "+4",
    "4+",
    "4%0A",
    "04",
    "%33",
    "1.5",
    "",
    "x",
    "٣",
    "%",
    "-0",
]
NUMBERS += [
    str(INT_MAX),
    str(INT_MAX + 1),
    str(INT_MIN),
    str(LONG_MAX),
    str(LONG_MAX + 1),
]
NUMBERS += ["0" * 30 + "7"]
FLAGS = ["true", "false", "TRUE", "fAlse", "%74rue", "yes", "1", "", "true+", "falſe"]
ESCAPES = [
    "%zz",
    "%4",
    "%",
    "%+1",
    "%-0",
    "%FF",
    "%C3",
    "%C3x%A9",
    "%ED%A0%80",
    "%C0%80",
    "a%00b",
]
ESCAPES += [
    "%ef%bf%bd",
    "%EF%BF%BD%FF",
    "%C3%EF%BF%BD%A9",
    "%2541",
    "é+%C3%A9",
    "a=b?c",
    "#x",
]


def generate_tables(seed=7):
    rng = random.Random(seed)
    texts = [
        None,
        "",
        "\n",
        "\r\r",
        "\r\n\r",
        " ",
        "\ufeff",
        "\ufeff  \nx",
        "a \r",
        ". . ",
    ]
    texts += [text(rng, rng.randrange(1, 30)) for _ in range(40)] + [text(rng, 400)]
    texts.sort(key=lambda content: not (content or "").startswith("\ufeff "))
    numbered_texts = list(zip(random_sequence_numbers(rng, len(texts)), texts))
    return {
        "text_files": [
            (n, rng.choice(PATHS), random_timestamp(rng, 20 * 24), t)
            for n, t in numbered_texts
        ],
        "documents": [
            (n, t, rng.choice(["en", "EN", None]), rng.choice(["", None]))
            for n, t in numbered_texts
        ],
        "line_tasks": add_duplicates(rng, line_tasks(rng)),
        "count_commands": generate_log(rng, 150, count_command),
        "guitars": [
            (n, *random_guitar(rng), rng.randint(-1, 2)) for n in (-4, 3, 5, 6, 9, 10)
        ],
        "guitar_commands": generate_log(rng, 500, guitar_command),
        "players": [
            (name, rng.choice(CLASSES), rng.randrange(2)) for name in NICKNAMES[::2]
        ]
        + [(f"idle{n}", rng.choice(CLASSES), 2**40 + n) for n in range(30)],
        "player_commands": generate_log(rng, 400, player_command),
        "api_requests": generate_log(rng, 2500, api_request),
        "pager_events": add_duplicates(
            rng, [(n, *random_alert(rng)) for n in random_sequence_numbers(rng, 300)]
        ),
        "pager_roster": [(40, "ada"), (-2, "bo"), (7, "cy"), (8, "ada")],
        "pager_contacts": [
            ("ada", "ada@example.com"),
            ("Bo", "bo@example.com"),
            ("cy", ""),
        ],
        "stream_elements": [
            (n, *element(rng)) for n in random_sequence_numbers(rng, 400)
        ],
        "count_inbox": generate_log(rng, 600, inbox_message),
    }


def write_tables(output_dir, tables):
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def random_line(rng):
    return "".join(rng.choices(TEXT_ATOMS, k=rng.choice([0, 1, 1, 2, 3, 5, 9, 20])))


def text(rng, n_lines):
    return "".join(
        random_line(rng) + rng.choice(TERMINATORS) for _ in range(n_lines)
    ) + random_line(rng)


def maybe_null(rng, value, null_probability=0.1):
    return None if rng.random() < null_probability else value


def skewed_choice(rng, values):
    return values[0] if rng.random() < 0.35 else rng.choice(values)


def random_sequence_numbers(rng, n):
    seq, sequence_numbers = -20, []
    for _ in range(n):
        seq += rng.choice([1, 1, 1, 2, 7]) if rng.random() < 0.97 else 2**50 + 1
        sequence_numbers.append(seq)
    return sequence_numbers


def random_timestamp(rng, hours):
    """Return a nullable timestamp near the start of DST, on or just off a 5-minute boundary."""
    boundary = datetime(2025, 3, 9) + timedelta(minutes=5 * rng.randrange(12 * hours))
    return maybe_null(rng, boundary + timedelta(microseconds=rng.choice([0, 0, 1, -1])))


def add_duplicates(rng, rows):
    rows = (
        rows + rng.sample(rows, len(rows) // 8) + [rng.choice(rows)] * (len(rows) // 3)
    )
    rng.shuffle(rows)
    return rows


def generate_log(rng, n, message_factory):
    return add_duplicates(
        rng,
        [
            (seq, random_timestamp(rng, 9), *message_factory(rng))
            for seq in random_sequence_numbers(rng, n)
        ],
    )


def line_tasks(rng):
    line_indexes_by_file = [
        [
            n
            for n in range(700)
            if n not in (63, 64, 127, 191, 300) and not 320 <= n < 460
        ],
        range(130),
        range(1, 4),
        [0],
        [0, 2, 4, 63, 64, 99, 100, 2**33],
        range(64, 128),
        range(40),
        [-9, 5],
        [-70, -1, 0, 1, 2],
        [-3],
    ]
    last_indexes = [720, 129, 3, 0, 2**33 + 5, None, 39, 2, 3, -2]
    return [
        (
            path,
            line_idx,
            maybe_null(rng, last_idx),
            random_line(rng),
            random_timestamp(rng, 6),
        )
        for path, line_indexes, last_idx in zip(
            PATHS, line_indexes_by_file, last_indexes
        )
        for line_idx in line_indexes
    ]


def count_command(rng):
    op = rng.choice(["start", "stop", "resume", "resume", "STOP"] + ["get_offset"] * 3)
    offset = rng.choice([None, -3, 0, 0, 1, 64, 330, 699, 700, 2**33, LONG_MAX])
    return op, maybe_null(rng, skewed_choice(rng, [*PATHS, "/unknown"])), offset


def inbox_message(rng):
    counter_id = skewed_choice(rng, range(12))
    if rng.random() < 0.6:
        return counter_id, "line", None, None, maybe_null(rng, random_line(rng))
    op = rng.choice(["start", "stop", "resume", "STOP", "get_offset", "get_offset"])
    return (
        counter_id,
        op,
        maybe_null(rng, "/a"),
        maybe_null(rng, rng.choice([-1, 0, 1, 3, 2**62])),
        None,
    )


def random_guitar(rng):
    return rng.choice(["Oak", "oak", "Oak ", "", "Ü"]), rng.choice(
        ["914", "", 'a"\\\n\r\u2028b']
    )


def guitar_command(rng):
    op = rng.choice(
        ["adjust"] * 5 + ["find", "find", "create", "list_all", "list_stock", "ADJUST"]
    )
    quantity = rng.choice([0, 1, -1] * 30 + [INT_MAX, INT_MAX, INT_MIN])
    guitar_id = skewed_choice(rng, [14, 5, 5, 5, 5, 5, 5, 5, *range(-5, 60), LONG_MAX])
    fields = (guitar_id, *random_guitar(rng), quantity, rng.random() < 0.5)
    return op, *(maybe_null(rng, field) for field in fields)


def player_command(rng):
    op = rng.choice(
        ["upsert"] * 4 + ["delete", "get", "get", "list_all", "list_class", "UPSERT"]
    )
    fields = (
        skewed_choice(rng, NICKNAMES),
        skewed_choice(rng, CLASSES),
        rng.randrange(2),
    )
    return op, *(maybe_null(rng, field) for field in fields)


def random_json_body(rng, fields):
    pairs = [
        (name, json.dumps(value, ensure_ascii=rng.random() < 0.5))
        for name, value in fields
    ]
    while rng.random() < 0.35:
        name = rng.choice(
            [*dict(fields), "extra", "MAKE", " make", "level ", r"m\u0061ke"]
        )
        pairs.append(
            (name, rng.choice(JSON_VALUES if rng.random() < 0.75 else BROKEN_JSON))
        )
    rng.shuffle(pairs)
    selected_pairs = pairs[rng.random() < 0.15 :]
    body = (
        "{"
        + rng.choice([",", ",\r\n\t"]).join(f'"{n}": {v}' for n, v in selected_pairs)
        + "}"
    )
    mutated_bodies = [
        None,
        body[:-1],
        body + body,
        f"[{body}]",
        body + ",{}",
        body + "]}",
        f" \n{body}\t",
    ]
    mutated_bodies += [
        body.replace('"', "'"),
        body[:-1] + ",}",
        rng.choice(JSON_VALUES + BROKEN_JSON),
    ]
    return body if rng.random() < 0.8 else rng.choice(mutated_bodies)


def api_request(rng):
    def random_number():
        return (
            rng.choice(NUMBERS)
            if rng.random() < 0.3
            else str(skewed_choice(rng, [14, *range(-2, 30)]))
        )

    def random_encoded_value(values, encode):
        return (
            rng.choice(ESCAPES)
            if rng.random() < 0.25
            else encode(skewed_choice(rng, values), safe="")
        )

    def build_query(**parameters):
        pairs = [f"{name}={value}" for name, value in parameters.items()]
        name = rng.choice(list(parameters))
        while rng.random() < 0.25:
            pairs.append(
                rng.choice(["", name, f"{name}=1", f"x{name}=1", f"p=?{name}=1", "p=%"])
            )
        rng.shuffle(pairs)
        return "?" + "&".join(pairs[rng.random() < 0.08 :])

    nickname_query = build_query(nickname=random_encoded_value(NICKNAMES, quote_plus))
    quantity_delta = (
        rng.choice(NUMBERS) if rng.random() < 0.2 else rng.choice(["1", "-1"])
    )
    guitar_body = random_json_body(
        rng, [*zip(("make", "model"), random_guitar(rng)), ("quantity", 1)]
    )
    fields = (skewed_choice(rng, NICKNAMES), rng.choice(CLASSES), rng.randrange(2))
    player_body = random_json_body(
        rng, list(zip(("nickname", "characterClass", "level"), fields))
    )
    method, path, query_string, body = rng.choice(
        [
            (
                "POST",
                "/api/guitar/inventory",
                build_query(id=random_number(), quantity=quantity_delta),
                None,
            ),
            (
                "GET",
                "/api/guitar/inventory",
                build_query(inStock=rng.choice(FLAGS)),
                None,
            ),
            (
                "POST",
                "/api/guitar",
                rng.choice(["", "", "?quantity=9&id=5"]),
                guitar_body,
            ),
            ("POST", "/api/guitar", "", guitar_body),
            (
                "GET",
                "/api/guitar",
                rng.choice(["", build_query(id=random_number())]),
                guitar_body,
            ),
            ("POST", "/api/player", rng.choice(["", "?nickname=%"]), player_body),
            ("POST", "/api/player", "", player_body),
            ("DELETE", "/api/player", "", player_body),
            ("GET", "/api/player", rng.choice(["", nickname_query]), ""),
            (
                "GET",
                f"/api/player/{random_encoded_value(NICKNAMES, quote)}",
                rng.choice(["", nickname_query]),
                player_body,
            ),
            (
                "GET",
                f"/api/player/class/{random_encoded_value(CLASSES, quote)}",
                "",
                None,
            ),
            (
                "GET",
                f"/api/item/{random_number()}/{random_number()}",
                rng.choice(["", "?id=%"]),
                None,
            ),
            (
                "GET",
                "/api/item",
                build_query(id=random_encoded_value(NICKNAMES, quote_plus)),
                None,
            ),
            (
                "GET",
                f"/api/test/{rng.choice(['get_offset', 'stop_process', 'hello'])}",
                "",
                None,
            ),
            ("GET", rng.choice(["", "/", "/API/guitar", "/x?/api/player"]), "", None),
        ]
    )
    if rng.random() < 0.08:
        method = rng.choice(["GET", "POST", "DELETE", "PUT", "get"])
    if rng.random() < 0.08:
        path += rng.choice(["/", "s", "/x", "//", "\n"])
    return method, path + query_string, body


def random_alert(rng):
    application = skewed_choice(
        rng, ["till-gateway", "till-gateway ", "TILL-GATEWAY", "", None, None]
    )
    return (
        application,
        maybe_null(rng, text(rng, rng.randrange(2))),
        random_timestamp(rng, 12),
    )


def element(rng):
    name = skewed_choice(
        rng, ["main", "Main", "", "untyped", *"abcdefghijklmnopqrstuvwxyz"]
    )
    value = maybe_null(
        rng, rng.choice([0, 1, 1, 1, 2, -1, INT_MAX, INT_MAX, INT_MIN]), 0.3
    )
    padding = rng.choice(["", "", " \t\r\n"])
    payload = maybe_null(rng, padding + rng.choice(JSON_VALUES + BROKEN_JSON) + padding)
    return name, None if name == "untyped" else value, payload
