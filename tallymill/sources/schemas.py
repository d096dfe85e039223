"""Explicit schemas, always used when reading the input tables.

In every log, `seq` defines the order in which messages are applied. It has gaps, and a redelivered
message appears as an exact duplicate. The same holds for `event_id` in the pager events and
for (`file_path`, `line_no`) in the line tasks.
"""

SCHEMAS = {
    "text_files": "file_id bigint, file_path string, modified_at timestamp_ntz, file_text string",
    "file_sizes": "file_path string, n_bytes bigint",
    "documents": "doc_id bigint, text string, lang string, source string",
    "line_tasks": (
        "file_path string, line_no bigint, last_idx bigint, line_text string,"
        " read_at timestamp_ntz"
    ),
    "count_commands": (
        "seq bigint, sent_at timestamp_ntz, op string, file_path string, line_offset bigint"
    ),
    "count_inbox": (
        "seq bigint, sent_at timestamp_ntz, counter_id bigint, op string, file_path string,"
        " line_offset bigint, line_text string"
    ),
    "guitars": "guitar_id bigint, make string, model string, quantity bigint",
    "guitar_commands": (
        "seq bigint, sent_at timestamp_ntz, op string, guitar_id bigint, make string,"
        " model string, quantity int, in_stock boolean"
    ),
    "players": "nickname string, character_class string, player_level bigint",
    "player_commands": (
        "seq bigint, sent_at timestamp_ntz, op string, nickname string, character_class string,"
        " player_level bigint"
    ),
    "api_requests": (
        "seq bigint, sent_at timestamp_ntz, http_method string, uri string, body string"
    ),
    "pager_events": (
        "event_id bigint, application string, description string, raised_at timestamp_ntz"
    ),
    "pager_roster": "slot bigint, engineer string",
    "pager_contacts": "engineer string, email string",
    "stream_elements": "seq bigint, stream_name string, int_value int, payload string",
}
