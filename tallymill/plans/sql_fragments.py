"""DuckDB expressions and common table expressions shared by the queries' SQL statements."""


def words(text_expr: str) -> str:
    """Build a SQL expression that counts the words in a line or sentence."""
    trimmed_expr = f"rtrim({text_expr}, ' ')"
    return (
        f"CASE WHEN {text_expr} = '' THEN 1 WHEN {trimmed_expr} = '' THEN 0"
        f" ELSE len(string_split({trimmed_expr}, ' ')) END"
    )


def lines(text_expr: str) -> str:
    """Build a SQL expression that splits text into a list of lines."""
    return (
        rf"CASE WHEN coalesce({text_expr}, '') = '' THEN []"
        rf" ELSE regexp_split_to_array(regexp_replace({text_expr}, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')"
        " END"
    )


def sentences(line_expr: str) -> str:
    """Build a SQL expression that splits a line into a list of sentences."""
    return (
        rf"CASE WHEN regexp_full_match({line_expr}, '(\. )+') THEN []"
        rf" ELSE string_split(regexp_replace({line_expr}, '(\. )+$', ''), '. ') END"
    )


def total(value_expr: str) -> str:
    """Build a SQL sum that returns 0 for empty input."""
    return f"coalesce(sum({value_expr}), 0)::BIGINT"


FILE_LINES = f"""
file_lines AS (
    SELECT *, {words("line_text")} AS n_words
    FROM (
        SELECT file_id, generate_subscripts(pieces, 1) - 1 AS line_no, unnest(pieces) AS line_text
        FROM (SELECT file_id, {lines("file_text")} AS pieces FROM text_files)
    )
)"""

FILE_TOTALS = f"""{FILE_LINES},
file_totals AS (
    SELECT file_id, file_path, modified_at,
           count(line_no) AS n_lines, {total("n_words")} AS total_words
    FROM text_files LEFT JOIN file_lines USING (file_id)
    GROUP BY ALL
)"""

TASK_LINES = f"""
task_lines AS (SELECT DISTINCT *, {words("line_text")} AS n_words FROM line_tasks)"""

JOB_STATES = """
commands AS (SELECT DISTINCT * FROM count_commands),
switched AS (
    SELECT seq, op,
           coalesce(last_value(CASE WHEN op IN ('start', 'resume') THEN true
                                    WHEN op = 'stop' THEN false END IGNORE NULLS) OVER log,
                    false) AS is_active,
           max(CASE WHEN op = 'start' THEN seq END) OVER log AS start_seq
    FROM commands
    WINDOW log AS (ORDER BY seq)
),
job_states AS (
    SELECT s.*, job.file_path AS current_file, greatest(job.line_offset, 0) AS start_offset
    FROM switched s LEFT JOIN commands job ON job.seq = s.start_seq
)"""

GUITAR_STATES = """
commands AS (SELECT DISTINCT * FROM guitar_commands),
origins AS (
    SELECT guitar_id, make, model, quantity, NULL::BIGINT AS created_seq FROM guitars
    UNION ALL
    SELECT (SELECT coalesce(max(guitar_id), -1) FROM guitars) + row_number() OVER (ORDER BY seq),
           make, model, coalesce(quantity, 0), seq
    FROM commands
    WHERE op = 'create' AND make IS NOT NULL AND model IS NOT NULL
),
applied AS (
    SELECT guitar_id, created_seq AS seq, 'create' AS op, make, model, quantity AS change
    FROM origins
    UNION ALL
    SELECT guitar_id, c.seq, c.op, o.make, o.model, if(c.op = 'find', 0, c.quantity)
    FROM commands c JOIN origins o USING (guitar_id)
    WHERE (c.op = 'find' OR c.op = 'adjust' AND c.quantity IS NOT NULL)
      AND (o.created_seq IS NULL OR o.created_seq < c.seq)
),
balances AS (
    SELECT *, sum(change) OVER (PARTITION BY guitar_id ORDER BY seq NULLS FIRST)::BIGINT AS quantity
    FROM applied
),
states AS (SELECT *, if(op = 'create', NULL, quantity - change) AS old_quantity FROM balances),
replayed AS (
    SELECT guitar_id, make, model, sum(change)::BIGINT AS quantity FROM applied GROUP BY ALL
)"""

PLAYER_STATES = """
commands AS (SELECT DISTINCT * FROM player_commands),
writes AS (
    SELECT NULL::BIGINT AS seq, nickname, character_class, player_level FROM players
    UNION ALL
    SELECT seq, nickname, character_class, player_level
    FROM commands
    WHERE op = 'upsert'
      AND nickname IS NOT NULL AND character_class IS NOT NULL AND player_level IS NOT NULL
    UNION ALL
    SELECT seq, nickname, NULL, NULL FROM commands WHERE op = 'delete' AND nickname IS NOT NULL
),
states AS (
    SELECT *, lead(seq) OVER player AS next_seq,
           lag(character_class) OVER player AS old_class, lag(player_level) OVER player AS old_level
    FROM writes
    WINDOW player AS (PARTITION BY nickname ORDER BY seq NULLS FIRST)
),
replayed AS (
    SELECT nickname, character_class, player_level, seq AS last_seq
    FROM states
    WHERE next_seq IS NULL AND character_class IS NOT NULL
)"""

ASSIGNED_EVENTS = """
places AS (SELECT *, row_number() OVER (ORDER BY slot) - 1 AS place FROM pager_roster),
assigned AS (
    SELECT e.*, slot, engineer, email
    FROM (SELECT DISTINCT * FROM pager_events) e
    LEFT JOIN places
        ON place = ('0x' || md5('42:' || event_id)[:8])::BIGINT % (SELECT count(*) FROM places)
    LEFT JOIN pager_contacts USING (engineer)
)"""
