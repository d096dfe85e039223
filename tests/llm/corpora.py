"""Small test corpora. All texts are synthetic, and some are deliberately corrupted."""

import random
import re
import string

from tests.helpers import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Ünï ÇÖDÉ 漢字 🎸 e\N{COMBINING ACUTE ACCENT}",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}here\x85or\x1cthere",
    "\x00 \x00\x00 a\x00",
    "12345 !!! ###",
    "again " * 50,
    "x" * 5_000,
]

# Column names that the operators use internally, in upper or lower case.
CONFLICTING_COLUMNS = (
    "_result _COUNTS _key _removed _lines _document _row _terms size key count document row"
    " shingle weight target line site set_id component counts is_good"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").translate(_LOWER))


def generate_text(seed, n_words, syllables="ka lo mi ne ru sa te vo pi du"):
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, parts = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        parts[rng.randrange(len(parts))] = f"edit{rng.randrange(10**6)}"
    return " ".join(parts)


def documents(spark, texts, lang="en", source=lambda doc_id: f"s{doc_id % 3}"):
    rows = [(n, text, lang, source(n), len(text or "")) for n, text in enumerate(texts)]
    return create_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(3)


def with_conflicting_columns(df, *extra_columns):
    """Add conflicting columns that operators must tolerate, and preserve unless documented."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def preserves_conflicting_columns(df):
    actual = df.select(CONFLICTING_COLUMNS).distinct().collect()
    return actual == [("mine",) * len(CONFLICTING_COLUMNS)]


def collect_sorted_by_id(df, *columns):
    """Collect the given columns, sorted by the ID in the DataFrame's first column."""
    rows = sorted(df.select(df.columns[0], *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
