"""Column expressions for parsing and classifying tournament and card fields.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A card is a creature when its type starts with these three characters.
CREATURE_PREFIX = "Pok"

# Release rank of a set label: the first of these codes (in this order) that the
# label contains gives its rank; a label with none of them (promos, unknown
# sets) ranks 1. Values must stay as listed.
SET_RANKS: Sequence[tuple[str, int]] = (
    ("(A1)", 2),
    ("(A1a)", 3),
    ("(A2)", 4),
    ("(A2a)", 5),
    ("(A2b)", 6),
    ("(A3)", 7),
    ("(A3a)", 8),
)

# The event date format: the milliseconds '.000Z' are literal text.
_DATE_RE = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)\.000Z\z"
_INT_RE = r"^\s*([+-]?\d+)\s*\z"
_DAY_RE = r"^(\d{4})-(\d{2})-(\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_only(c: Column | str) -> Column:
    """Delete every character outside U+0000..U+007F; spaces and case stay."""
    return F.regexp_replace(_col(c), r"[^\x00-\x7F]", "")


def strip_space(c: Column | str) -> Column:
    """The text without the white space around it, as Unicode defines white space."""
    return F.regexp_replace(_col(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", "")


def parse_event_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.000Z`` into TIMESTAMP_NTZ; null when invalid.

    Other milliseconds, short fields and impossible dates all give null.
    """
    c = _col(c)
    ok = c.rlike(_DATE_RE)

    def part(i: int) -> Column:
        return F.regexp_extract(c, _DATE_RE, i).cast("int")

    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(ok, ts)


def parse_player_count(c: Column | str) -> Column:
    """Read an optionally signed run of digits, white space trimmed, as INT.

    Anything else, or a value outside 32 bits, gives null.
    """
    c = _col(c)
    digits = F.regexp_extract(c, _INT_RE, 1)
    return F.when(c.rlike(_INT_RE), digits.try_cast("int"))


def event_day(c: Column | str) -> Column:
    """The first ten characters of a date text read as a DATE; null if invalid."""
    head = F.substring(_col(c), 1, 10)
    ok = head.rlike(_DAY_RE)
    y = F.regexp_extract(head, _DAY_RE, 1).cast("int")
    m = F.regexp_extract(head, _DAY_RE, 2).cast("int")
    d = F.regexp_extract(head, _DAY_RE, 3).cast("int")
    return F.when(ok, F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    day = _col(day)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def is_creature(card_type: Column | str, prefix: str = CREATURE_PREFIX) -> Column:
    """True when the card type starts with the creature prefix (case-sensitive)."""
    return _col(card_type).startswith(prefix)


def set_rank(label: Column | str, ranks: Sequence[tuple[str, int]] = SET_RANKS) -> Column:
    """Release rank of a set label: first listed code it contains, else 1."""
    label = _col(label)
    expr = None
    for code, rank in ranks:
        cond = label.contains(code)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(1)).cast("int")


def card_set_code(card_name: Column | str) -> Column:
    """Set code of a creature deck line, read from its ``Name (SET-n)`` suffix.

    With '(A': the text between the first '(' and the first ')', up to its
    first '-'; '' when ')' is missing or precedes '('. Else with '(P': 'P-A'.
    Else 'No extension'.
    """
    n = _col(card_name)
    open_at = F.instr(n, "(")
    close_at = F.instr(n, ")")
    inner = F.substring(n, open_at + 1, close_at - open_at - 1)
    code = F.when(close_at > open_at, F.split_part(inner, F.lit("-"), F.lit(1))).otherwise(F.lit(""))
    return (F.when(n.contains("(A"), code)
            .when(n.contains("(P"), F.lit("P-A"))
            .otherwise(F.lit("No extension")))


def url_set_code(url: Column | str) -> Column:
    """The URL path piece right after '/cards/' (case kept); null if absent."""
    piece = F.regexp_extract(_col(url), r"/cards/([^/?#]*)", 1)
    return F.when(_col(url).contains("/cards/"), piece)


def deck_name(names: Column) -> Column:
    """Deck name from an array of card names: distinct, binary-sorted, ', '-joined.

    Null when the array holds no name.
    """
    s = F.array_sort(F.array_distinct(names))
    return F.when(F.size(s) > 0, F.array_join(s, ", "))
