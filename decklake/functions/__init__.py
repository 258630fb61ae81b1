"""Column expressions shared by the operators (all JVM-side built-ins)."""

from decklake.functions.columns import (
    CREATURE_PREFIX,
    SET_RANKS,
    ascii_only,
    card_set_code,
    deck_name,
    event_day,
    is_creature,
    parse_event_date,
    parse_player_count,
    set_rank,
    url_set_code,
    week_start,
)

__all__ = [
    "CREATURE_PREFIX", "SET_RANKS", "ascii_only", "card_set_code", "deck_name", "event_day",
    "is_creature", "parse_event_date", "parse_player_count", "set_rank", "url_set_code", "week_start",
]
