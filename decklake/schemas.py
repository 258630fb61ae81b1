"""Explicit schemas of the inputs and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

DECK_LINE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("count", T.IntegerType()),
])

PLAYER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("placing", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("decklist", T.ArrayType(DECK_LINE)),
])

MATCH_RESULT = T.StructType([
    T.StructField("player_id", T.StringType()),
    T.StructField("score", T.IntegerType()),
])

MATCH = T.StructType([T.StructField("match_results", T.ArrayType(MATCH_RESULT))])

# One collected tournament, as written by the collection job.
TOURNAMENT_DOCUMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("organizer", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("nb_players", T.StringType()),
    T.StructField("players", T.ArrayType(PLAYER)),
    T.StructField("matches", T.ArrayType(MATCH)),
])

# How the write time stands in JSON; documents from elsewhere may lack the fraction.
WRITTEN_AT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
WRITTEN_AT_READ = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

# The stored document adds the time it was written.
STORED_DOCUMENT = T.StructType(
    TOURNAMENT_DOCUMENT.fields + [T.StructField("written_at", T.TimestampNTZType())])

CARD_TEXT_FIELDS = [
    "full_url", "name", "card_type", "stage", "evolves_from", "element_type", "hp",
    "attack", "attack_effect", "ability", "ability_effect", "weakness", "retreat",
    "illustrator", "flavor_text", "extension",
]

# One scraped card page; every field is text, '' when absent.
RAW_CARD = T.StructType([T.StructField(c, T.StringType()) for c in CARD_TEXT_FIELDS])

# The card export carries each record's position in the export.
CARD_EXPORT = T.StructType(RAW_CARD.fields + [T.StructField("pos", T.LongType())])

PAGE = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
])

SET_ROW = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("n_cards", T.StringType()),
])
