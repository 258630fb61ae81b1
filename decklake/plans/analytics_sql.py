"""Reference SQL (DuckDB dialect) for the report jobs.

Views ``tourney_docs``, ``card_catalog`` and ``crawled_pages`` must exist.
"""

from decklake.plans.warehouse_sql import BASE_CTES

_DATE = (r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:[0-5]\d\.000Z') "
         r"THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.000Z') END")
_INT = (r"CASE WHEN regexp_full_match({c}, '\s*[+-]?\d+\s*') "
        r"THEN TRY_CAST(regexp_extract({c}, '[+-]?\d+') AS INTEGER) END")
_DAY = (r"CASE WHEN regexp_full_match(substring({c}, 1, 10), '\d{{4}}-\d{{2}}-\d{{2}}') "
        r"THEN try_strptime(substring({c}, 1, 10), '%Y-%m-%d')::DATE END")
_CODE = r"CASE WHEN contains({c}, '/cards/') THEN regexp_extract({c}, '/cards/([^/?#]*)', 1) END"

CATALOG_SUMMARY_SQL = BASE_CTES + f"""
SELECT {_CODE.format(c='full_url')} AS set_code, count(DISTINCT full_url)::BIGINT AS cards,
       count(DISTINCT full_url) FILTER (WHERE card_type LIKE 'Pok%')::BIGINT AS creatures,
       count(DISTINCT full_url) FILTER (WHERE card_type = 'Trainer')::BIGINT AS trainers
FROM cards GROUP BY 1
"""

INGEST_SUMMARY_SQL = BASE_CTES + """
SELECT id AS tournament_id, len(players)::INTEGER AS n_players,
       len(list_filter(players, lambda p: len(p.decklist) > 0))::INTEGER AS n_decklists,
       coalesce(len(matches), 0)::INTEGER AS n_matches
FROM docs
"""

DOCUMENT_PROBLEMS_SQL = f"""
WITH checked AS (
  SELECT DISTINCT id, written_at,
         ({_DATE.format(c='date')}) IS NULL AS bad_date,
         ({_INT.format(c='nb_players')}) IS NULL AS bad_nb_players,
         matches IS NULL AS no_matches, len(players) = 0 AS no_players
  FROM tourney_docs
), flagged AS (
  SELECT *, coalesce(max(written_at) OVER (PARTITION BY id) > written_at, false) AS superseded
  FROM checked
)
SELECT id, written_at, 'bad_date' AS problem FROM flagged WHERE bad_date
UNION ALL SELECT id, written_at, 'bad_nb_players' FROM flagged WHERE bad_nb_players
UNION ALL SELECT id, written_at, 'no_matches' FROM flagged WHERE no_matches
UNION ALL SELECT id, written_at, 'no_players' FROM flagged WHERE no_players
UNION ALL SELECT id, written_at, 'superseded' FROM flagged WHERE superseded
"""

DIRT_COUNTS_SQL = BASE_CTES + f""",
m AS (SELECT d.id, u.mpos, u.m.match_results AS rs FROM docs d, unnest(d.matches) WITH ORDINALITY AS u(m, mpos)),
rep2 AS (
  SELECT tournament_id, match_pos FROM raw_results
  GROUP BY tournament_id, match_pos, player_id HAVING count(*) > 1
)
SELECT 'doc_rows' AS "check", count(*)::BIGINT AS n FROM tourney_docs
UNION ALL SELECT 'doc_exact_copies', (count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, written_at FROM tourney_docs)))::BIGINT FROM tourney_docs
UNION ALL SELECT 'doc_ids', count(DISTINCT id)::BIGINT FROM tourney_docs
UNION ALL SELECT 'doc_bad_date', count(*) FILTER (WHERE ({_DATE.format(c='date')}) IS NULL)::BIGINT FROM tourney_docs
UNION ALL SELECT 'doc_bad_nb_players', count(*) FILTER (WHERE ({_INT.format(c='nb_players')}) IS NULL)::BIGINT FROM tourney_docs
UNION ALL SELECT 'doc_null_matches', count(*) FILTER (WHERE matches IS NULL)::BIGINT FROM docs
UNION ALL SELECT 'match_one_result', count(*) FILTER (WHERE len(rs) = 1)::BIGINT FROM m
UNION ALL SELECT 'match_three_plus_results', count(*) FILTER (WHERE len(rs) >= 3)::BIGINT FROM m
UNION ALL SELECT 'match_repeated_player', count(*)::BIGINT FROM (SELECT DISTINCT tournament_id, match_pos FROM rep2)
UNION ALL SELECT 'line_uncatalogued', count(*)::BIGINT FROM lines l
  WHERE NOT EXISTS (SELECT 1 FROM card_catalog c WHERE c.full_url = l.card_url)
UNION ALL SELECT 'catalog_repeated_url', (count(*) - count(DISTINCT full_url))::BIGINT FROM card_catalog
UNION ALL SELECT 'page_errors', count(*) FILTER (WHERE status <> 200)::BIGINT FROM crawled_pages
UNION ALL SELECT 'page_refetched_urls', count(*)::BIGINT FROM (SELECT url FROM crawled_pages GROUP BY url HAVING count(*) > 1)
"""

TOURNAMENT_OVERVIEW_SQL = BASE_CTES + f""",
draws AS (
  SELECT tournament_id, count(*) AS draws FROM (
    SELECT tournament_id, match_pos FROM results GROUP BY tournament_id, match_pos
    HAVING max(score) = min(score))
  GROUP BY tournament_id
),
dd AS (SELECT tournament_id, count(DISTINCT deck) AS n FROM deck_cards GROUP BY tournament_id)
SELECT d.id AS tournament_id, {_DATE.format(c='d.date')} AS tournament_date, d.organizer,
       len(d.players)::INTEGER AS players_listed, coalesce(len(d.matches), 0)::INTEGER AS matches,
       coalesce(dr.draws, 0)::INTEGER AS draws, coalesce(dd.n, 0)::INTEGER AS distinct_decks
FROM docs d LEFT JOIN draws dr ON dr.tournament_id = d.id LEFT JOIN dd ON dd.tournament_id = d.id
"""

PLAYER_CAREERS_SQL = BASE_CTES + f""",
entries AS (
  SELECT d.id AS tournament_id, u.p.id AS player_id, {_INT.format(c='u.p.placing')} AS place
  FROM docs d, unnest(d.players) AS u(p)
),
ev AS (
  SELECT tournament_id, player_id, CASE WHEN place >= 1 THEN place END AS place, 0 AS w, 0 AS l, 0 AS dr
  FROM entries WHERE player_id IS NOT NULL
  UNION ALL
  SELECT tournament_id, player_id, NULL, (winner_looser = 'Winner')::INT, (winner_looser = 'Looser')::INT,
         (winner_looser = 'Draw')::INT
  FROM labelled WHERE player_id IS NOT NULL
)
SELECT player_id, count(DISTINCT tournament_id)::BIGINT AS tournaments, sum(w)::BIGINT AS wins,
       sum(l)::BIGINT AS losses, sum(dr)::BIGINT AS draws, min(place)::INTEGER AS best_placing
FROM ev GROUP BY player_id
"""

ORGANIZER_ACTIVITY_SQL = BASE_CTES + f""",
o AS (
  SELECT lower(regexp_replace(organizer, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS organizer_key, id,
         {_INT.format(c='nb_players')} AS n, {_DATE.format(c='date')} AS d
  FROM docs
)
SELECT organizer_key, count(DISTINCT id)::BIGINT AS tournaments, sum(n)::BIGINT AS entrants,
       min(d) AS first_date, max(d) AS last_date
FROM o WHERE organizer_key <> '' GROUP BY organizer_key
"""

MATCHUP_STATS_OVERALL_SQL = BASE_CTES + """
SELECT deck1, deck2, count(*)::BIGINT AS total_match, sum(win_deck1)::BIGINT AS match_win,
       sum(loss_deck1)::BIGINT AS match_loose
FROM matchups GROUP BY deck1, deck2
"""

DECK_WIN_RATES_SQL = BASE_CTES + """,
pp AS (
  SELECT tournament_id, player_id, count(*) FILTER (WHERE winner_looser = 'Winner') AS w,
         count(*) FILTER (WHERE winner_looser = 'Looser') AS l,
         count(*) FILTER (WHERE winner_looser = 'Draw') AS d
  FROM labelled GROUP BY tournament_id, player_id
),
agg AS (
  SELECT dc.deck, count(*)::BIGINT AS players, coalesce(sum(pp.w), 0)::BIGINT AS wins,
         coalesce(sum(pp.l), 0)::BIGINT AS losses, coalesce(sum(pp.d), 0)::BIGINT AS draws
  FROM deck_cards dc LEFT JOIN pp USING (tournament_id, player_id) GROUP BY dc.deck
)
SELECT *, CASE WHEN wins + losses > 0 THEN wins / (wins + losses) END AS win_rate FROM agg
"""

DECK_POPULARITY_WEEKLY_SQL = BASE_CTES + f""",
rows AS (
  SELECT dc.deck, {_DAY.format(c='d.date')} AS day FROM deck_cards dc JOIN docs d ON d.id = dc.tournament_id
),
c AS (
  SELECT day - CAST((dayofweek(day) + 6) % 7 AS INTEGER) AS week_start, deck, count(*)::BIGINT AS players
  FROM rows WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT week_start, deck, players, players / sum(players) OVER (PARTITION BY week_start) AS share FROM c
"""

SET_ADOPTION_WEEKLY_SQL = BASE_CTES + f""",
rows AS (
  SELECT {_CODE.format(c='l.card_url')} AS set_code, {_DAY.format(c='d.date')} AS day
  FROM lines l JOIN docs d ON d.id = l.tournament_id
),
c AS (
  SELECT day - CAST((dayofweek(day) + 6) % 7 AS INTEGER) AS week_start, set_code, count(*)::BIGINT AS lines
  FROM rows WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT week_start, set_code, lines, lines / sum(lines) OVER (PARTITION BY week_start) AS share FROM c
"""

MIRROR_MATCH_SHARE_SQL = BASE_CTES + """
SELECT deck1 AS deck, count(*)::BIGINT AS decided, count(*) FILTER (WHERE deck2 = deck1)::BIGINT AS mirrors,
       count(*) FILTER (WHERE deck2 = deck1) / count(*) AS mirror_share
FROM matchups GROUP BY deck1
"""

DECK_LIFESPAN_SQL = BASE_CTES + f"""
SELECT dc.deck, count(DISTINCT dc.tournament_id)::BIGINT AS tournaments,
       min({_DATE.format(c='d.date')}) AS first_date, max({_DATE.format(c='d.date')}) AS last_date
FROM deck_cards dc JOIN docs d ON d.id = dc.tournament_id GROUP BY dc.deck
"""

CARD_INCLUSION_RATES_SQL = BASE_CTES + """,
lists AS (
  SELECT d.id AS tournament_id, u.ppos, u.p.decklist AS decklist
  FROM docs d, unnest(d.players) WITH ORDINALITY AS u(p, ppos) WHERE len(u.p.decklist) > 0
),
per_list AS (
  SELECT l.tournament_id, l.ppos, c.name AS card_name, sum(v.x.count) AS copies
  FROM lists l, unnest(l.decklist) AS v(x) JOIN cards c ON c.full_url = v.x.url
  GROUP BY 1, 2, 3
)
SELECT card_name, count(*)::BIGINT AS decklists, count(*) / (SELECT count(*) FROM lists) AS share,
       avg(copies) AS avg_copies
FROM per_list GROUP BY card_name
"""

_PLACES = f"""
places AS (
  SELECT d.id AS tournament_id, u.p.id AS player_id, min({_INT.format(c='u.p.placing')}) AS best_place,
         min(u.p.country) AS country
  FROM docs d, unnest(d.players) AS u(p) GROUP BY 1, 2
)"""

TOP_CUT_CONVERSION_SQL = BASE_CTES + "," + _PLACES + """
SELECT dc.deck, count(*)::BIGINT AS field,
       count(*) FILTER (WHERE p.best_place BETWEEN 1 AND 8)::BIGINT AS top_cut,
       count(*) FILTER (WHERE p.best_place BETWEEN 1 AND 8) / count(*) AS conversion
FROM deck_cards dc JOIN docs d ON d.id = dc.tournament_id AND len(d.players) >= 32
LEFT JOIN places p ON p.tournament_id = dc.tournament_id AND p.player_id = dc.player_id
GROUP BY dc.deck
"""

COUNTRY_META_SHARE_SQL = BASE_CTES + "," + _PLACES + """,
c AS (
  SELECT p.country, dc.deck, count(*)::BIGINT AS players
  FROM deck_cards dc JOIN places p USING (tournament_id, player_id)
  WHERE p.country IS NOT NULL GROUP BY 1, 2
)
SELECT country, deck, players, players / sum(players) OVER (PARTITION BY country) AS share FROM c
"""

MATCHUP_STATS_BY_SET_SQL = BASE_CTES + """,
stats AS (
  SELECT tournament_id, deck1, deck2, count(*) AS total_match, sum(win_deck1) AS match_win,
         sum(loss_deck1) AS match_loose
  FROM matchups GROUP BY tournament_id, deck1, deck2
)
SELECT n.extension_max, s.deck1, s.deck2, sum(s.total_match)::BIGINT AS total_match,
       sum(s.match_win)::BIGINT AS match_win, sum(s.match_loose)::BIGINT AS match_loose
FROM stats s LEFT JOIN newest n USING (tournament_id)
GROUP BY n.extension_max, s.deck1, s.deck2
"""

EVOLUTION_LINES_SQL = """
WITH RECURSIVE cards AS (
  SELECT * FROM card_catalog
  QUALIFY row_number() OVER (PARTITION BY full_url ORDER BY pos) = 1
),
cre AS (SELECT DISTINCT name FROM cards WHERE card_type LIKE 'Pok%'),
par AS (
  SELECT name, min(evolves_from) FILTER (WHERE evolves_from <> '') AS parent
  FROM cards WHERE card_type LIKE 'Pok%' GROUP BY name
),
walk(name, cur, depth, path, cyc) AS (
  SELECT name, name, 0, [name], false FROM cre
  UNION ALL
  SELECT w.name, p.parent, w.depth + 1, list_append(w.path, p.parent), list_contains(w.path, p.parent)
  FROM walk w JOIN par p ON p.name = w.cur JOIN cre c ON c.name = p.parent
  WHERE NOT w.cyc
)
SELECT name, CASE WHEN bool_or(cyc) THEN NULL ELSE arg_max(cur, depth) END AS root,
       CASE WHEN bool_or(cyc) THEN NULL ELSE max(depth) END::INTEGER AS depth
FROM walk GROUP BY name
"""

FIRST_ARRIVALS_SQL = """
SELECT id, name, date, organizer, written_at FROM tourney_docs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at) = 1
"""

DAILY_DECK_SHARES_SQL = BASE_CTES + f""",
c AS (
  SELECT {_DAY.format(c='d.date')} AS event_day, dc.deck, count(*)::BIGINT AS players
  FROM deck_cards dc JOIN docs d ON d.id = dc.tournament_id
  WHERE {_DAY.format(c='d.date')} IS NOT NULL GROUP BY 1, 2
)
SELECT event_day, deck, players, players / sum(players) OVER (PARTITION BY event_day) AS share FROM c
"""

# Exact versions of the approximate reports, for checking their error bounds.
EXACT_DISTINCT_PLAYERS_MONTHLY_SQL = BASE_CTES + """
SELECT substring(d.date, 1, 7) AS month, count(DISTINCT u.p.id)::DOUBLE AS distinct_players
FROM docs d, unnest(d.players) AS u(p)
WHERE regexp_full_match(substring(d.date, 1, 7), '\\d{4}-(0[1-9]|1[0-2])')
GROUP BY 1
"""

EXACT_CARD_LINE_COUNTS_SQL = BASE_CTES + """
SELECT card_name, count(*)::DOUBLE AS lines FROM lines GROUP BY card_name
"""

TOURNAMENT_SIZES_SQL = BASE_CTES + "SELECT len(players) AS size FROM docs"

BRUTE_FORCE_SIMILAR_SETS_SQL = BASE_CTES + """,
sets AS (
  SELECT DISTINCT array_to_string(list_sort(list_distinct(list_filter(list_transform(u.p.decklist, lambda l: l.url), lambda x: x IS NOT NULL))), ' ') AS k,
         list_sort(list_distinct(list_filter(list_transform(u.p.decklist, lambda l: l.url), lambda x: x IS NOT NULL))) AS s
  FROM docs d, unnest(d.players) AS u(p)
  WHERE len(list_filter(list_transform(u.p.decklist, lambda l: l.url), lambda x: x IS NOT NULL)) > 0
)
SELECT a.k AS set_a, b.k AS set_b,
       len(list_intersect(a.s, b.s)) / len(list_distinct(list_concat(a.s, b.s))) AS jaccard
FROM sets a JOIN sets b ON a.k < b.k AND len(b.s) * 5 >= len(a.s) * 4 AND len(a.s) * 5 >= len(b.s) * 4
WHERE len(list_intersect(a.s, b.s)) * 5 >= len(list_distinct(list_concat(a.s, b.s))) * 4
"""


NEWEST_DOCUMENTS_SQL = """
SELECT id, name, date, organizer, format, nb_players, players, matches, written_at FROM tourney_docs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC) = 1
"""

MATCHUP_STATS_WEEKLY_SQL = BASE_CTES + """
SELECT date_trunc('week', try_strptime(left(d.date, 10), '%Y-%m-%d'))::DATE AS week_start, deck1, deck2,
       count(*) AS total_match, sum(win_deck1)::BIGINT AS match_win, sum(loss_deck1)::BIGINT AS match_loose
FROM matchups m JOIN docs d ON d.id = m.tournament_id
WHERE try_strptime(left(d.date, 10), '%Y-%m-%d') IS NOT NULL
GROUP BY ALL
"""

DECK_USAGE_BY_PLAYER_SQL = BASE_CTES + """,
places AS (
  SELECT d.id AS tournament_id, u.p.id AS player_id,
         min(TRY_CAST(u.p.placing AS INT)) FILTER (TRY_CAST(u.p.placing AS INT) >= 1) AS place
  FROM docs d, unnest(d.players) AS u(p) GROUP BY ALL
),
scores AS (
  SELECT tournament_id, player_id, count(*) FILTER (winner_looser = 'Winner') AS w,
         count(*) FILTER (winner_looser = 'Looser') AS l, count(*) FILTER (winner_looser = 'Draw') AS d
  FROM labelled GROUP BY ALL
)
SELECT player_id, deck, count(*) AS tournaments, coalesce(sum(w), 0)::BIGINT AS wins, coalesce(sum(l), 0)::BIGINT AS losses,
       coalesce(sum(d), 0)::BIGINT AS draws, min(place) AS best_placing
FROM deck_cards LEFT JOIN places USING (tournament_id, player_id) LEFT JOIN scores USING (tournament_id, player_id)
GROUP BY player_id, deck
"""

# One row per list with a deck, and the distinct card names played in it.
LIST_CARDS_CTES = BASE_CTES + """,
list_cards AS (
  SELECT DISTINCT d.tournament_id, d.player_id, d.deck,
         if(l.card_type LIKE 'Pok%' AND contains(l.card_name, ' ('),
            left(l.card_name, length(l.card_name) - strpos(reverse(l.card_name), '( ') - 1), l.card_name) AS card_name
  FROM deck_cards d JOIN lines l
    ON l.tournament_id = d.tournament_id AND l.player_id IS NOT DISTINCT FROM d.player_id
  WHERE l.card_name IS NOT NULL
)"""

CARD_IMPACT_BY_DECK_SQL = LIST_CARDS_CTES + """,
scores AS (
  SELECT tournament_id, player_id, count(*) FILTER (winner_looser = 'Winner') AS w,
         count(*) FILTER (winner_looser = 'Looser') AS l FROM labelled GROUP BY ALL
),
played AS (SELECT DISTINCT deck, card_name FROM list_cards),
every_list AS (SELECT d.*, coalesce(w, 0) AS w, coalesce(l, 0) AS l FROM deck_cards d LEFT JOIN scores USING (tournament_id, player_id)),
sides AS (
  SELECT p.deck, p.card_name, e.w, e.l, EXISTS (
    SELECT 1 FROM list_cards c WHERE c.tournament_id = e.tournament_id AND c.card_name = p.card_name
       AND c.player_id IS NOT DISTINCT FROM e.player_id) AS has
  FROM played p JOIN every_list e USING (deck)
)
SELECT deck, card_name, count(*) FILTER (has) AS lists_with, count(*) FILTER (NOT has) AS lists_without,
       sum(w) FILTER (has) / nullif(sum(w + l) FILTER (has), 0) AS win_rate_with,
       sum(w) FILTER (NOT has) / nullif(sum(w + l) FILTER (NOT has), 0) AS win_rate_without
FROM sides GROUP BY deck, card_name
"""

CARD_SWAP_TRENDS_SQL = LIST_CARDS_CTES + """,
numbered AS (
  SELECT d.tournament_id, d.player_id, d.deck, row_number() OVER (PARTITION BY d.player_id, d.deck ORDER BY t.date, t.id) AS n
  FROM deck_cards d JOIN docs t ON t.id = d.tournament_id
),
names AS (SELECT n.player_id, n.deck, n.n, c.card_name FROM numbered n JOIN list_cards c
          ON c.tournament_id = n.tournament_id AND c.player_id IS NOT DISTINCT FROM n.player_id),
added AS (SELECT * FROM names a WHERE n > 1 AND NOT EXISTS (SELECT 1 FROM names b
          WHERE b.player_id IS NOT DISTINCT FROM a.player_id AND b.deck = a.deck AND b.n = a.n - 1 AND b.card_name = a.card_name)),
dropped AS (SELECT * FROM names a WHERE EXISTS (SELECT 1 FROM numbered b
          WHERE b.player_id IS NOT DISTINCT FROM a.player_id AND b.deck = a.deck AND b.n = a.n + 1)
          AND NOT EXISTS (SELECT 1 FROM names b
          WHERE b.player_id IS NOT DISTINCT FROM a.player_id AND b.deck = a.deck AND b.n = a.n + 1 AND b.card_name = a.card_name))
SELECT card_name, sum(a)::BIGINT AS added, sum(d)::BIGINT AS dropped
FROM (SELECT card_name, 1 AS a, 0 AS d FROM added UNION ALL SELECT card_name, 0, 1 FROM dropped) GROUP BY card_name
"""

DECK_FIELD_OUTLOOK_SQL = BASE_CTES + f""",
days AS (SELECT id AS tournament_id, {_DAY.format(c='date')} AS day FROM docs),
field AS (
  SELECT deck, count(*) AS players, count(*) / sum(count(*)) OVER () AS share
  FROM deck_cards JOIN days USING (tournament_id) WHERE day > (SELECT max(day) FROM days) - 28 GROUP BY deck
),
records AS (SELECT deck1, deck2, sum(win_deck1) / count(*) AS rate FROM matchups WHERE deck2 IS NOT NULL GROUP BY ALL)
SELECT f.deck, f.players, f.share, coalesce(sum(o.share), 0) AS covered_share, sum(o.share * r.rate) / sum(o.share) AS expected_win_rate
FROM field f LEFT JOIN (records r JOIN field o ON o.deck = r.deck2) ON r.deck1 = f.deck
GROUP BY f.deck, f.players, f.share
"""

WEAKNESS_EFFECT_SQL = BASE_CTES + """,
creatures AS (
  SELECT DISTINCT l.tournament_id, l.player_id, f.element_type, f.weakness
  FROM lines l JOIN flagged f ON f.full_url = l.card_url WHERE f.is_last_evolution
),
pairs AS (
  SELECT a.tournament_id, a.player_id AS own, b.player_id AS other, a.winner_looser = 'Winner' AS won, a.match_pos
  FROM deck_results a JOIN deck_results b USING (tournament_id, match_pos) WHERE a.winner_looser <> b.winner_looser
),
sides AS (
  SELECT DISTINCT p.*, c.element_type AS element, EXISTS (
    SELECT 1 FROM creatures o WHERE o.tournament_id = p.tournament_id AND o.player_id = p.other AND o.weakness = c.element_type) AS opponent_weak
  FROM pairs p JOIN creatures c ON c.tournament_id = p.tournament_id AND c.player_id = p.own WHERE c.element_type <> ''
)
SELECT element, opponent_weak, count(*) AS total_match, count(*) FILTER (won) AS match_win, avg(won::INT) AS win_rate
FROM sides GROUP BY element, opponent_weak
"""

# Compares every two lists of a deck.
TYPICAL_DECKLISTS_SQL = BASE_CTES + """,
lists AS (SELECT row_number() OVER () AS n, tournament_id, player_id, deck FROM deck_cards),
copies AS (
  SELECT n, deck, if(l.card_type LIKE 'Pok%' AND contains(l.card_name, ' ('),
            left(l.card_name, length(l.card_name) - strpos(reverse(l.card_name), '( ') - 1), l.card_name) AS card_name,
         sum(card_count)::BIGINT AS copies
  FROM lists d JOIN lines l ON l.tournament_id = d.tournament_id AND l.player_id IS NOT DISTINCT FROM d.player_id
  WHERE l.card_name IS NOT NULL AND l.card_count IS NOT NULL GROUP BY ALL
),
names AS (SELECT DISTINCT deck, card_name FROM copies),
filled AS (
  SELECT l.deck, l.n, m.card_name, coalesce(c.copies, 0) AS copies
  FROM lists l JOIN names m USING (deck) LEFT JOIN copies c ON c.n = l.n AND c.card_name = m.card_name
),
totals AS (
  SELECT a.n, sum(abs(a.copies - b.copies)) AS total FROM filled a JOIN filled b USING (deck, card_name) GROUP BY a.n
),
best AS (
  SELECT l.*, coalesce(total, 0) AS total, count(*) OVER (PARTITION BY deck) AS lists FROM lists l LEFT JOIN totals USING (n)
  QUALIFY row_number() OVER (PARTITION BY deck ORDER BY coalesce(total, 0), tournament_id, player_id NULLS FIRST) = 1
)
SELECT deck, card_name, copies, tournament_id, player_id, lists, total / lists AS avg_difference
FROM best JOIN copies USING (n, deck)
"""
