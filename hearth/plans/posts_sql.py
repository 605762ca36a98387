"""SQL statements (DuckDB dialect) stating what the forum post jobs return."""

_NORMALISED = """
SELECT DISTINCT make_timestamp(CAST(created_utc * 1000000 AS BIGINT)) AS created,
       replace(selftext, chr(10), '') AS text,
       coalesce(lower(link_flair_text), 'none') AS tag,
       forum, post_id, lower(title) AS title
FROM posts
"""

_VERDICTS = f"""
SELECT * FROM ({_NORMALISED}) n
WHERE forum = 'am_i_wrong_here' AND tag IN ('not wrong', 'wrong', 'everyone wrong', 'nobody wrong')
"""

_TOKENS = """list_filter(string_split(regexp_replace(lower(title || ' ' || text),
    '[!"#$%&()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~\t\n]', ' ', 'g'), ' '), lambda t: t <> '')"""

NORMALISED_DISTINCT_POSTS = f"SELECT created, text, tag, forum, post_id, title FROM ({_NORMALISED}) n"

VERDICT_POSTS = f"SELECT post_id, created, text, tag AS flair, title FROM ({_VERDICTS}) v"

TWO_CLASS_LABELS_AND_WEIGHTS = f"""
WITH v AS ({_VERDICTS}),
l AS (SELECT CASE WHEN tag IN ('wrong', 'everyone wrong') THEN 'wrong' ELSE 'not wrong' END AS label FROM v),
c AS (SELECT label, count(*) AS rows FROM l GROUP BY label)
SELECT label, CAST(CASE label WHEN 'not wrong' THEN 0 ELSE 1 END AS INTEGER) AS label_id, rows,
       (SELECT sum(rows) FROM c) / rows AS weight
FROM c
"""

TOP_RAW_WORDS = f"""
WITH v AS ({_VERDICTS}),
w AS (SELECT lower(unnest(string_split(regexp_replace(concat_ws(' ', title, text), '^\\s+|\\s+$', '', 'g'), ' '))) AS word FROM v),
c AS (SELECT word, count(*) AS occurrences FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM c ORDER BY occurrences DESC, word LIMIT 50
"""

_VOCAB = f"""
WITH v AS ({_VERDICTS}),
t AS (SELECT unnest({_TOKENS}) AS word FROM v WHERE text IS NOT NULL),
c AS (SELECT word, count(*) AS occurrences FROM t GROUP BY word),
r AS (SELECT word, occurrences, CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS "index" FROM c)
SELECT * FROM r WHERE "index" <= 2999
"""

CAPPED_VOCABULARY = _VOCAB

_ENCODED = f"""
WITH v AS (SELECT *, row_number() OVER () AS rid FROM ({_VERDICTS}) x),
voc AS ({_VOCAB}),
t AS (SELECT rid, unnest({_TOKENS}) AS word, unnest(generate_series(1, len({_TOKENS}))) AS pos FROM v WHERE text IS NOT NULL),
e AS (SELECT t.rid, list(voc."index" ORDER BY t.pos) AS ids FROM t JOIN voc ON t.word = voc.word GROUP BY t.rid)
SELECT v.post_id, v.tag AS flair, coalesce(e.ids, []::INTEGER[]) AS ids FROM v LEFT JOIN e ON v.rid = e.rid
"""

PADDED_SEQUENCES = f"""
WITH e AS ({_ENCODED})
SELECT post_id, flair,
       list_resize(CASE WHEN len(ids) > 1000 THEN list_slice(ids, len(ids) - 999, len(ids)) ELSE ids END, 1000, 0) AS seq
FROM e
"""

BINARY_BAG_OF_WORDS = f"""
WITH e AS ({_ENCODED})
SELECT post_id, flair, list_sort(list_distinct(ids)) AS word_ids FROM e
"""

CAPPED_MAJORITY_VERDICT = f"""
WITH v AS ({_VERDICTS}),
c AS (SELECT tag, count(*) AS n FROM v GROUP BY tag),
s AS (SELECT n FROM c ORDER BY n DESC LIMIT 1 OFFSET 1),
cap AS (SELECT least(round_even(1.5 * (SELECT n FROM s), 0), (SELECT coalesce(max(n), 0) FROM c WHERE tag = 'not wrong')) AS cap),
r AS (SELECT post_id, tag, row_number() OVER (ORDER BY post_id, created, text NULLS LAST, title) AS rn
      FROM v WHERE tag = 'not wrong')
SELECT post_id, tag FROM v WHERE tag <> 'not wrong'
UNION ALL
SELECT post_id, tag FROM r WHERE rn <= (SELECT cap FROM cap)
"""

LETTER_COUNTS_A_TO_Z = " UNION ALL ".join(
    f"SELECT '{c}' AS letter, CAST(coalesce(sum(length(selftext) - length(replace(replace(selftext, '{c}', ''), '{c.upper()}', ''))), 0) AS BIGINT) AS occurrences FROM posts"
    for c in "abcdefghijklmnopqrstuvwxyz"
)

DISTINCT_POSTS_PER_FORUM_AND_DAY = """
SELECT forum, CAST(make_timestamp(CAST(created_utc * 1000000 AS BIGINT)) AS DATE) AS day, count(DISTINCT post_id) AS posts
FROM posts GROUP BY 1, 2
"""

LATEST_VERSION_PER_POST = """
WITH n AS (
  SELECT post_id, forum, make_timestamp(CAST(created_utc * 1000000 AS BIGINT)) AS created, fetched_at,
         lower(title) AS title, replace(selftext, chr(10), '') AS text,
         coalesce(lower(link_flair_text), 'none') AS tag, feed, link_flair_text
  FROM posts),
r AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, feed DESC,
             link_flair_text DESC NULLS LAST, title DESC NULLS LAST, text DESC NULLS LAST, created DESC, forum DESC) AS rn FROM n)
SELECT post_id, forum, created, fetched_at, title, text, tag FROM r WHERE rn = 1
"""

VERDICT_PERIODS_PER_POST = """
WITH p AS (
  SELECT post_id, fetched_at, coalesce(trim(lower(link_flair_text), ' '), 'none') AS tag FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id, fetched_at ORDER BY feed DESC, link_flair_text DESC NULLS LAST) = 1),
s AS (
  SELECT * FROM p
  QUALIFY lag(tag) OVER (PARTITION BY post_id ORDER BY fetched_at) IS DISTINCT FROM tag)
SELECT post_id, CAST(row_number() OVER w AS INTEGER) AS period, tag, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM s WINDOW w AS (PARTITION BY post_id ORDER BY fetched_at)
"""
