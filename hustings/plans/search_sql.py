"""Reference SQL (DuckDB dialect) for the search and corpus-analysis jobs.

``_match(x)`` writes the search normalisation in SQL: lower-case, runs of
characters other than letters, numbers and ``_`` to one space, trimmed and
padded with one space.
"""

from hustings.plans.sentiment_sql import _LABELLED


def _match(x: str) -> str:
    return f"(' ' || trim(regexp_replace(lower({x}), '[^\\p{{L}}\\p{{N}}_]+', ' ', 'g')) || ' ')"


_TERMS = f"""
terms AS (
  SELECT party, party_ord, {_match('term')} AS mterm
  FROM (SELECT party, party_ord, unnest(terms) AS term FROM parties)
  WHERE trim({_match('term')}) <> ''
)"""

TAG_POST_PARTIES_SQL = f"""
WITH {_TERMS}
SELECT DISTINCT p.id, t.party
FROM posts p JOIN terms t ON contains({_match('p.tweet')}, t.mterm)
WHERE p.tweet IS NOT NULL
"""

POSTS_WITH_ANY_KEYWORD_SQL = f"""
WITH {_TERMS}
SELECT p.* FROM posts p
WHERE p.tweet IS NOT NULL
  AND EXISTS (SELECT 1 FROM terms t WHERE contains({_match('p.tweet')}, t.mterm))
"""

_LATEST = """
latest AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, source_file) = 1
)"""

POPULAR_POSTS_SQL = f"""
WITH {_LATEST}
SELECT id, user_id, created_at, likes_count, retweets_count, replies_count, tweet
FROM latest WHERE likes_count >= 5
"""

KEYWORD_POST_COLLECTION_SQL = f"""
WITH {_TERMS},
q AS (
  SELECT p.* FROM posts p
  WHERE p.near = 'Ontario' AND p.tweet IS NOT NULL
    AND p.created_at >= epoch_ms(TIMESTAMP '2019-07-21 00:00:00')
    AND p.created_at < epoch_ms(TIMESTAMP '2019-10-21 00:00:00')
    AND EXISTS (SELECT 1 FROM terms t WHERE contains({_match('p.tweet')}, t.mterm))
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, source_file) = 1
)
SELECT id, conversation_id, created_at, date, time, timezone, user_id, username, place, tweet,
       replies_count, retweets_count, likes_count, hashtags, near, geo, retweet_date
FROM q
"""

EXPORT_POSTS_JSON_SQL = "SELECT * FROM posts"

# Latest row per post with the parties any of its rows mention, and the label
# of the latest row's text.
_POST_PARTIES = "WITH" + _LABELLED.replace(
    "src AS (SELECT row_number() OVER () AS rid, * FROM posts)",
    """src AS (
  SELECT row_number() OVER () AS rid, * FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, source_file) = 1
)""") + "," + _TERMS + f""",
tags AS (
  SELECT DISTINCT p.id, t.party, t.party_ord
  FROM posts p JOIN terms t ON contains({_match('p.tweet')}, t.mterm)
  WHERE p.tweet IS NOT NULL
),
pp AS (SELECT l.*, t.party, t.party_ord FROM labelled l JOIN tags t ON l.id = t.id)"""

PARTY_SENTIMENT_NATIONAL_SQL = _POST_PARTIES + """
SELECT party, count(*) AS n, count(*) FILTER (WHERE label = 'pos') AS pos,
       count(*) FILTER (WHERE label = 'neg') AS neg,
       count(*) FILTER (WHERE label = 'neut') AS neut,
       count(*) FILTER (WHERE label = 'pos') / count(*)::DOUBLE AS pos_share
FROM pp GROUP BY party
"""

ENGAGEMENT_BY_SENTIMENT_SQL = _POST_PARTIES + """
SELECT party, label, count(*) AS n_posts, sum(likes_count)::BIGINT AS likes,
       sum(retweets_count)::BIGINT AS retweets, sum(replies_count)::BIGINT AS replies
FROM pp GROUP BY party, label
"""

DAILY_PARTY_VOLUME_SQL = _POST_PARTIES + """
SELECT (make_timestamp(created_at * 1000))::DATE AS day, party,
       count(*) AS n_posts, count(DISTINCT user_id) AS n_users
FROM pp GROUP BY ALL
"""

TOPIC_SENTIMENT_SQL = _POST_PARTIES + f""",
topics AS (SELECT unnest(['housing', 'tax', 'insurance']) AS topic)
SELECT tp.topic, pp.party, count(*) AS n, count(*) FILTER (WHERE label = 'pos') AS pos,
       count(*) FILTER (WHERE label = 'neg') AS neg,
       count(*) FILTER (WHERE label = 'neut') AS neut
FROM pp JOIN topics tp ON contains({_match('pp.tweet')}, ' ' || tp.topic || ' ')
WHERE pp.tweet IS NOT NULL
GROUP BY ALL
"""

POLITICALLY_ACTIVE_SHARE_SQL = f"""
WITH {_TERMS},
users AS (
  SELECT p.user_id,
         max(CASE WHEN p.tweet IS NOT NULL AND EXISTS (
               SELECT 1 FROM terms t WHERE contains({_match('p.tweet')}, t.mterm))
             THEN 1 ELSE 0 END) AS a
  FROM posts p GROUP BY p.user_id
)
SELECT count(*) AS n_users, sum(a)::BIGINT AS n_active, sum(a) / count(*)::DOUBLE AS share
FROM users
"""

CROSS_CELL_POSTS_SQL = """
SELECT id, count(DISTINCT source_file) AS n_files, list(DISTINCT source_file ORDER BY source_file)
  AS files
FROM posts GROUP BY id HAVING count(DISTINCT source_file) >= 2
"""

COLLECTION_QUALITY_REPORT_SQL = """
SELECT source_file, count(*) AS rows,
       count(*) - count(DISTINCT (id, collected_at)) AS repeated,
       count(DISTINCT id) AS ids,
       count(*) FILTER (WHERE tweet IS NULL OR tweet = '') AS null_text,
       count(*) FILTER (WHERE created_at < epoch_ms(TIMESTAMP '2015-10-21 00:00:00')
                           OR created_at >= epoch_ms(TIMESTAMP '2019-10-21 00:00:00')) AS outside,
       count(*) FILTER (WHERE epoch_us(collected_at) - created_at * 1000 > 86400000000) AS late,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS no_coords
FROM posts GROUP BY source_file
"""

SENTIMENT_SHIFT_BY_MONTH_SQL = "WITH" + _LABELLED + """,
cells AS (
  SELECT pr.province, p.party, pr.province || '_' || p.province_label || '.csv' AS file_name
  FROM (VALUES ('Alberta'), ('British Columbia'), ('Manitoba'), ('New Brunswick'),
               ('Newfoundland and Labrador'), ('Nova Scotia'), ('Ontario'),
               ('Prince Edward Island'), ('Quebec'), ('Saskatchewan')) pr(province)
  CROSS JOIN parties p
),
m AS (
  SELECT c.province, c.party, date_trunc('month', make_timestamp(l.created_at * 1000))::DATE
           AS month,
         count(*) AS n, count(*) FILTER (WHERE label = 'pos') / count(*)::DOUBLE AS pos_share,
         count(*) FILTER (WHERE label = 'neg') / count(*)::DOUBLE AS neg_share
  FROM labelled l JOIN cells c ON l.source_file = c.file_name
  GROUP BY ALL
)
SELECT *, pos_share - lag(pos_share) OVER (PARTITION BY province, party ORDER BY month)
  AS pos_shift
FROM m
"""

INGEST_POSTS_SQL = r"""
WITH good AS (
  SELECT DISTINCT ON (source_file, id, collected_at) * FROM posts
  WHERE tweet IS NOT NULL
    AND (lat IS NULL) = (lon IS NULL)
    AND (lat IS NULL OR lat BETWEEN -90 AND 90)
    AND (lon IS NULL OR lon BETWEEN -180 AND 180)
    AND regexp_full_match(hashtags, '\[(''[^'']*''(, ''[^'']*'')*)?\]')
),
labels AS (
  SELECT party, '_' || province_label || '.csv' AS suffix,
         'politicalTweetsRiding' || riding_label AS prefix FROM parties
),
matches AS (
  SELECT g.source_file, l.party,
         left(g.source_file, length(g.source_file) - length(l.suffix)) AS region,
         length(l.suffix) AS len
  FROM (SELECT DISTINCT source_file FROM good) g JOIN labels l
    ON ends_with(g.source_file, l.suffix) AND length(g.source_file) > length(l.suffix)
  UNION ALL
  SELECT g.source_file, l.party,
         substr(g.source_file, length(l.prefix) + 1, length(g.source_file) - length(l.prefix) - 4),
         length(l.prefix)
  FROM (SELECT DISTINCT source_file FROM good) g JOIN labels l
    ON starts_with(g.source_file, l.prefix) AND ends_with(g.source_file, '.csv')
       AND length(g.source_file) > length(l.prefix) + 4
),
best AS (
  SELECT source_file, party, region FROM matches
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY len DESC) = 1
)
SELECT g.id, g.conversation_id, make_timestamptz(g.created_at * 1000) AS ts,
       try_cast(g.date AS DATE) AS local_date, g.user_id, g.username, g.tweet,
       g.replies_count, g.retweets_count, g.likes_count,
       regexp_extract_all(g.hashtags, '''([^'']*)''', 1) AS hashtags,
       g.near, g.lat, g.lon, coalesce(b.region, CASE WHEN b.source_file IS NULL THEN g.near END)
         AS region, b.party, g.source_file, g.collected_at
FROM good g LEFT JOIN best b ON b.source_file = g.source_file
"""

UPSERT_POSTS_SQL = """
SELECT * FROM posts
QUALIFY row_number() OVER (PARTITION BY source_file, id ORDER BY collected_at DESC) = 1
"""
