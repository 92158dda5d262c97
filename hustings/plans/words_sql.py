"""Reference SQL (DuckDB dialect) for the word-count and live-count jobs."""

from hustings.plans.search_sql import _TERMS, _match
from hustings.plans.sentiment_sql import _LABELLED


def _tokens(x: str) -> str:
    return (f"[lower(t) FOR t IN regexp_split_to_array(coalesce({x}, ''), "
            f"'[^\\p{{L}}\\p{{N}}_]+') IF t <> '']")


POST_TOKENS_SQL = f"""
SELECT id, source_file, collected_at, (i - 1)::INTEGER AS pos_in_text, toks[i] AS word
FROM (SELECT id, source_file, collected_at, {_tokens('tweet')} AS toks FROM posts)
CROSS JOIN LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS i)
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({_tokens('tweet')}) AS word FROM posts)
GROUP BY word
"""

BIGRAM_COUNTS_SQL = f"""
SELECT gram, count(*) AS n FROM (
  SELECT unnest([toks[i] || ' ' || toks[i + 1] FOR i IN range(1, len(toks))]) AS gram
  FROM (SELECT {_tokens('tweet')} AS toks FROM posts)
) GROUP BY gram
"""

MERGE_PARTIAL_COUNTS_SQL = r"""
WITH t AS (
  SELECT regexp_replace(line, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS t FROM count_lines
),
f AS (SELECT string_split(t, ' ') AS f FROM t WHERE t <> '')
SELECT array_to_string(f[1:len(f) - 1], ' ') AS key, sum(CAST(f[len(f)] AS BIGINT)) AS n
FROM f GROUP BY key
"""

HASHTAG_COUNTS_SQL = r"""
WITH latest AS (
  SELECT id, hashtags FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, source_file) = 1
),
tags AS (
  SELECT id, unnest(regexp_extract_all(hashtags, '''([^'']*)''', 1)) AS hashtag FROM latest
  WHERE regexp_full_match(hashtags, '\[(''[^'']*''(, ''[^'']*'')*)?\]')
)
SELECT hashtag, count(DISTINCT id) AS n_posts, count(*) AS n_uses FROM tags GROUP BY hashtag
"""

_PROVINCES10 = ("('Alberta'), ('British Columbia'), ('Manitoba'), ('New Brunswick'), "
                "('Newfoundland and Labrador'), ('Nova Scotia'), ('Ontario'), "
                "('Prince Edward Island'), ('Quebec'), ('Saskatchewan')")

TOP_POSITIVE_WORDS_SQL = "WITH" + _LABELLED + f""",
cells AS (
  SELECT pr.province, p.party, p.party_ord,
         pr.province || '_' || p.province_label || '.csv' AS file_name
  FROM (VALUES {_PROVINCES10}) pr(province) CROSS JOIN parties p
),
rows AS (SELECT c.province, c.party, c.party_ord, l.tweet, l.label
         FROM labelled l JOIN cells c ON l.source_file = c.file_name),
leader AS (
  SELECT province, party FROM (
    SELECT province, party, party_ord, count(*) FILTER (WHERE label = 'pos') AS pos FROM rows
    GROUP BY ALL)
  WHERE pos > 0
  QUALIFY row_number() OVER (PARTITION BY province ORDER BY pos DESC, party_ord) = 1
),
words AS (
  SELECT r.province, r.party, unnest({_tokens('r.tweet')}) AS word
  FROM rows r JOIN leader d ON d.province = r.province AND d.party = r.party
  WHERE r.label = 'pos'
),
counts AS (SELECT province, party, word, count(*) AS n FROM words GROUP BY ALL)
SELECT province, party, rank::INTEGER AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY province ORDER BY n DESC, word) AS rank FROM counts)
WHERE rank <= 10
"""

PARTY_TOP_WORDS_SQL = f"""
WITH {_TERMS},
latest AS (
  SELECT id, tweet FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, source_file) = 1
),
tags AS (
  SELECT DISTINCT p.id, t.party
  FROM posts p JOIN terms t ON contains({_match('p.tweet')}, t.mterm)
  WHERE p.tweet IS NOT NULL
),
words AS (SELECT t.party, unnest({_tokens('l.tweet')}) AS word
          FROM latest l JOIN tags t ON t.id = l.id),
counts AS (SELECT party, word, count(*) AS n FROM words GROUP BY ALL)
SELECT party, rank::INTEGER AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY party ORDER BY n DESC, word) AS rank FROM counts)
WHERE rank <= 20
"""

WORD_COUNT_BY_REGION_SQL = f"""
WITH labels AS (
  SELECT '_' || province_label || '.csv' AS suffix,
         'politicalTweetsRiding' || riding_label AS prefix FROM parties
),
files AS (SELECT DISTINCT source_file FROM posts),
matches AS (
  SELECT f.source_file, left(f.source_file, length(f.source_file) - length(l.suffix)) AS region,
         length(l.suffix) AS len
  FROM files f JOIN labels l
    ON ends_with(f.source_file, l.suffix) AND length(f.source_file) > length(l.suffix)
  UNION ALL
  SELECT f.source_file,
         substr(f.source_file, length(l.prefix) + 1, length(f.source_file) - length(l.prefix) - 4),
         length(l.prefix)
  FROM files f JOIN labels l
    ON starts_with(f.source_file, l.prefix) AND ends_with(f.source_file, '.csv')
       AND length(f.source_file) > length(l.prefix) + 4
),
best AS (
  SELECT source_file, region FROM matches
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY len DESC) = 1
),
words AS (
  SELECT coalesce(b.region, CASE WHEN b.source_file IS NULL THEN p.near END) AS region,
         unnest({_tokens('p.tweet')}) AS word
  FROM posts p LEFT JOIN best b ON b.source_file = p.source_file
)
SELECT region, word, count(*) AS n FROM words WHERE region IS NOT NULL GROUP BY ALL
"""

_LIVE_COUNTED = "WITH" + _LABELLED + f""",
cells AS (
  SELECT pr.province, p.party, p.party_ord,
         pr.province || '_' || p.province_label || '.csv' AS file_name
  FROM (VALUES {_PROVINCES10}) pr(province) CROSS JOIN parties p
),
counted AS (
  SELECT c.province, c.party, c.party_ord, l.id, l.label,
         make_timestamp(l.created_at * 1000)::DATE AS day
  FROM labelled l JOIN cells c ON l.source_file = c.file_name
  WHERE epoch_us(l.collected_at) - l.created_at * 1000 <= 86400000000
  QUALIFY row_number() OVER (PARTITION BY c.province, c.party, l.id ORDER BY l.collected_at) = 1
)"""

LIVE_REGION_SENTIMENT_SQL = _LIVE_COUNTED + """
SELECT day, province, party, count(*) AS n, count(*) FILTER (WHERE label = 'pos') AS pos,
       count(*) FILTER (WHERE label = 'neg') AS neg, count(*) FILTER (WHERE label = 'neut') AS neut
FROM counted GROUP BY ALL
"""

LIVE_REGION_WINNER_SQL = _LIVE_COUNTED + """
SELECT province, party, pos FROM (
  SELECT province, party, party_ord, count(*) FILTER (WHERE label = 'pos') AS pos
  FROM counted GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY province ORDER BY pos DESC, party_ord) = 1
"""

LIVE_PARTY_MENTIONS_HOURLY_SQL = f"""
WITH {_TERMS},
first_rows AS (
  SELECT id, tweet, created_at FROM posts
  WHERE epoch_us(collected_at) - created_at * 1000 <= 86400000000
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at) = 1
),
tags AS (
  SELECT DISTINCT f.id, f.created_at, t.party
  FROM first_rows f JOIN terms t ON contains({_match('f.tweet')}, t.mterm)
  WHERE f.tweet IS NOT NULL
)
SELECT date_trunc('hour', make_timestamp(created_at * 1000)) AS hour, party,
       count(*) AS n_posts
FROM tags GROUP BY ALL
"""
