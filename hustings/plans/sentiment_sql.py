"""Reference SQL (DuckDB dialect) for the sentiment jobs.

Each constant states in plain SQL what one job returns, over the tables
registered as views under their own names.  The test suite runs them in
DuckDB and compares the rows with the Spark job's.  They are written for
clarity, not speed.
"""

# Post rows numbered (rid) with their scoring tokens.
_TOKENS = r"""
src AS (SELECT row_number() OVER () AS rid, * FROM posts),
tokd AS (
  SELECT rid, [x FOR x IN string_split(lower(regexp_replace(regexp_replace(
           coalesce(tweet, ''), '[^a-zA-Z0-9_'']', ' ', 'g'), '^\s', '')), ' ') IF x <> ''] AS toks
  FROM src
)"""

# Polarity and label of every post row (CTE ``labelled``).
_LABELLED = _TOKENS + r""",
hits AS (
  SELECT t.rid,
         greatest(least(pl.score::BIGINT * coalesce(i1.score, 100) *
           CASE WHEN n1.word IS NOT NULL OR (i1.word IS NOT NULL AND n2.word IS NOT NULL)
                THEN -50 ELSE 100 END, 1000000), -1000000) AS v
  FROM (SELECT rid, toks, unnest(toks) AS tok, unnest(range(1, len(toks) + 1)) AS i FROM tokd) t
  JOIN lexicon pl ON pl.kind = 'polarity' AND pl.word = t.tok
  LEFT JOIN lexicon i1 ON i1.kind = 'intensifier' AND t.i > 1 AND i1.word = t.toks[t.i - 1]
  LEFT JOIN lexicon n1 ON n1.kind = 'negator' AND t.i > 1 AND n1.word = t.toks[t.i - 1]
  LEFT JOIN lexicon n2 ON n2.kind = 'negator' AND t.i > 2 AND n2.word = t.toks[t.i - 2]
),
scored AS (SELECT rid, sum(v) AS s, count(*) AS h FROM hits GROUP BY rid),
labelled AS (
  SELECT src.*,
         CASE WHEN sc.h > 0 THEN sc.s::DOUBLE / (1000000.0 * sc.h) ELSE 0.0 END AS polarity,
         CASE WHEN sc.h > 0 AND sc.s > 0 THEN 'pos' WHEN sc.h > 0 AND sc.s < 0 THEN 'neg'
              ELSE 'neut' END AS label
  FROM src LEFT JOIN scored sc ON src.rid = sc.rid
)"""

POST_SENTIMENT_SQL = "WITH" + _LABELLED + """
SELECT id, source_file, collected_at, polarity, label FROM labelled
"""

CLEAN_POST_TEXT_SQL = r"""
SELECT id, source_file, collected_at,
       regexp_replace(regexp_replace(coalesce(tweet, ''), '[^a-zA-Z0-9_'']', ' ', 'g'), '^\s', '')
         AS clean
FROM posts
"""

_PROVINCES8 = ("('British Columbia'), ('New Brunswick'), ('Newfoundland and Labrador'), "
               "('Nova Scotia'), ('Ontario'), ('Prince Edward Island'), ('Quebec'), "
               "('Saskatchewan')")
_PROVINCES10 = "('Alberta'), ('Manitoba'), " + _PROVINCES8

_DOMINANT = """CASE WHEN pos > neg AND pos > neut THEN 'pos' WHEN neg > neut THEN 'neg'
              ELSE 'neut' END"""


def _province_counts(provinces: str) -> str:
    return "WITH" + _LABELLED + f""",
cells AS (
  SELECT pr.province, p.party, p.party_ord, p.province_label,
         pr.province || '_' || p.province_label || '.csv' AS file_name
  FROM (VALUES {provinces}) pr(province) CROSS JOIN parties p
),
counts AS (
  SELECT c.province, c.party, c.party_ord, c.province_label, count(*) AS n,
         count(*) FILTER (WHERE label = 'pos') AS pos,
         count(*) FILTER (WHERE label = 'neg') AS neg,
         count(*) FILTER (WHERE label = 'neut') AS neut
  FROM labelled l JOIN cells c ON l.source_file = c.file_name
  GROUP BY ALL
)"""


PROVINCE_SENTIMENT_REPORT_SQL = _province_counts(_PROVINCES8) + f"""
SELECT province, party, n, pos, neg, neut,
       pos / n::DOUBLE AS pos_share, neg / n::DOUBLE AS neg_share, neut / n::DOUBLE AS neut_share,
       {_DOMINANT} AS dominant_label,
       CASE WHEN pos > neg AND pos > neut THEN pos WHEN neg > neut THEN neg ELSE neut END
         AS dominant_count
FROM counts
"""

SENTIMENT_REPORT_LINES_SQL = _province_counts(_PROVINCES8) + """,
lines AS (
  SELECT province, party, province_label, n, unnest(['pos', 'neg', 'neut']) AS label,
         unnest([pos, neg, neut]) AS k,
         unnest(['positive tweets for', 'negative tweets', 'Neutral tweets']) AS lead
  FROM counts
)
SELECT province, party, label,
       lead || ' ' || province_label || ' ' || province || ' is ' || k || ' for ' || n
         || ' tweets = ' || ((k * 2000000 + n) // (2 * n) // 1000000)::VARCHAR || '.'
         || lpad(((k * 2000000 + n) // (2 * n) % 1000000)::VARCHAR, 6, '0') AS line
FROM lines
"""

POSITIVE_LEADER_MAP_SQL = _province_counts(_PROVINCES10) + """,
ranked AS (
  SELECT province, party, party_ord, pos,
         row_number() OVER (PARTITION BY province ORDER BY pos DESC, party_ord) AS rk
  FROM counts
),
leader AS (SELECT * FROM ranked WHERE rk = 1 AND pos > 0)
SELECT pr.province, l.party, coalesce(l.pos, 0) AS pos, l.party_ord AS code,
       CASE WHEN l.party_ord IS NULL THEN '#000000' ELSE
         '#' || printf('%02X%02X%02X',
           (2 * 255 * 2 + 2 * (52 - 255) * l.party_ord + 2) // 4,
           (2 * 0 * 2 + 2 * (152 - 0) * l.party_ord + 2) // 4,
           (2 * 0 * 2 + 2 * (219 - 0) * l.party_ord + 2) // 4) END AS color
FROM (VALUES """ + _PROVINCES10 + """) pr(province) LEFT JOIN leader l ON l.province = pr.province
"""

_RIDING_COUNTS = "WITH" + _LABELLED + """,
ridings AS (SELECT DISTINCT riding FROM riding_points WHERE riding IS NOT NULL),
cells AS (
  SELECT r.riding, p.party, p.party_ord,
         'politicalTweetsRiding' || p.riding_label || r.riding || '.csv' AS file_name
  FROM ridings r CROSS JOIN parties p
),
counts AS (
  SELECT c.riding, c.party, c.party_ord, count(*) AS n,
         count(*) FILTER (WHERE label = 'pos') AS pos,
         count(*) FILTER (WHERE label = 'neg') AS neg,
         count(*) FILTER (WHERE label = 'neut') AS neut
  FROM labelled l JOIN cells c ON l.source_file = c.file_name
  GROUP BY ALL
),
dom AS (
  SELECT *, """ + _DOMINANT + """ AS dominant_label,
         (CASE WHEN pos > neg AND pos > neut THEN pos WHEN neg > neut THEN neg ELSE neut END)
           / n::DOUBLE AS dominant_share
  FROM counts
)"""

RIDING_SENTIMENT_COUNTS_SQL = _RIDING_COUNTS + """
SELECT riding, party, n, pos, neg, neut,
       pos / n::DOUBLE AS pos_share, neg / n::DOUBLE AS neg_share, neut / n::DOUBLE AS neut_share,
       dominant_label, dominant_share
FROM dom
"""

_RIDING_WINNER = _RIDING_COUNTS + """,
winner AS (
  SELECT riding, party, party_ord, dominant_label AS label, dominant_share AS share, n
  FROM (SELECT *, row_number() OVER (PARTITION BY riding
                                     ORDER BY dominant_share DESC, party_ord) AS rk FROM dom)
  WHERE rk = 1
)"""

RIDING_SENTIMENT_WINNER_SQL = _RIDING_WINNER + """
SELECT riding, party, label, share, n FROM winner
"""

REGION_PARTY_RESULTS_SQL = _RIDING_COUNTS + """
SELECT riding,
       list({'party_ord': party_ord, 'party': party, 'label': dominant_label,
             'share': dominant_share} ORDER BY party_ord) AS results
FROM dom GROUP BY riding
"""

PARTY_MAP_COLOURS_SQL = _RIDING_WINNER + """
SELECT r.riding, w.party, w.party_ord AS code,
       CASE WHEN w.party_ord IS NULL THEN '#000000' ELSE
         '#' || printf('%02X%02X%02X',
           (2 * 255 * 2 + 2 * (52 - 255) * w.party_ord + 2) // 4,
           (2 * 0 * 2 + 2 * (152 - 0) * w.party_ord + 2) // 4,
           (2 * 0 * 2 + 2 * (219 - 0) * w.party_ord + 2) // 4) END AS color
FROM ridings r LEFT JOIN winner w ON w.riding = r.riding
"""

MISSING_COLLECTION_CELLS_SQL = """
WITH ridings AS (SELECT DISTINCT riding FROM riding_points WHERE riding IS NOT NULL),
expected AS (
  SELECT 'province' AS level, pr.province AS region, p.party,
         pr.province || '_' || p.province_label || '.csv' AS file_name
  FROM (VALUES """ + _PROVINCES8 + """) pr(province) CROSS JOIN parties p
  UNION ALL
  SELECT 'riding', r.riding, p.party,
         'politicalTweetsRiding' || p.riding_label || r.riding || '.csv'
  FROM ridings r CROSS JOIN parties p
)
SELECT level, region, party, file_name FROM expected
WHERE file_name NOT IN (SELECT DISTINCT source_file FROM posts)
"""
