"""Reference SQL (DuckDB dialect) for the jobs on users, threads, candidates and markets."""

from hustings.plans.search_sql import _TERMS, _match
from hustings.plans.sentiment_sql import _LABELLED

# One row per post id, and the parties that any of its rows mentions.
_JUDGED = f"""
WITH {_LABELLED.strip()},
judged AS (
  SELECT * FROM labelled
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, source_file) = 1
),
{_TERMS.strip()},
named AS (
  SELECT DISTINCT p.id, t.party, t.party_ord FROM posts p JOIN terms t ON contains({_match('p.tweet')}, t.mterm)
)"""

REPLY_SENTIMENT_BY_PARTY_SQL = _JUDGED + """
SELECT n.party, o.label AS opener_label, count(DISTINCT o.id) AS n_threads, count(*) AS n_replies,
       count(DISTINCT r.user_id) AS n_users, count(*) FILTER (r.label = 'pos') AS pos,
       count(*) FILTER (r.label = 'neg') AS neg, count(*) FILTER (r.label = 'neut') AS neut
FROM judged r JOIN judged o ON o.id = r.conversation_id AND r.id <> r.conversation_id JOIN named n ON n.id = o.id
GROUP BY ALL
"""

USER_PARTY_SHIFT_SQL = _JUDGED + """,
counts AS (
  SELECT user_id, created_at >= epoch_ms(TIMESTAMP '2019-07-21 00:00:00') AS later, party, party_ord, count(*) AS n
  FROM judged JOIN named USING (id) WHERE label = 'pos' GROUP BY ALL
),
supported AS (
  SELECT user_id, later, party FROM counts
  QUALIFY row_number() OVER (PARTITION BY user_id, later ORDER BY n DESC, party_ord) = 1
),
moves AS (
  SELECT a.party AS from_party, b.party AS to_party, count(*) AS n_users
  FROM supported a JOIN supported b ON a.user_id = b.user_id AND NOT a.later AND b.later GROUP BY ALL
)
SELECT *, n_users / sum(n_users) OVER (PARTITION BY from_party) AS share FROM moves
"""

COPIED_SENTIMENT_SHARE_SQL = _JUDGED + f""",
keyed AS (
  SELECT id, user_id, label, {_match("regexp_replace(tweet, 'https?://[^[:space:]]*', '', 'gi')")} AS txt FROM judged
),
shared AS (SELECT txt FROM keyed WHERE trim(txt) <> '' GROUP BY txt HAVING count(DISTINCT user_id) > 1)
SELECT n.party, k.label, count(*) AS n, count(s.txt) AS n_copied, count(DISTINCT s.txt) AS n_texts,
       count(DISTINCT k.user_id) FILTER (s.txt IS NOT NULL) AS n_users
FROM keyed k JOIN named n USING (id) LEFT JOIN shared s ON s.txt = k.txt
GROUP BY ALL
"""

SENTIMENT_DRIVERS_SQL = _JUDGED.replace("SELECT t.rid,", "SELECT t.rid, t.tok,", 1) + """,
about AS (
  SELECT j.rid, n.party, date_trunc('month', make_timestamp(j.created_at * 1000))::DATE AS month
  FROM judged j JOIN named n USING (id)
),
months AS (SELECT party, month, count(*) AS n FROM about GROUP BY ALL),
given AS (
  SELECT a.party, a.month, h.tok AS word, sum(h.v / (1000000.0 * s.h)) / any_value(m.n) AS v
  FROM about a JOIN hits h USING (rid) JOIN scored s USING (rid) JOIN months m ON m.party = a.party AND m.month = a.month
  GROUP BY ALL
),
both_months AS (
  SELECT a.party, a.month, b.month AS earlier
  FROM months a JOIN months b ON a.party = b.party AND b.month = a.month - INTERVAL 1 MONTH
),
words AS (
  SELECT DISTINCT b.party, b.month, b.earlier, g.word
  FROM both_months b JOIN given g ON g.party = b.party AND g.month IN (b.month, b.earlier)
)
SELECT w.party, w.month, w.word, coalesce(e.v, 0) AS before, coalesce(l.v, 0) AS after,
       coalesce(l.v, 0) - coalesce(e.v, 0) AS change
FROM words w LEFT JOIN given e ON e.party = w.party AND e.month = w.earlier AND e.word = w.word
LEFT JOIN given l ON l.party = w.party AND l.month = w.month AND l.word = w.word
"""

MARKET_SHIFT_SENTIMENT_SQL = _JUDGED + f""",
topics(topic, indicator) AS (
  VALUES ('housing', 'housing_price_index'), ('tax', 'tax_refund_rate'), ('insurance', 'insurance_rate')
),
monthly AS (
  SELECT province, indicator, month, avg(value) AS v FROM market_indicators
  WHERE value IS NOT NULL GROUP BY ALL
),
shifts AS (
  SELECT a.indicator, a.month, avg(a.v - b.v) AS shift
  FROM monthly a JOIN monthly b ON a.province = b.province AND a.indicator = b.indicator
       AND b.month = a.month - INTERVAL 1 MONTH
  GROUP BY ALL
),
about AS (
  SELECT t.topic, t.indicator, j.id, j.label,
         date_trunc('month', make_timestamp(j.created_at * 1000))::DATE AS month
  FROM judged j JOIN topics t ON contains({_match('j.tweet')}, ' ' || t.topic || ' ')
)
SELECT a.topic, a.month, p.party, any_value(s.shift) AS shift, count(DISTINCT a.id) AS n,
       count(DISTINCT a.id) FILTER (a.label <> 'neut') AS opinionated,
       count(DISTINCT a.id) FILTER (a.label <> 'neut' AND n.id IS NOT NULL) AS political,
       count(DISTINCT a.id) FILTER (a.label = 'pos' AND n.party = p.party) AS pos,
       count(DISTINCT a.id) FILTER (a.label = 'neg' AND n.party = p.party) AS neg
FROM about a CROSS JOIN parties p LEFT JOIN named n ON n.id = a.id
LEFT JOIN shifts s ON s.indicator = a.indicator AND s.month = a.month
GROUP BY a.topic, a.month, p.party
"""

CANDIDATE_SENTIMENT_BY_RIDING_SQL = f"""
WITH {_LABELLED.strip().replace('FROM posts', 'FROM candidate_posts')},
last AS (
  SELECT * FROM labelled QUALIFY row_number() OVER (PARTITION BY fed_num, id ORDER BY collected_at DESC) = 1
),
names AS (
  SELECT candidate_id, fed_num, unnest(list_append(coalesce(aliases, []), name)) AS term FROM candidates
),
hits_of AS (
  SELECT DISTINCT n.candidate_id, l.id, l.label
  FROM last l JOIN names n ON n.fed_num = l.fed_num AND trim({_match('n.term')}) <> ''
       AND contains({_match('l.tweet')}, {_match('n.term')})
),
counts AS (
  SELECT c.candidate_id, c.fed_num, c.riding, c.party, c.name, count(h.id) AS n,
         count(*) FILTER (h.label = 'pos') AS pos, count(*) FILTER (h.label = 'neg') AS neg,
         count(*) FILTER (h.label = 'neut') AS neut
  FROM candidates c LEFT JOIN hits_of h USING (candidate_id) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY fed_num ORDER BY pos DESC, candidate_id) AS rank FROM counts
"""

LEADER_SENTIMENT_BY_PROVINCE_SQL = f"""
WITH {_LABELLED.strip()},
{_TERMS.strip()},
leaders(party, lterm) AS (
  VALUES ('Liberal', ' ravelle '), ('Conservative', ' dunmore '), ('NDP', ' kiran ashdown '), ('NDP', ' kiranashdown ')
),
provinces(province) AS (VALUES ('Alberta'), ('British Columbia'), ('Manitoba'), ('New Brunswick'),
  ('Newfoundland and Labrador'), ('Nova Scotia'), ('Ontario'), ('Prince Edward Island'), ('Quebec'), ('Saskatchewan')),
files AS (SELECT DISTINCT province, province || '_' || province_label || '.csv' AS source_file FROM provinces, parties),
last AS (
  SELECT * FROM labelled JOIN files USING (source_file)
  QUALIFY row_number() OVER (PARTITION BY province, id ORDER BY collected_at DESC, source_file) = 1
),
marked AS (
  SELECT l.province, l.label, p.party,
         EXISTS (SELECT 1 FROM leaders t WHERE t.party = p.party AND contains({_match('l.tweet')}, t.lterm)) AS leader,
         EXISTS (SELECT 1 FROM terms t WHERE t.party = p.party AND contains({_match('l.tweet')}, t.mterm)) AS own
  FROM last l CROSS JOIN parties p WHERE l.tweet IS NOT NULL
)
SELECT province, party, count(*) FILTER (leader) AS n, count(*) FILTER (leader AND label = 'pos') AS pos,
       count(*) FILTER (leader AND label = 'neg') AS neg, count(*) FILTER (leader AND label = 'neut') AS neut,
       count(*) FILTER (own) AS party_n, count(*) FILTER (own AND label = 'pos') AS party_pos,
       count(*) FILTER (own AND label = 'neg') AS party_neg, count(*) FILTER (own AND label = 'neut') AS party_neut
FROM marked GROUP BY ALL HAVING count(*) FILTER (leader) > 0
"""
