"""Reference SQL (DuckDB dialect) for the vote and correlation jobs."""

from hustings.plans.sentiment_sql import _LABELLED, _RIDING_WINNER

_FINAL = """
final AS (
  SELECT fed_num, riding, party, candidate, votes, reported_at
  FROM vote_tallies WHERE votes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fed_num, party
                             ORDER BY reported_at DESC, votes DESC, tally_id DESC) = 1
),
final_w AS (
  SELECT *, row_number() OVER (PARTITION BY fed_num ORDER BY votes DESC, party) = 1 AS is_winner
  FROM final
)"""

FINAL_VOTE_TALLIES_SQL = "WITH" + _FINAL + "\nSELECT * FROM final_w\n"

WINNER_VOTE_AGREEMENT_SQL = _RIDING_WINNER + "," + _FINAL + """
SELECT w.riding, w.party AS sentiment_party, f.party AS vote_party, w.party = f.party AS agree
FROM winner w JOIN final_w f ON f.riding = w.riding AND f.is_winner
"""

SENTIMENT_VS_VOTES_SQL = _RIDING_WINNER + "," + _FINAL + """,
ys AS (SELECT riding, party, votes / sum(votes) OVER (PARTITION BY riding) AS y FROM final),
xy AS (SELECT d.party, d.pos / d.n::DOUBLE AS x, ys.y FROM dom d
       JOIN ys ON ys.riding = d.riding AND ys.party = d.party WHERE ys.y IS NOT NULL),
stats AS (
  SELECT party, count(*) AS n_ridings,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr
  FROM xy GROUP BY party
)
SELECT p.party, coalesce(s.n_ridings, 0) AS n_ridings, s.corr
FROM parties p LEFT JOIN stats s ON s.party = p.party
"""

SENTIMENT_VS_MARKET_SQL = "WITH" + _LABELLED + """,
cells AS (
  SELECT pr.province, pr.province || '_' || p.province_label || '.csv' AS file_name
  FROM (VALUES ('Alberta'), ('British Columbia'), ('Manitoba'), ('New Brunswick'),
               ('Newfoundland and Labrador'), ('Nova Scotia'), ('Ontario'),
               ('Prince Edward Island'), ('Quebec'), ('Saskatchewan')) pr(province)
  CROSS JOIN parties p
),
xs AS (
  SELECT c.province, date_trunc('month', make_timestamp(l.created_at * 1000))::DATE AS month,
         count(*) FILTER (WHERE label = 'pos') / count(*)::DOUBLE AS x
  FROM labelled l JOIN cells c ON l.source_file = c.file_name GROUP BY ALL
),
ys AS (
  SELECT province, month, indicator, avg(value) AS y FROM market_indicators
  WHERE value IS NOT NULL GROUP BY ALL
)
SELECT ys.province, ys.indicator, count(*) AS n_months,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr
FROM xs JOIN ys ON xs.province = ys.province AND xs.month = ys.month
GROUP BY ALL
"""
