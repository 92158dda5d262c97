"""Reference SQL (DuckDB dialect) for the geometry jobs, written as brute force."""

from hustings.plans.sentiment_sql import _LABELLED


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"(2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2), 2)"
            f" + cos(radians({lat1})) * cos(radians({lat2}))"
            f" * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))")


_POINTS = """
pts AS (
  SELECT DISTINCT ON (point_id) riding, point_id, lat, lon
  FROM riding_points WHERE lat IS NOT NULL AND lon IS NOT NULL
)"""

_CIRCLES = _POINTS + """,
cen AS (SELECT riding, count(*) AS n, avg(lat) AS lat, avg(lon) AS lon FROM pts GROUP BY riding),
pairs AS (
  SELECT a.riding, a.point_id AS a, b.point_id AS b,
         sqrt(pow(a.lat - b.lat, 2) + pow(a.lon - b.lon, 2)) AS dist_deg
  FROM pts a JOIN pts b ON a.riding = b.riding AND a.point_id < b.point_id
),
spr AS (
  SELECT c.riding, c.n, coalesce(s.total, 0.0) / c.n AS spread_deg
  FROM cen c LEFT JOIN (SELECT riding, sum(dist_deg) AS total FROM pairs GROUP BY riding) s
    ON s.riding = c.riding
),
circ AS (
  SELECT c.riding, c.n, c.lat, c.lon, s.spread_deg, 100.0 * s.spread_deg AS radius_km
  FROM cen c JOIN spr s ON s.riding = c.riding
),
capped AS (SELECT * FROM circ WHERE radius_km <= 150)"""

RIDING_POINT_LISTS_SQL = "WITH" + _POINTS + """
SELECT riding, count(*) AS n,
       list({'point_id': point_id, 'lat': lat, 'lon': lon} ORDER BY point_id) AS points
FROM pts GROUP BY riding
"""

RIDING_CENTROIDS_SQL = "WITH" + _CIRCLES + "\nSELECT riding, n, lat, lon FROM cen\n"
RIDING_PAIR_DISTANCES_SQL = "WITH" + _CIRCLES + "\nSELECT riding, a, b, dist_deg FROM pairs\n"
RIDING_SPREAD_SQL = "WITH" + _CIRCLES + "\nSELECT riding, n, spread_deg FROM spr\n"
RIDING_CIRCLES_SQL = "WITH" + _CIRCLES + "\nSELECT * FROM circ\n"
CAPPED_CIRCLES_SQL = "WITH" + _CIRCLES + "\nSELECT * FROM capped\n"

RIDING_SEARCH_AREAS_SQL = "WITH" + _CIRCLES + """,
kept AS (
  SELECT * FROM circ
  WHERE riding < coalesce((SELECT min(riding) FROM circ WHERE radius_km > 150), chr(1114111))
)
SELECT p.party, k.riding, k.lat, k.lon, k.radius_km,
       printf('%.6f,%.6f,%.6fkm', round(k.lat::DECIMAL(38, 10), 6),
              round(k.lon::DECIMAL(38, 10), 6), round(k.radius_km::DECIMAL(38, 10), 6)) AS geo,
       '2015-10-21 00:00:00' AS since, '2019-10-21 00:00:00' AS until,
       'politicalTweetsRiding' || p.riding_label || k.riding || '.csv' AS output_name
FROM kept k CROSS JOIN parties p WHERE p.party IN ('Liberal', 'Conservative')
"""

POSTS_WITHIN_RADIUS_SQL = f"""
SELECT id, source_file, collected_at, lat, lon,
       {_hav('lat', 'lon', '43.65881690934842', '-79.36997665439088')} AS dist_km
FROM posts
WHERE lat IS NOT NULL AND lon IS NOT NULL
  AND {_hav('lat', 'lon', '43.65881690934842', '-79.36997665439088')} <= 150
"""

_LATEST_LOCATED = """
latest AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, source_file) = 1
),
located AS (
  SELECT * FROM latest
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)"""

POSTS_IN_RIDINGS_SQL = "WITH" + _CIRCLES + "," + _LATEST_LOCATED + f"""
SELECT c.riding, l.id, {_hav('l.lat', 'l.lon', 'c.lat', 'c.lon')} AS dist_km
FROM located l CROSS JOIN capped c
WHERE {_hav('l.lat', 'l.lon', 'c.lat', 'c.lon')} <= c.radius_km
"""

OVERLAPPING_CIRCLES_SQL = "WITH" + _CIRCLES + f"""
SELECT a.riding AS riding_a, b.riding AS riding_b,
       {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS centre_km,
       a.radius_km + b.radius_km - {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS overlap_km
FROM capped a JOIN capped b ON a.riding < b.riding
WHERE {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= a.radius_km + b.radius_km
"""

POSTS_NEAREST_RIDING_SQL = "WITH" + _CIRCLES + "," + _LATEST_LOCATED + f"""
SELECT id, riding, dist_km FROM (
  SELECT l.id, c.riding, {_hav('l.lat', 'l.lon', 'c.lat', 'c.lon')} AS dist_km
  FROM latest l CROSS JOIN cen c WHERE l.lat IS NOT NULL AND l.lon IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dist_km, riding) = 1
"""

VALIDATE_RIDING_POINTS_SQL = """
SELECT DISTINCT * FROM riding_points
WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
"""


def _match(x: str) -> str:
    return f"(' ' || trim(regexp_replace(lower({x}), '[^\\p{{L}}\\p{{N}}_]+', ' ', 'g')) || ' ')"


RIDING_POST_COLLECTION_SQL = "WITH" + _CIRCLES + f""",
kept AS (
  SELECT * FROM circ
  WHERE riding < coalesce((SELECT min(riding) FROM circ WHERE radius_km > 150), chr(1114111))
),
terms AS (
  SELECT party, {_match('term')} AS mterm
  FROM (SELECT party, unnest(terms) AS term FROM parties
        WHERE party IN ('Liberal', 'Conservative'))
  WHERE trim({_match('term')}) <> ''
),
hits AS (
  SELECT t.party, k.riding, p.id, make_timestamptz(p.created_at * 1000) AS ts, p.user_id,
         p.tweet, p.lat, p.lon, {_hav('p.lat', 'p.lon', 'k.lat', 'k.lon')} AS dist_km,
         p.collected_at, p.source_file
  FROM posts p
  CROSS JOIN kept k
  JOIN (SELECT DISTINCT party, mterm FROM terms) t ON contains({_match('p.tweet')}, t.mterm)
  WHERE p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180 AND p.tweet IS NOT NULL
    AND p.created_at >= epoch_ms(TIMESTAMP '2015-10-21 00:00:00')
    AND p.created_at < epoch_ms(TIMESTAMP '2019-10-21 00:00:00')
    AND {_hav('p.lat', 'p.lon', 'k.lat', 'k.lon')} <= k.radius_km
)
SELECT DISTINCT ON (party, riding, id) party, riding, id, ts, user_id, tweet, lat, lon, dist_km
FROM hits ORDER BY party, riding, id, collected_at DESC, source_file
"""

RIDING_SENTIMENT_BY_LOCATION_SQL = "WITH" + _LABELLED.replace(
    "src AS (SELECT row_number() OVER () AS rid, * FROM posts)",
    """src AS (
  SELECT row_number() OVER () AS rid, * FROM posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, source_file) = 1
)""") + "," + _CIRCLES + f""",
tterms AS (
  SELECT party, {_match('term')} AS mterm
  FROM (SELECT party, unnest(terms) AS term FROM parties)
  WHERE trim({_match('term')}) <> ''
),
tags AS (
  SELECT DISTINCT p.id, t.party
  FROM posts p JOIN tterms t ON contains({_match('p.tweet')}, t.mterm)
  WHERE p.tweet IS NOT NULL
),
inside AS (
  SELECT c.riding, l.id, l.label FROM labelled l CROSS JOIN capped c
  WHERE l.lat BETWEEN -90 AND 90 AND l.lon BETWEEN -180 AND 180
    AND {_hav('l.lat', 'l.lon', 'c.lat', 'c.lon')} <= c.radius_km
)
SELECT i.riding, t.party, count(*) AS n, count(*) FILTER (WHERE label = 'pos') AS pos,
       count(*) FILTER (WHERE label = 'neg') AS neg, count(*) FILTER (WHERE label = 'neut') AS neut
FROM inside i JOIN tags t ON t.id = i.id
GROUP BY ALL
"""
