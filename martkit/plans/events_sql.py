"""Reference SQL (DuckDB dialect) for message, feed, access-policy and advert queries.

Each statement reads the raw input tables and states what the matching
Spark query returns; tests run them in DuckDB and compare rows.
"""

from __future__ import annotations

_ROUTE = "CASE WHEN contains(body, 'ERROR') THEN 'errortext' ELSE 'unmatched' END"

ROUTE_MESSAGES_SQL = f"SELECT msg_id, {_ROUTE} AS route FROM inbound_messages"

ROUTE_TOTALS_SQL = f"""SELECT {_ROUTE} AS route, count(*) AS messages, CAST(sum(strlen(body)) AS BIGINT) AS body_bytes,
  min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM inbound_messages GROUP BY ALL"""

BUNDLE_MESSAGES_SQL = f"""WITH r AS (
  SELECT *, {_ROUTE} AS route, to_timestamp((epoch_us(arrived_at) // 90000000) * 90) AS slot_start FROM inbound_messages
), n AS (
  SELECT *, (row_number() OVER (PARTITION BY route, slot_start ORDER BY arrived_at, msg_id) - 1) // 500 + 1 AS bundle_no FROM r
)
SELECT route, slot_start, CAST(bundle_no AS INTEGER) AS bundle_no, CAST(count(*) AS INTEGER) AS entries,
  arg_min(msg_id, (arrived_at, msg_id)) AS first_msg_id, arg_max(msg_id, (arrived_at, msg_id)) AS last_msg_id,
  string_agg(body, chr(10) ORDER BY arrived_at, msg_id) AS content
FROM n GROUP BY route, slot_start, bundle_no"""

ERROR_DIGEST_SQL = """SELECT regexp_replace(body, '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern, count(*) AS messages,
  count(DISTINCT sender) AS senders, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM inbound_messages WHERE contains(body, 'ERROR') GROUP BY pattern"""

_DEC = "-?[0-9]+(\\.[0-9]+)?"
FEED_CHECKS_CTE = f"""r AS (SELECT DISTINCT * FROM feed_responses),
p AS (
  SELECT fetch_id, fetched_at, status, body,
    CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj
  FROM r
),
f AS (
  SELECT *, json_extract_string(obj, '$.message') AS msg, json_extract_string(obj, '$.timestamp') AS ts,
    json_extract_string(obj, '$.iss_position.latitude') AS lat, json_extract_string(obj, '$.iss_position.longitude') AS lon
  FROM p
),
checks AS (
  SELECT fetch_id, fetched_at,
    CASE WHEN status IS DISTINCT FROM 200 THEN 'unavailable'
         WHEN obj IS NULL THEN 'bad_json'
         WHEN msg IS DISTINCT FROM 'success' THEN 'not_success'
         WHEN ts IS NULL OR lat IS NULL OR lon IS NULL THEN 'missing_field'
         WHEN NOT (regexp_full_match(ts, '-?[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL
                   AND regexp_full_match(lat, '{_DEC}') AND regexp_full_match(lon, '{_DEC}')
                   AND TRY_CAST(lat AS DECIMAL(9,6)) IS NOT NULL AND TRY_CAST(lon AS DECIMAL(9,6)) IS NOT NULL)
           THEN 'bad_value'
         ELSE 'accepted' END AS verdict,
    ts, lat, lon
  FROM f
),
checked AS (
  SELECT fetch_id, fetched_at, verdict,
    CASE WHEN verdict = 'accepted' THEN CAST(ts AS BIGINT) END AS position_ts,
    CASE WHEN verdict = 'accepted' THEN CAST(lat AS DECIMAL(9,6)) END AS latitude,
    CASE WHEN verdict = 'accepted' THEN CAST(lon AS DECIMAL(9,6)) END AS longitude
  FROM checks
)"""

FEED_CHECKS_SQL = f"WITH {FEED_CHECKS_CTE}\nSELECT * FROM checked"

POSITIONS_CTE = FEED_CHECKS_CTE + """,
positions AS (
  SELECT min(fetch_id) AS id, position_ts AS timestamp, arg_min(latitude, fetch_id) AS latitude,
    arg_min(longitude, fetch_id) AS longitude, arg_min(fetched_at, fetch_id) AS created_at
  FROM checked WHERE verdict = 'accepted' GROUP BY position_ts
)"""

POSITION_TABLE_SQL = f"WITH {POSITIONS_CTE}\nSELECT * FROM positions"

FRESHNESS_SQL = f"""WITH {POSITIONS_CTE}
SELECT count(*) AS total_records, min(created_at) AS first_record, max(created_at) AS last_record FROM positions"""

POSITIONS_IN_RANGE_SQL = f"""WITH {POSITIONS_CTE}
SELECT timestamp, latitude, longitude, created_at FROM positions WHERE timestamp >= 1709251200 AND timestamp < 1709856000"""

POSITION_CONFLICTS_SQL = f"""WITH {FEED_CHECKS_CTE}
SELECT position_ts, count(*) AS responses, count(DISTINCT (latitude, longitude)) AS distinct_positions,
  min(fetch_id) AS kept_fetch_id
FROM checked WHERE verdict = 'accepted' GROUP BY position_ts HAVING count(DISTINCT (latitude, longitude)) > 1"""

DAILY_AVAILABILITY_SQL = f"""WITH {FEED_CHECKS_CTE}
SELECT CAST(fetched_at AS DATE) AS day, count(*) AS fetches,
  count(*) FILTER (WHERE verdict = 'accepted') AS accepted,
  count(*) FILTER (WHERE verdict = 'unavailable') AS unavailable,
  count(*) FILTER (WHERE verdict NOT IN ('accepted', 'unavailable')) AS other_rejects,
  count(*) FILTER (WHERE verdict = 'accepted') * 100.0 / count(*) AS accepted_percent
FROM checked GROUP BY ALL"""

OUTAGES_SQL = f"""WITH {FEED_CHECKS_CTE},
n AS (
  SELECT *, count(*) FILTER (WHERE verdict = 'accepted') OVER (ORDER BY fetched_at, fetch_id ROWS UNBOUNDED PRECEDING) AS up_to,
    min(fetched_at) FILTER (WHERE verdict = 'accepted')
      OVER (ORDER BY fetched_at, fetch_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_accepted
  FROM checked
)
SELECT arg_min(fetch_id, (fetched_at, fetch_id)) AS first_fetch_id, min(fetched_at) AS started_at,
  arg_min(verdict, (fetched_at, fetch_id)) AS first_verdict, count(*) AS failures, min(next_accepted) AS recovered_at
FROM n WHERE verdict <> 'accepted' GROUP BY up_to"""

DECISIONS_CTE = """req AS (
  SELECT request_id, user_name, requested_at, table_name, lower(privilege) AS priv,
    list_transform(list_filter(columns, lambda c: c IS NOT NULL), lambda c: lower(c)) AS cols
  FROM access_requests
),
pol AS (
  SELECT policy_id, user_name AS p_user, table_name AS p_table, lower(privilege) AS p_priv,
    list_transform(excluded_columns, lambda c: lower(c)) AS excl
  FROM access_policies WHERE is_enabled
),
allowing AS (
  SELECT r.request_id, min(p.policy_id) AS policy_id
  FROM req r JOIN pol p
    ON p.p_priv = r.priv AND (p.p_user = r.user_name OR p.p_user = '*')
   AND (lower(p.p_table) = lower(r.table_name) OR p.p_table = '*')
   AND r.cols IS NOT NULL AND len(r.cols) > 0
   AND CASE WHEN list_contains(r.cols, '*') THEN len(p.excl) = 0 ELSE NOT list_has_any(r.cols, p.excl) END
  GROUP BY r.request_id
),
decisions AS (
  SELECT r.request_id, r.user_name, r.requested_at,
    CASE WHEN a.policy_id IS NULL THEN 'deny' ELSE 'allow' END AS decision, a.policy_id
  FROM req r LEFT JOIN allowing a USING (request_id)
)"""

ACCESS_AUDIT_SQL = f"WITH {DECISIONS_CTE}\nSELECT request_id, decision, policy_id FROM decisions"

DENIALS_BY_USER_SQL = f"""WITH {DECISIONS_CTE}
SELECT user_name, CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS requests,
  count(*) FILTER (WHERE decision = 'deny') AS denied
FROM decisions GROUP BY ALL"""

MENTIONS_CTE = """aliases AS (SELECT term, unnest(aliases) AS alias FROM skill_terms),
hits AS (
  SELECT DISTINCT a.advert_id, coalesce(lower(trim(a.level, ' ')), 'unknown') AS level, t.term
  FROM job_adverts a JOIN aliases t
    ON regexp_matches(lower(a.body), '(^|[^\\p{L}\\p{Nd}_])' || regexp_escape(t.alias) || '($|[^\\p{L}\\p{Nd}_])')
)"""

MENTION_RANKING_SQL = f"""WITH {MENTIONS_CTE},
counts AS (SELECT level, term, count(*) AS adverts FROM hits GROUP BY ALL)
SELECT level, term, adverts, CAST(rank() OVER (PARTITION BY level ORDER BY adverts DESC) AS INTEGER) AS mention_rank
FROM counts"""

MENTION_PAIRS_SQL = f"""WITH {MENTIONS_CTE}
SELECT a.level, a.term AS term_a, b.term AS term_b, count(*) AS adverts
FROM hits a JOIN hits b ON a.advert_id = b.advert_id AND a.term < b.term GROUP BY ALL"""

GRANT_USAGE_SQL = """WITH req AS (
  SELECT request_id, requested_at, user_name, lower(table_name) AS tab, lower(privilege) AS priv,
    list_transform(list_filter(columns, lambda c: c IS NOT NULL), lambda c: lower(c)) AS cols
  FROM access_requests
),
matches AS (
  SELECT p.policy_id, p.user_name, p.table_name, p.privilege, r.request_id, r.requested_at,
    coalesce(len(r.cols) > 0 AND CASE WHEN list_contains(r.cols, '*') THEN len(p.excluded_columns) = 0
      ELSE NOT list_has_any(r.cols, list_transform(p.excluded_columns, lambda c: lower(c))) END, false) AS allows
  FROM access_policies p JOIN req r ON p.is_enabled AND lower(p.privilege) = r.priv
    AND (p.user_name = r.user_name OR p.user_name = '*') AND (lower(p.table_name) = r.tab OR p.table_name = '*')
),
n AS (SELECT *, count(*) FILTER (WHERE allows) OVER (PARTITION BY request_id) AS allowing FROM matches)
SELECT p.policy_id, p.user_name, p.table_name, p.privilege, count(n.request_id) AS matched, count(*) FILTER (WHERE n.allows) AS allowed,
  count(*) FILTER (WHERE n.allows AND n.allowing = 1) AS needed, max(n.requested_at) FILTER (WHERE n.allows) AS last_allowed_at
FROM access_policies p LEFT JOIN n USING (policy_id, user_name, table_name, privilege) GROUP BY ALL"""

DEMAND_TREND_SQL = f"""WITH {MENTIONS_CTE},
jobs AS (
  SELECT min(advert_id) AS advert_id, CAST(date_trunc('month', timezone('UTC', min(posted_at))) AS DATE) AS month
  FROM job_adverts GROUP BY title, body, level
),
months AS (SELECT month, count(*) AS jobs FROM jobs GROUP BY month),
found AS (SELECT month, term, count(DISTINCT advert_id) AS n FROM jobs JOIN hits USING (advert_id) GROUP BY ALL),
shares AS (
  SELECT m.month, t.term, m.jobs, coalesce(f.n, 0) AS mentioning, coalesce(f.n, 0) * 100.0 / m.jobs AS share_percent
  FROM months m CROSS JOIN (SELECT DISTINCT term FROM skill_terms) t LEFT JOIN found f ON f.month = m.month AND f.term = t.term
)
SELECT *, lag(share_percent) OVER (PARTITION BY term ORDER BY month) AS previous_percent FROM shares"""

TRACK_SQL = f"""WITH {POSITIONS_CTE},
b AS (
  SELECT timestamp, latitude, longitude, timestamp - lag(timestamp) OVER w AS seconds, radians(latitude) AS la, radians(longitude) AS lo,
    lag(radians(latitude)) OVER w AS la0, lag(radians(longitude)) OVER w AS lo0
  FROM positions WINDOW w AS (ORDER BY timestamp)
),
d AS (
  SELECT *, CASE WHEN la0 IS NOT NULL
    THEN 12742 * asin(sqrt(least(1, pow(sin((la - la0) / 2), 2) + cos(la) * cos(la0) * pow(sin((lo - lo0) / 2), 2)))) END AS km
  FROM b
)
SELECT timestamp, latitude, longitude, seconds, round(km, 6) AS distance_km, round(km * 3600 / seconds, 4) AS speed_kmh FROM d"""
