"""Reference SQL for the reports, used by the tests as an independent statement of each result.

Each constant is DuckDB SQL over views named after the tables (`usage_archive`,
`user_metadata`, `usage_messages`, `yearly_series`). Hours are computed from epoch
seconds so no session time zone is involved.
"""

# Joined rows: every archive row paired with each user row of exactly the same id.
_JOINED = """
WITH joined AS (
  SELECT a.bytes, a."timestamp", a.app, a.id, a.antenna_id,
         a."year", a."month", a."day", a."hour", u.name, u.email, u.quota,
         to_timestamp(floor(epoch(a."timestamp") / 3600) * 3600) AS hour_start
  FROM usage_archive a JOIN user_metadata u ON a.id = u.id
  WHERE a."timestamp" IS NOT NULL
)
"""

# Decoding of topic payloads into the five event fields.
_DECODED = r"""
WITH parsed AS (
  SELECT msg_offset, arrival_ts, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j
  FROM usage_messages
), typed AS (
  SELECT msg_offset, arrival_ts, payload, j IS NOT NULL AS is_object,
    CASE WHEN json_type(j, '$.bytes') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.bytes') AS BIGINT) END AS bytes,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
              AND abs(TRY_CAST(json_extract(j, '$.timestamp') AS HUGEINT)) <= 9223372036854
           THEN to_timestamp(CAST(json_extract(j, '$.timestamp') AS BIGINT))
         WHEN json_type(j, '$.timestamp') = 'VARCHAR'
              AND regexp_matches(json_extract_string(j, '$.timestamp'), '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$')
           THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) END AS "timestamp",
    CASE WHEN json_type(j, '$.app') = 'VARCHAR' THEN json_extract_string(j, '$.app') END AS app,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
    CASE WHEN json_type(j, '$.antenna_id') = 'VARCHAR' THEN json_extract_string(j, '$.antenna_id') END AS antenna_id
  FROM parsed
)
"""

ARCHIVE_ROWS = "SELECT * FROM usage_archive"

ARCHIVE_ROWS_OF_HOUR_2026_03_04_20 = """
SELECT * FROM usage_archive WHERE "year" = 2026 AND "month" = 3 AND "day" = 4 AND "hour" = 20
"""

USER_ROWS = "SELECT * FROM user_metadata"

ARCHIVE_ROWS_WITH_USER = _JOINED + """
SELECT a.bytes, a."timestamp", a.app, a.id, a.antenna_id, a."year", a."month", a."day", a."hour",
       u.name, u.email, u.quota
FROM usage_archive a JOIN user_metadata u ON a.id = u.id
"""

HOURLY_BYTES_PER_ANTENNA = _JOINED + """
SELECT hour_start AS "timestamp", antenna_id AS id, CAST(sum(bytes) AS BIGINT) AS value,
       'antenna_total_bytes' AS type
FROM joined GROUP BY 1, 2
"""

HOURLY_BYTES_PER_EMAIL = _JOINED + """
SELECT hour_start AS "timestamp", email AS id, CAST(sum(bytes) AS BIGINT) AS value,
       'mail_total_bytes' AS type
FROM joined GROUP BY 1, 2
"""

HOURLY_BYTES_PER_APP = _JOINED + """
SELECT hour_start AS "timestamp", app AS id, CAST(sum(bytes) AS BIGINT) AS value,
       'app_total_bytes' AS type
FROM joined GROUP BY 1, 2
"""

HOURLY_BYTES_ALL_FAMILIES = _JOINED + """
SELECT hour_start AS "timestamp", antenna_id AS id, CAST(sum(bytes) AS BIGINT) AS value, 'antenna_total_bytes' AS type FROM joined GROUP BY 1, 2
UNION ALL
SELECT hour_start, email, CAST(sum(bytes) AS BIGINT), 'mail_total_bytes' FROM joined GROUP BY 1, 2
UNION ALL
SELECT hour_start, app, CAST(sum(bytes) AS BIGINT), 'app_total_bytes' FROM joined GROUP BY 1, 2
"""

HOURLY_USAGE_AND_QUOTA_PER_EMAIL = _JOINED + """
SELECT email, CAST(sum(bytes) AS BIGINT) AS usage, max(quota) AS quota, hour_start AS "timestamp"
FROM joined GROUP BY email, hour_start
"""

EMAILS_OVER_HOURLY_QUOTA = _JOINED + """
SELECT email, CAST(sum(bytes) AS BIGINT) AS usage, max(quota) AS quota, hour_start AS "timestamp"
FROM joined GROUP BY email, hour_start
HAVING sum(bytes) > max(quota)
"""

TEN_TOP_EMAILS_PER_HOUR = _JOINED + """
, usage AS (
  SELECT hour_start, email, CAST(sum(bytes) AS BIGINT) AS usage
  FROM joined WHERE email IS NOT NULL GROUP BY 1, 2 HAVING sum(bytes) IS NOT NULL
), ranked AS (
  SELECT hour_start AS "timestamp",
         CAST(row_number() OVER (PARTITION BY hour_start ORDER BY usage DESC, email) AS INTEGER) AS rank,
         email, usage
  FROM usage
)
SELECT * FROM ranked WHERE rank <= 10
"""

FIVE_MINUTE_BYTES_ALL_FAMILIES = """
WITH e AS (
  SELECT *, to_timestamp(floor(epoch("timestamp") / 300) * 300) AS w
  FROM usage_archive WHERE "timestamp" IS NOT NULL
)
SELECT w AS "timestamp", antenna_id AS id, CAST(sum(bytes) AS BIGINT) AS value, 'antenna_total_bytes' AS type FROM e GROUP BY 1, 2
UNION ALL
SELECT w, id, CAST(sum(bytes) AS BIGINT), 'user_total_bytes' FROM e GROUP BY 1, 2
UNION ALL
SELECT w, app, CAST(sum(bytes) AS BIGINT), 'app_total_bytes' FROM e GROUP BY 1, 2
"""

UNKNOWN_USER_HOURLY_TRAFFIC = """
SELECT to_timestamp(floor(epoch(a."timestamp") / 3600) * 3600) AS "timestamp", a.id,
       count(*) AS events, CAST(sum(a.bytes) AS BIGINT) AS bytes
FROM usage_archive a
WHERE a."timestamp" IS NOT NULL
  AND (a.id IS NULL OR NOT EXISTS (SELECT 1 FROM user_metadata u WHERE u.id = a.id))
GROUP BY 1, 2
"""

MISFILED_ARCHIVE_ROWS = """
WITH r AS (
  SELECT "year", "month", "day", "hour",
         to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS event_hour
  FROM usage_archive
  WHERE "timestamp" IS NOT NULL
)
SELECT CASE WHEN "year" IS NULL OR "month" IS NULL OR "day" IS NULL OR "hour" IS NULL THEN NULL
            ELSE make_timestamptz("year", "month", "day", "hour", 0, 0, 'UTC') END AS filed_hour,
       event_hour, count(*) AS rows
FROM r
WHERE "year" IS NULL OR "month" IS NULL OR "day" IS NULL OR "hour" IS NULL
   OR "year" <> year(event_hour AT TIME ZONE 'UTC') OR "month" <> month(event_hour AT TIME ZONE 'UTC')
   OR "day" <> day(event_hour AT TIME ZONE 'UTC') OR "hour" <> hour(event_hour AT TIME ZONE 'UTC')
GROUP BY 1, 2
"""

REPEATED_USER_IDS = """
SELECT id, count(*) AS copies, count(DISTINCT (name, email, quota)) AS variants
FROM user_metadata WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

REDELIVERED_PAYLOADS = """
SELECT payload, count(*) AS copies, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM usage_messages WHERE payload IS NOT NULL GROUP BY payload HAVING count(*) >= 2
"""

DECODED_MESSAGES = _DECODED + """
SELECT msg_offset,
       CASE WHEN is_object THEN bytes END AS bytes, CASE WHEN is_object THEN "timestamp" END AS "timestamp",
       app, id, antenna_id
FROM typed
"""

DECODED_MESSAGES_WITH_CALENDAR = _DECODED + """
SELECT msg_offset, bytes, "timestamp", app, id, antenna_id,
       CAST(year("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS "year",
       CAST(month("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS "month",
       CAST(day("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS "day",
       CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS "hour"
FROM typed
"""

HOURLY_ARRIVAL_DELAYS = _DECODED + """
SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS "timestamp",
       count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us("timestamp") > 15000000) AS late,
       CAST(floor(max(epoch_us(arrival_ts) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS max_delay_seconds
FROM typed WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

QUARANTINED_MESSAGES = _DECODED + """
SELECT msg_offset,
       CASE WHEN NOT is_object THEN 'undecodable'
            WHEN "timestamp" IS NULL THEN 'no_timestamp'
            WHEN "timestamp" > arrival_ts THEN 'future_timestamp'
            WHEN bytes IS NULL OR app IS NULL OR id IS NULL OR antenna_id IS NULL THEN 'missing_field'
       END AS reason,
       payload
FROM typed
WHERE NOT is_object OR "timestamp" IS NULL OR "timestamp" > arrival_ts
   OR bytes IS NULL OR app IS NULL OR id IS NULL OR antenna_id IS NULL
"""

# Integers that mean a time after arrival in seconds, and one in the week before it in milliseconds.
MESSAGES_DATED_IN_MILLISECONDS = _DECODED + """
, sent AS (
  SELECT *, CASE WHEN json_type(payload, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                 THEN TRY_CAST(json_extract(payload, '$.timestamp') AS BIGINT) END AS number
  FROM typed WHERE is_object AND bytes IS NOT NULL AND app IS NOT NULL AND id IS NOT NULL AND antenna_id IS NOT NULL
), dated AS (
  SELECT msg_offset, bytes, epoch_ms(number) AS utc, app, id, antenna_id
  FROM sent
  WHERE number > epoch_us(arrival_ts) / 1000000
    AND CAST(epoch_us(arrival_ts) AS HUGEINT) - CAST(number AS HUGEINT) * 1000 BETWEEN 0 AND 604800000000
)
SELECT msg_offset, bytes, utc AT TIME ZONE 'UTC' AS "timestamp", app, id, antenna_id,
       CAST(year(utc) AS INTEGER) AS "year", CAST(month(utc) AS INTEGER) AS "month",
       CAST(day(utc) AS INTEGER) AS "day", CAST(hour(utc) AS INTEGER) AS "hour"
FROM dated
"""

# Text to INT: trimmed optional sign and digits within INT range, else null.
_TYPED_SERIES = r"""
WITH typed AS (
  SELECT line_no,
         CASE WHEN regexp_matches(trim(year, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(year, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS "year",
         name,
         CASE WHEN regexp_matches(trim(age, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(age, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS age
  FROM yearly_series
)
"""

TYPED_SERIES_LINES = _TYPED_SERIES + "SELECT line_no, \"year\", name, age FROM typed"

SERIES_YEAR_RANGE = _TYPED_SERIES + "SELECT min(\"year\") AS lo, max(\"year\") AS hi FROM typed"

SERIES_NAMES_BY_FIRST_LINE = _TYPED_SERIES + """
, f AS (SELECT name, min(line_no) AS first_seen FROM typed WHERE name IS NOT NULL GROUP BY name)
SELECT name, first_seen, CAST(row_number() OVER (ORDER BY first_seen) AS INTEGER) AS position FROM f
"""

YEARS_SINCE_1974 = _TYPED_SERIES + """
SELECT line_no, "year", CAST("year" - 1974 AS INTEGER) AS baseline_age FROM typed
"""

OBSERVED_AND_BASELINE_AGES = _TYPED_SERIES + """
SELECT line_no, 'observed' AS series, "year", name, age FROM typed
UNION ALL
SELECT line_no, 'baseline', "year", name, CAST("year" - 1974 AS INTEGER) FROM typed
"""

SERIES_SCREEN_COORDINATES = _TYPED_SERIES + """
, ext AS (SELECT min("year") AS lo, max("year") AS hi FROM typed)
SELECT line_no,
       CASE WHEN "year" IS NULL THEN NULL WHEN hi = lo THEN 365.0
            ELSE 0.0 + CAST("year" - lo AS DOUBLE) / CAST(hi - lo AS DOUBLE) * 730.0 END AS x,
       CASE WHEN age IS NULL THEN NULL
            ELSE 550.0 + CAST(age - 17 AS DOUBLE) / CAST(29 AS DOUBLE) * -550.0 END AS y
FROM typed, ext
"""

CHART_POINTS_BOTH_SERIES = _TYPED_SERIES + """
, ext AS (SELECT min("year") AS lo, max("year") AS hi FROM typed),
pts AS (
  SELECT line_no, 'observed' AS series, "year", name, age FROM typed
  UNION ALL
  SELECT line_no, 'baseline', "year", name, CAST("year" - 1974 AS INTEGER) FROM typed
)
SELECT line_no, series, "year", name, age,
       CASE WHEN "year" IS NULL THEN NULL WHEN hi = lo THEN 365.0
            ELSE 0.0 + CAST("year" - lo AS DOUBLE) / CAST(hi - lo AS DOUBLE) * 730.0 END AS x,
       CASE WHEN age IS NULL THEN NULL
            ELSE 550.0 + CAST(age - 17 AS DOUBLE) / CAST(29 AS DOUBLE) * -550.0 END AS y
FROM pts, ext
"""

# The live jobs below read the stored topic as one backlog: every valid message is in
# the first micro-batch, so each closed window holds all its valid messages, and the
# windows emitted are those ending at least 15 s before the latest valid event time.
_VALID = _DECODED + """
, valid AS (
  SELECT * FROM typed WHERE is_object AND "timestamp" IS NOT NULL AND "timestamp" <= arrival_ts
), horizon AS (SELECT epoch(max("timestamp")) - 15 AS h FROM valid)
"""

RAW_TOPIC_MESSAGES = """
SELECT msg_offset, topic_partition, arrival_ts, payload AS value FROM usage_messages
"""

DECODED_MESSAGES_WITH_USER = _DECODED + """
SELECT t.msg_offset, t.bytes, t."timestamp", t.app, t.id, t.antenna_id, u.name, u.email, u.quota
FROM typed t JOIN user_metadata u ON t.id = u.id
"""


def _closed_five_minute(key: str, tag: str) -> str:
    return f"""
SELECT to_timestamp(floor(epoch("timestamp") / 300) * 300) AS "timestamp", {key} AS id,
       CAST(sum(bytes) AS BIGINT) AS value, '{tag}' AS type
FROM valid, horizon
WHERE floor(epoch("timestamp") / 300) * 300 + 300 <= h
GROUP BY 1, 2
"""


CLOSED_FIVE_MINUTE_BYTES_PER_ANTENNA = _VALID + _closed_five_minute("antenna_id", "antenna_total_bytes")
CLOSED_FIVE_MINUTE_BYTES_PER_USER = _VALID + _closed_five_minute("id", "user_total_bytes")
CLOSED_FIVE_MINUTE_BYTES_PER_APP = _VALID + _closed_five_minute("app", "app_total_bytes")
CLOSED_FIVE_MINUTE_BYTES_ALL_FAMILIES = (
    _VALID
    + _closed_five_minute("antenna_id", "antenna_total_bytes")
    + "UNION ALL"
    + _closed_five_minute("id", "user_total_bytes")
    + "UNION ALL"
    + _closed_five_minute("app", "app_total_bytes")
)

CLOSED_HOURLY_BYTES_PER_EMAIL = _VALID + """
SELECT to_timestamp(floor(epoch(v."timestamp") / 3600) * 3600) AS "timestamp", u.email AS id,
       CAST(sum(v.bytes) AS BIGINT) AS value, 'mail_total_bytes' AS type
FROM valid v JOIN user_metadata u ON v.id = u.id, horizon
WHERE floor(epoch(v."timestamp") / 3600) * 3600 + 3600 <= h
GROUP BY 1, 2
"""

CLOSED_HOURS_OVER_QUOTA = _VALID + """
SELECT u.email, CAST(sum(v.bytes) AS BIGINT) AS usage, max(u.quota) AS quota,
       to_timestamp(floor(epoch(v."timestamp") / 3600) * 3600) AS "timestamp"
FROM valid v JOIN user_metadata u ON v.id = u.id, horizon
WHERE floor(epoch(v."timestamp") / 3600) * 3600 + 3600 <= h
GROUP BY u.email, 4
HAVING sum(v.bytes) > max(u.quota)
"""

HOURLY_BYTES_ALL_FAMILIES_OF_SLICE_2026_03_04_20 = """
WITH joined AS (
  SELECT a.bytes, a.antenna_id, a.app, u.email,
         to_timestamp(floor(epoch(a."timestamp") / 3600) * 3600) AS hour_start
  FROM usage_archive a JOIN user_metadata u ON a.id = u.id
  WHERE a."timestamp" IS NOT NULL
    AND a."year" = 2026 AND a."month" = 3 AND a."day" = 4 AND a."hour" = 20
)
SELECT hour_start AS "timestamp", antenna_id AS id, CAST(sum(bytes) AS BIGINT) AS value, 'antenna_total_bytes' AS type FROM joined GROUP BY 1, 2
UNION ALL
SELECT hour_start, email, CAST(sum(bytes) AS BIGINT), 'mail_total_bytes' FROM joined GROUP BY 1, 2
UNION ALL
SELECT hour_start, app, CAST(sum(bytes) AS BIGINT), 'app_total_bytes' FROM joined GROUP BY 1, 2
"""

MESSAGES_BEHIND_WATERMARK = _VALID + """
, scored AS (
  SELECT *, epoch_us("timestamp") AS us,
         max(epoch_us("timestamp")) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 15000000 AS wm
  FROM valid
)
SELECT msg_offset, arrival_ts, "timestamp", bytes, app, id, antenna_id,
       to_timestamp((us - us % 300000000) // 1000000) AS window_start, to_timestamp(wm // 1000000) AS watermark
FROM scored WHERE us - us % 300000000 + 300000000 <= wm
"""

QUOTA_SHARE_PER_EMAIL_HOUR = _JOINED + """
, u AS (
  SELECT email, hour_start, CAST(sum(bytes) AS BIGINT) AS usage, max(quota) AS quota FROM joined GROUP BY email, hour_start
)
SELECT email, hour_start AS "timestamp", usage, quota,
       CASE WHEN quota <> 0 THEN CAST(usage AS DOUBLE) / CAST(quota AS DOUBLE) END AS share,
       coalesce(CASE WHEN quota <> 0 THEN CAST(usage AS DOUBLE) / CAST(quota AS DOUBLE) END >= 0.8, false) AS near_limit
FROM u
"""

_ALL_TRAFFIC = """
WITH traffic AS (
  SELECT *, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour_start FROM usage_archive WHERE "timestamp" IS NOT NULL
)"""

BUSIEST_HOUR_PER_ANTENNA = _ALL_TRAFFIC + """
, h AS (
  SELECT antenna_id, hour_start, CAST(sum(bytes) AS BIGINT) AS bytes FROM traffic GROUP BY 1, 2 HAVING sum(bytes) IS NOT NULL
)
SELECT antenna_id, hour_start AS "timestamp", bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY antenna_id ORDER BY bytes DESC, hour_start) AS r FROM h
) WHERE r = 1
"""

APP_SHARE_OF_HOURLY_BYTES = _ALL_TRAFFIC + """
, a AS (SELECT hour_start, app, CAST(sum(bytes) AS BIGINT) AS bytes FROM traffic GROUP BY 1, 2)
SELECT hour_start AS "timestamp", app, bytes,
       CASE WHEN sum(bytes) OVER (PARTITION BY hour_start) <> 0
            THEN CAST(bytes AS DOUBLE) / CAST(sum(bytes) OVER (PARTITION BY hour_start) AS DOUBLE) END AS share
FROM a
"""

ANTENNA_HOURS_OVER_THREE_TIMES_USUAL = """
WITH h AS (
  SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS "timestamp", antenna_id,
         CAST(sum(bytes) AS BIGINT) AS bytes,
         CAST(floor(epoch("timestamp") / 3600) AS BIGINT) % 24 AS hod
  FROM usage_archive WHERE "timestamp" IS NOT NULL
  GROUP BY 1, 2, 4 HAVING sum(bytes) IS NOT NULL
), lv AS (
  SELECT antenna_id, hod, quantile_disc(bytes, 0.5) AS typical_bytes, count(*) AS days
  FROM h GROUP BY 1, 2 HAVING count(*) >= 3 AND quantile_disc(bytes, 0.5) > 0
)
SELECT h."timestamp", h.antenna_id, h.bytes, CAST(lv.typical_bytes AS BIGINT) AS typical_bytes,
       CAST(h.bytes AS DOUBLE) / CAST(lv.typical_bytes AS DOUBLE) AS ratio
FROM h JOIN lv ON h.antenna_id IS NOT DISTINCT FROM lv.antenna_id AND h.hod = lv.hod
WHERE h.bytes > 3.0 * lv.typical_bytes
"""

DAILY_USAGE_AND_QUOTA_PER_EMAIL = _JOINED + """
SELECT email, CAST(DATE '1970-01-01' + CAST(floor(epoch("timestamp") / 86400) AS INTEGER) AS DATE) AS day,
       CAST(sum(bytes) AS BIGINT) AS usage, CAST(24 * max(quota) AS BIGINT) AS daily_quota
FROM joined GROUP BY 1, 2
"""

CONSECUTIVE_HOURS_OVER_QUOTA = _JOINED + """
, v AS (
  SELECT email, hour_start, sum(bytes) AS usage, max(quota) AS quota,
         CAST(floor(epoch(hour_start) / 3600) AS BIGINT) AS h
  FROM joined GROUP BY email, hour_start HAVING sum(bytes) > max(quota)
), begun AS (
  SELECT *, CASE WHEN lag(h) OVER w = h - 1 THEN 0 ELSE 1 END AS begins FROM v WINDOW w AS (PARTITION BY email ORDER BY h)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY email ORDER BY h) AS episode FROM begun
)
SELECT email, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hours,
       CAST(sum(usage) AS BIGINT) AS usage, CAST(sum(usage - quota) AS BIGINT) AS excess
FROM numbered GROUP BY email, episode
"""

LONGEST_SILENCE_PER_ANTENNA = """
WITH gaps AS (
  SELECT antenna_id, "timestamp" AS t,
         epoch_us(lead("timestamp") OVER (PARTITION BY antenna_id ORDER BY "timestamp")) - epoch_us("timestamp") AS gap
  FROM usage_archive WHERE "timestamp" IS NOT NULL AND antenna_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY antenna_id ORDER BY gap DESC NULLS LAST, t) AS r,
         count(*) OVER (PARTITION BY antenna_id) AS events, max(t) OVER (PARTITION BY antenna_id) AS last_seen
  FROM gaps
)
SELECT antenna_id, events, last_seen, CASE WHEN gap IS NOT NULL THEN t END AS silent_from,
       CAST(gap // 1000000 AS BIGINT) AS silent_seconds
FROM ranked WHERE r = 1
"""

FAULTS_OF_PUBLISHED_METRICS = f"""
WITH fresh AS ({HOURLY_BYTES_ALL_FAMILIES}), matched AS (
  SELECT coalesce(f."timestamp", p."timestamp") AS "timestamp", coalesce(f.type, p.type) AS type, coalesce(f.id, p.id) AS id,
         p."timestamp" IS NOT NULL AS published, f."timestamp" IS NOT NULL AS has_fresh, f.value AS fresh_value,
         p.value IS NOT DISTINCT FROM f.value AS same
  FROM fresh f FULL JOIN published_hourly p
    ON f."timestamp" = p."timestamp" AND f.type = p.type AND f.id IS NOT DISTINCT FROM p.id
), judged AS (
  SELECT "timestamp", type, id, count(*) FILTER (published) AS copies, max(fresh_value) AS fresh_value,
         CASE WHEN NOT bool_or(has_fresh) THEN 'orphan' WHEN NOT bool_or(published) THEN 'missing'
              WHEN NOT bool_and(same) THEN 'stale' WHEN count(*) > 1 THEN 'repeated' END AS status
  FROM matched GROUP BY 1, 2, 3
)
SELECT "timestamp", type, id, status, copies, fresh_value FROM judged WHERE status IS NOT NULL
"""

# Sums are null when no row has a value, and when they exceed a BIGINT.
SPANS_OF_ACTIVITY_PER_USER = """
WITH begun AS (
  SELECT *, CASE WHEN epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) <= 1800000000 THEN 0 ELSE 1 END AS begins
  FROM usage_archive WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY "timestamp")
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS session FROM begun
)
SELECT id, min("timestamp") AS first_event, max("timestamp") AS last_event, count(*) AS events, TRY_CAST(sum(bytes) AS BIGINT) AS bytes
FROM numbered GROUP BY id, session
"""

MOVES_BETWEEN_ANTENNAS = """
WITH placed AS (
  SELECT id, antenna_id AS from_antenna, lead(antenna_id) OVER (PARTITION BY id ORDER BY "timestamp", antenna_id) AS to_antenna
  FROM usage_archive WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND antenna_id IS NOT NULL
)
SELECT from_antenna, to_antenna, count(*) AS moves, count(DISTINCT id) AS users
FROM placed WHERE from_antenna <> to_antenna GROUP BY 1, 2
"""

FIRST_MOMENT_OVER_HOURLY_QUOTA = _JOINED + """
, summed AS (
  SELECT email, hour_start, "timestamp",
         sum(bytes) OVER (PARTITION BY email, hour_start ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS so_far,
         max(quota) OVER (PARTITION BY email, hour_start) AS quota
  FROM joined
)
SELECT email, hour_start AS "timestamp", max(quota) AS quota, min("timestamp") AS crossed_at
FROM summed WHERE so_far > quota GROUP BY email, hour_start
"""

USAGE_WITH_ALL_SUBTOTALS = """
WITH e AS (
  SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch("timestamp") / 86400) AS INTEGER) AS DATE) AS day, antenna_id, app, bytes
  FROM usage_archive WHERE "timestamp" IS NOT NULL
)
SELECT day, antenna_id, app, grouping(day) = 1 AS all_days, grouping(antenna_id) = 1 AS all_antennas, grouping(app) = 1 AS all_apps,
       count(*) AS events, TRY_CAST(sum(bytes) AS BIGINT) AS bytes
FROM e GROUP BY CUBE (day, antenna_id, app)
"""

LIVE_AND_HOURLY_BYTES_RECONCILED = _VALID + """
, scored AS (
  SELECT *, max(epoch_us("timestamp")) OVER (ORDER BY arrival_ts, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 15000000 AS wm,
         epoch_us("timestamp") - epoch_us("timestamp") % 300000000 + 300000000 AS closes,
         (SELECT count(*) FROM user_metadata u WHERE u.id = valid.id) AS k
  FROM valid
), judged AS (SELECT *, coalesce(closes <= wm, false) AS late FROM scored)
SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS "timestamp", antenna_id,
       CAST(coalesce(sum(bytes) FILTER (NOT late), 0) AS BIGINT) AS live_bytes,
       CAST(coalesce(sum(bytes) FILTER (late), 0) AS BIGINT) AS late_bytes,
       CAST(coalesce(sum(bytes) FILTER (k = 0), 0) AS BIGINT) AS unknown_bytes,
       CAST(coalesce(sum(bytes * (k - 1)) FILTER (k > 1), 0) AS BIGINT) AS extra_bytes,
       CAST(coalesce(sum(bytes * k), 0) AS BIGINT) AS hourly_bytes
FROM judged GROUP BY 1, 2
"""


def _closed_without_redeliveries(key: str, tag: str) -> str:
    return f"""
SELECT to_timestamp(floor(epoch("timestamp") / 300) * 300) AS "timestamp", {key} AS id,
       CAST(sum(bytes) AS BIGINT) AS value, '{tag}' AS type
FROM once, horizon
WHERE floor(epoch("timestamp") / 300) * 300 + 300 <= h
GROUP BY 1, 2
"""


CLOSED_FIVE_MINUTE_BYTES_WITHOUT_REDELIVERIES = (
    _VALID
    + """, once AS (SELECT DISTINCT payload, "timestamp", bytes, app, id, antenna_id FROM valid)"""
    + "UNION ALL".join(_closed_without_redeliveries(k, t) for k, t in (("antenna_id", "antenna_total_bytes"), ("id", "user_total_bytes"), ("app", "app_total_bytes")))
)

ALERTS_OF_ANTENNAS_SILENT_FOR_TWO_HOURS = _DECODED + """
, seen AS (
  SELECT antenna_id, arrival_ts, lead(arrival_ts) OVER (PARTITION BY antenna_id ORDER BY arrival_ts) AS back,
         (SELECT max(arrival_ts) FROM usage_messages) AS latest
  FROM typed WHERE is_object AND antenna_id IS NOT NULL
), silences AS (
  SELECT * FROM seen WHERE epoch_us(coalesce(back, latest)) - epoch_us(arrival_ts) > 7200000000
)
SELECT antenna_id, arrival_ts + INTERVAL 2 HOUR AS alert_ts, 'silent' AS alert FROM silences
UNION ALL SELECT antenna_id, back, 'back' FROM silences WHERE back IS NOT NULL
"""
