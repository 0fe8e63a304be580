"""The results of several jobs stated as DuckDB SQL over the input tables.

Each constant computes what the job of the same name in ``trip_jobs`` or
``sensor_jobs`` returns, written independently of the Spark code so the two
can check each other.  The tables are expected as views named after them.
"""

from __future__ import annotations

# Records: one row per distinct (shard_id, seq); copies are identical.
DISTINCT_RECORDS_SQL = """
SELECT DISTINCT seq, shard_id, arrival_ts, partition_key, data
FROM sensor_records
"""

# Records: every delivered copy of every shard.
ALL_SHARDS_SQL = """
SELECT seq, shard_id, arrival_ts, partition_key, data
FROM sensor_records
"""

# Records a restarted 'sensor-monitor' consumer processes, by its leases.
RECORDS_TO_RESUME_SQL = """
WITH l AS (
  SELECT shard_id,
         CASE WHEN regexp_full_match(checkpoint, '[0-9]+') THEN CAST(checkpoint AS BIGINT) END AS after_seq,
         checkpoint = 'TRIM_HORIZON' AS read_all
  FROM shard_leases
  WHERE app_name = 'sensor-monitor'
)
SELECT DISTINCT r.shard_id, r.seq, r.arrival_ts, r.data
FROM sensor_records r JOIN l USING (shard_id)
WHERE l.read_all OR r.seq > l.after_seq
"""

# Centres of the current 'pickup-zones' model.
CURRENT_MODEL_CENTERS_SQL = """
SELECT cluster, lat, lon
FROM saved_centers
WHERE model_name = 'pickup-zones'
  AND model_version = (SELECT max(model_version) FROM saved_centers WHERE model_name = 'pickup-zones')
"""

# Lines of visible *.csv files split into four unquoted fields.
_FIELDS = r"""
WITH read_lines AS (
  SELECT line_id, file_name, line_no, text,
         regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
  FROM pickup_lines
  WHERE suffix(file_name, '.csv') AND NOT starts_with(file_name, '_')
    AND NOT starts_with(file_name, '.') AND text <> ''
),
fields AS (
  SELECT line_id, file_name, line_no, text,
         list_transform(raw, lambda f: NULLIF(CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND suffix(f, '"')
                                             THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END, '')) AS f
  FROM read_lines
)
"""

CSV_ROWS_SQL = _FIELDS + """
SELECT line_id, file_name, line_no, f[1] AS _c0, f[2] AS _c1, f[3] AS _c2, f[4] AS _c3
FROM fields
"""

_TYPED = _FIELDS + r""",
typed AS (
  SELECT line_id, file_name, line_no, text,
         CASE WHEN regexp_full_match(f[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND CAST(f[1][18:19] AS INTEGER) < 60
              THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(f[1], '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}')
                   AND CAST(right(f[1], 2) AS INTEGER) < 60
              THEN try_strptime(f[1], '%m/%d/%Y %H:%M:%S') END AS dt,
         CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(f[2]) AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(f[3]) AS DOUBLE) END AS lon,
         f[4] AS base
  FROM fields
)
"""

TYPED_TRIPS_SQL = _TYPED + """
SELECT line_id, file_name, line_no, dt, lat, lon, base FROM typed
"""

TRIP_LINE_QUARANTINE_SQL = _TYPED + """
SELECT line_id, file_name, line_no, text, dt IS NULL AS bad_dt, lat IS NULL AS bad_lat, lon IS NULL AS bad_lon
FROM typed
WHERE dt IS NULL OR lat IS NULL OR lon IS NULL
"""

HASH_SPLIT_SQL = _TYPED + """
SELECT line_id,
       ('0x' || substr(md5('5043:' || CAST(line_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70 AS is_train
FROM typed
"""

TRIP_FEATURES_SQL = _TYPED + """
SELECT line_id, [lat, lon] AS features FROM typed WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

_SCORED = _TYPED + f""",
held AS (
  SELECT * FROM typed
  WHERE lat IS NOT NULL AND lon IS NOT NULL
    AND NOT (('0x' || substr(md5('5043:' || CAST(line_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70)
),
centers AS ({CURRENT_MODEL_CENTERS_SQL}),
scored AS (
  SELECT h.line_id, h.file_name, h.line_no, h.dt, h.lat, h.lon, h.base, c.cluster AS prediction
  FROM held h, centers c
  QUALIFY row_number() OVER (
    PARTITION BY h.line_id
    ORDER BY (h.lat - c.lat) * (h.lat - c.lat) + (h.lon - c.lon) * (h.lon - c.lon), c.cluster) = 1
),
calendar AS (
  SELECT CAST(month(dt) AS INTEGER) AS month, CAST(day(dt) AS INTEGER) AS day,
         CAST(hour(dt) AS INTEGER) AS hour, prediction, COUNT(*) AS count
  FROM scored GROUP BY 1, 2, 3, 4
),
hourly AS (
  SELECT CAST(hour(dt) AS INTEGER) AS hour, prediction, COUNT(*) AS count
  FROM scored GROUP BY 1, 2
)
"""

SCORED_PICKUPS_SQL = _SCORED + "SELECT * FROM scored"

CALENDAR_PARTS_SQL = _SCORED + """
SELECT line_id, CAST(month(dt) AS INTEGER) AS month, CAST(day(dt) AS INTEGER) AS day,
       CAST(hour(dt) AS INTEGER) AS hour, prediction
FROM scored
"""

PICKUPS_BY_CALENDAR_CLUSTER_SQL = _SCORED + "SELECT * FROM calendar"

PICKUPS_BY_HOUR_CLUSTER_SQL = _SCORED + "SELECT * FROM hourly"

PICKUPS_BY_CLUSTER_SQL = _SCORED + "SELECT prediction, COUNT(*) AS count FROM scored GROUP BY 1"

PICKUPS_BY_HOUR_SQL = _SCORED + "SELECT CAST(hour(dt) AS INTEGER) AS hr, COUNT(*) AS ct FROM scored GROUP BY 1"

CALENDAR_REPORT_SORTED_SQL = _SCORED + """
SELECT CAST(row_number() OVER (ORDER BY day NULLS FIRST, hour NULLS FIRST, prediction NULLS FIRST,
                                        month NULLS FIRST) AS INTEGER) AS position,
       month, day, hour, prediction, count
FROM calendar
"""

HOUR_REPORT_RANKED_SQL = _SCORED + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, hour NULLS FIRST, prediction) AS INTEGER) AS position,
       hour, prediction, count
FROM hourly
"""

BUSIEST_CLUSTER_BY_HOUR_SQL = _SCORED + """
SELECT hour, prediction, count FROM hourly
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY count DESC, prediction) = 1
"""

BUSIEST_CLUSTER_BY_CALENDAR_HOUR_SQL = _SCORED + """
SELECT month, day, hour, prediction, count FROM calendar
QUALIFY row_number() OVER (PARTITION BY month, day, hour ORDER BY count DESC, prediction) = 1
"""

TRIPS_PREVIEW_SQL = _TYPED + """
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS INTEGER) AS position,
       line_id, file_name, line_no, dt, lat, lon, base
FROM typed
QUALIFY position <= 20
"""
