"""Reference SQL (DuckDB dialect) stating what several analyses return.

Each constant is a complete query over views named like the tables
(``flow_log_lines``, ``log_listing``, ``ledger_lines``, ``host_labels``).
They are written in a deliberately different form from the Spark code
(list lambdas instead of regular-expression gluing, UNION ALL instead of
explode, a two-pass deviation), so that agreement between the two is
evidence rather than repetition. Tests compare the Spark queries with them.
"""

from __future__ import annotations

# Selected files, monitored lines and the parser, as common table expressions.
PARSED_FLOWS_CTE = r"""
sel_files AS (
  SELECT path FROM log_listing
  WHERE kind = 'file' AND starts_with(path, 'nfcapd') AND NOT contains(path, '/')
),
lines AS (
  SELECT path AS source_file, value FROM flow_log_lines
  WHERE path IN (SELECT path FROM sel_files)
),
mon AS (
  SELECT * FROM lines WHERE contains(value, '202.113.') OR contains(value, '59.67.')
),
raw AS (
  SELECT source_file, value,
         list_filter(string_split(value, ' '), lambda x: x <> '' AND NOT contains(x, '->')) AS r
  FROM mon
),
tk AS (
  SELECT source_file, value,
         list_filter(list_transform(r, lambda x, i:
             CASE WHEN i > 1 AND x IN ('M', 'G') THEN NULL
                  ELSE x || CASE WHEN i < len(r) AND r[i + 1] IN ('M', 'G') THEN r[i + 1] ELSE '' END END),
           lambda x: x IS NOT NULL) AS t
  FROM raw
),
fields AS (
  SELECT source_file, value, t, len(t) AS n,
    CASE WHEN regexp_full_match(t[1] || ' ' || t[2],
                 '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?')
         THEN try_cast(t[1] || ' ' || t[2] AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(t[3], '\d+(\.\d{1,3})?')
         THEN try_cast(try_cast(t[3] AS DECIMAL(30, 3)) * 1000 AS BIGINT) END AS dur,
    CASE WHEN regexp_full_match(t[7], '\d+') THEN try_cast(t[7] AS BIGINT)
         WHEN regexp_full_match(t[7], '\d+(\.\d+)?[MG]')
         THEN try_cast(floor(try_cast(left(t[7], length(t[7]) - 1) AS DECIMAL(38, 10))
                             * CASE WHEN right(t[7], 1) = 'M' THEN 1024 ELSE 1048576 END) AS BIGINT) END AS pk,
    CASE WHEN regexp_full_match(t[8], '\d+') THEN try_cast(t[8] AS BIGINT)
         WHEN regexp_full_match(t[8], '\d+(\.\d+)?[MG]')
         THEN try_cast(floor(try_cast(left(t[8], length(t[8]) - 1) AS DECIMAL(38, 10))
                             * CASE WHEN right(t[8], 1) = 'M' THEN 1024 ELSE 1048576 END) AS BIGINT) END AS bt
  FROM tk
),
parsed AS (
  SELECT source_file, value,
    CASE WHEN n NOT IN (8, 9) THEN 'token_count'
         WHEN ts IS NULL THEN 'timestamp'
         WHEN dur IS NULL THEN 'duration'
         WHEN NOT (coalesce(regexp_full_match(t[5], '[^:]+:[^:]+'), false)
                   AND coalesce(regexp_full_match(t[6], '[^:]+:[^:]+'), false)) THEN 'endpoint'
         WHEN pk IS NULL OR bt IS NULL THEN 'quantity' END AS reject_reason,
    ts, dur, t[4] AS protocol,
    split_part(t[5], ':', 1) AS src_ip, split_part(t[5], ':', 2) AS src_port,
    split_part(t[6], ':', 1) AS dst_ip, split_part(t[6], ':', 2) AS dst_port,
    pk, bt,
    CASE WHEN n = 9 AND regexp_full_match(t[9], '\d+') THEN try_cast(t[9] AS BIGINT) END AS fl
  FROM fields
),
flows AS (
  SELECT source_file, value, ts AS start_ts, dur AS duration_ms, protocol, src_ip, src_port, dst_ip, dst_port,
         pk AS packets, bt AS bytes, fl AS flows,
         ts + to_milliseconds(dur) AS end_ts,
         date_trunc('minute', ts + to_milliseconds(dur)) AS end_minute
  FROM parsed WHERE reject_reason IS NULL
)"""

PARSE_FLOW_LOG_SQL = "WITH " + PARSED_FLOWS_CTE + r"""
SELECT source_file, value, reject_reason,
       CASE WHEN reject_reason IS NULL THEN ts END AS start_ts,
       CASE WHEN reject_reason IS NULL THEN dur END AS duration_ms,
       CASE WHEN reject_reason IS NULL THEN protocol END AS protocol,
       CASE WHEN reject_reason IS NULL THEN src_ip END AS src_ip,
       CASE WHEN reject_reason IS NULL THEN src_port END AS src_port,
       CASE WHEN reject_reason IS NULL THEN dst_ip END AS dst_ip,
       CASE WHEN reject_reason IS NULL THEN dst_port END AS dst_port,
       CASE WHEN reject_reason IS NULL THEN pk END AS packets,
       CASE WHEN reject_reason IS NULL THEN bt END AS bytes,
       CASE WHEN reject_reason IS NULL THEN fl END AS flows
FROM parsed"""

LOG_FILE_SELECTION_SQL = r"""
SELECT s.path AS source_file, s.modified_at, s.size_bytes,
       (SELECT count(*) FROM flow_log_lines l WHERE l.path = s.path)::BIGINT AS line_count
FROM log_listing s
WHERE s.kind = 'file' AND starts_with(s.path, 'nfcapd') AND NOT contains(s.path, '/')"""

MONITORED_LINES_SQL = "WITH " + PARSED_FLOWS_CTE + "\nSELECT source_file, value FROM mon"

# Fan-out by UNION ALL, deviation in two passes over the flows.
_PROFILE_TAIL = r"""
, fan AS (
  SELECT {file_col} src_ip AS ip, end_minute, TRUE AS fwd, packets, bytes, duration_ms FROM flows
  UNION ALL
  SELECT {file_col} dst_ip AS ip, end_minute, dst_ip = src_ip AS fwd, packets, bytes, duration_ms FROM flows
),
g AS (
  SELECT {file_col} ip, end_minute, fwd, count(*) AS n, sum(packets) AS pk, sum(bytes) AS bs,
         min(bytes) AS mn, max(bytes) AS mx, sum(duration_ms) AS dur, count_if(duration_ms > 1000) AS lng,
         count_if(bytes < 100) AS b0, count_if(bytes >= 100 AND bytes < 500) AS b1,
         count_if(bytes >= 500 AND bytes < 1000) AS b2, count_if(bytes >= 1000) AS b3,
         sum(bytes) // count(*) AS mean
  FROM fan GROUP BY ALL
),
dev AS (
  SELECT {file_col_f} f.ip, f.end_minute, f.fwd,
         sum((f.bytes::HUGEINT - g.mean) * (f.bytes::HUGEINT - g.mean)) AS s
  FROM fan f JOIN g ON {join_g} f.ip = g.ip AND f.end_minute = g.end_minute AND f.fwd = g.fwd
  GROUP BY ALL
),
d AS (
  SELECT g.*, dev.s FROM g JOIN dev ON {join_dev} g.ip = dev.ip AND g.end_minute = dev.end_minute AND g.fwd = dev.fwd
),
keys AS (SELECT DISTINCT {file_col} ip, end_minute FROM fan)
SELECT {file_col_k} k.ip, k.end_minute,
  {metrics}
FROM keys k
LEFT JOIN d f ON {join_f} f.ip = k.ip AND f.end_minute = k.end_minute AND f.fwd
LEFT JOIN d b ON {join_b} b.ip = k.ip AND b.end_minute = k.end_minute AND NOT b.fwd"""


def _metric_sql(a: str, d: str) -> str:
    return ",\n  ".join([
        f"coalesce({a}.pk, 0)::BIGINT AS {d}_packets",
        f"coalesce({a}.bs, 0)::BIGINT AS {d}_bytes",
        f"coalesce({a}.mn, 0)::BIGINT AS {d}_min_bytes",
        f"coalesce({a}.mx, 0)::BIGINT AS {d}_max_bytes",
        f"coalesce({a}.mean, 0)::BIGINT AS {d}_mean_bytes",
        f"CASE WHEN {a}.n > 0 THEN sqrt(({a}.s // {a}.n)::DOUBLE) ELSE 0.0 END AS {d}_std_bytes",
        f"CASE WHEN {a}.n > 0 THEN {a}.dur::DOUBLE / 1000 ELSE 0.0 END AS {d}_total_duration",
        f"CASE WHEN {a}.n > 0 THEN ({a}.dur::DOUBLE / 1000) / {a}.n ELSE 0.0 END AS {d}_avg_duration",
        f"coalesce({a}.lng, 0)::BIGINT AS {d}_long_flows",
        f"coalesce({a}.n - {a}.lng, 0)::BIGINT AS {d}_short_flows",
        f"coalesce({a}.b0, 0)::BIGINT AS {d}_size_0_99",
        f"coalesce({a}.b1, 0)::BIGINT AS {d}_size_100_499",
        f"coalesce({a}.b2, 0)::BIGINT AS {d}_size_500_999",
        f"coalesce({a}.b3, 0)::BIGINT AS {d}_size_1000_up",
        f"(coalesce({a}.bs, 0) // 60)::BIGINT AS {d}_bytes_per_sec",
        f"coalesce({a}.n, 0)::BIGINT AS {d}_flows",
    ])


def profile_over_flows_sql(flows_cte: str, per_file: bool = True) -> str:
    """The profile over a caller's ``flows`` CTE (columns as in PARSED_FLOWS_CTE's flows)."""
    return _profile_sql(per_file, flows_cte)


def _profile_sql(per_file: bool, flows_cte: str | None = None) -> str:
    fc = "source_file," if per_file else ""
    tail = _PROFILE_TAIL.format(
        file_col=fc,
        file_col_f="f.source_file," if per_file else "",
        file_col_k="k.source_file," if per_file else "",
        join_g="f.source_file = g.source_file AND" if per_file else "",
        join_dev="g.source_file = dev.source_file AND" if per_file else "",
        join_f="f.source_file = k.source_file AND" if per_file else "",
        join_b="b.source_file = k.source_file AND" if per_file else "",
        metrics=_metric_sql("f", "fwd") + ",\n  " + _metric_sql("b", "bwd"),
    )
    return "WITH " + (flows_cte or PARSED_FLOWS_CTE) + tail


HOST_MINUTE_PROFILE_SQL = _profile_sql(per_file=True)
CROSS_FILE_HOST_MINUTE_PROFILE_SQL = _profile_sql(per_file=False)


def profile_slice_sql(columns: list[str], per_file: bool = True) -> str:
    """A subset of the profile's columns (the key is always kept)."""
    key = "source_file, ip, end_minute" if per_file else "ip, end_minute"
    base = HOST_MINUTE_PROFILE_SQL if per_file else CROSS_FILE_HOST_MINUTE_PROFILE_SQL
    return f"SELECT {key}, {', '.join(columns)} FROM ({base})"


TRAFFIC_VOLUME_SQL = profile_slice_sql(["fwd_packets", "fwd_bytes", "bwd_packets", "bwd_bytes"])
FLOW_SIZE_STATS_SQL = profile_slice_sql(
    [f"{d}_{m}" for d in ("fwd", "bwd") for m in ("min_bytes", "max_bytes", "mean_bytes", "std_bytes")])
DURATION_STATS_SQL = profile_slice_sql(
    [f"{d}_{m}" for d in ("fwd", "bwd") for m in ("total_duration", "avg_duration", "long_flows", "short_flows")])
FLOW_SIZE_HISTOGRAM_SQL = profile_slice_sql(
    [f"{d}_{m}" for d in ("fwd", "bwd") for m in ("size_0_99", "size_100_499", "size_500_999", "size_1000_up")])


def _q(tail: str) -> str:
    return "WITH " + PARSED_FLOWS_CTE + tail


MON_SRC = "(contains(src_ip, '202.113.') OR contains(src_ip, '59.67.'))"
MON_DST = "(contains(dst_ip, '202.113.') OR contains(dst_ip, '59.67.'))"


def _mon(col: str) -> str:
    return f"(contains({col}, '202.113.') OR contains({col}, '59.67.'))"


END_MINUTE_BUCKET_SQL = _q("""
SELECT source_file, start_ts, duration_ms, end_ts, end_minute, strftime(end_minute, '%Y-%m-%d-%H:%M') AS minute_label
FROM flows""")

ENDPOINT_FANOUT_SQL = _q("""
SELECT source_file, src_ip AS ip, end_minute, src_ip, dst_ip, packets, bytes, duration_ms, TRUE AS is_fwd FROM flows
UNION ALL
SELECT source_file, dst_ip AS ip, end_minute, src_ip, dst_ip, packets, bytes, duration_ms, dst_ip = src_ip AS is_fwd
FROM flows""")

ENDPOINT_ORIENTATION_SQL = _q(f"""
SELECT source_file, start_ts, src_ip, dst_ip, bytes,
       CASE WHEN {MON_SRC} THEN src_ip ELSE dst_ip END AS inner_ip,
       CASE WHEN {MON_SRC} THEN dst_ip ELSE src_ip END AS outer_ip,
       CASE WHEN {MON_SRC} THEN 'outbound' ELSE 'inbound' END AS direction
FROM flows""")

PROTOCOL_MIX_SQL = _q(f"""
SELECT end_minute, protocol, count(*)::BIGINT AS flows, sum(packets)::BIGINT AS packets, sum(bytes)::BIGINT AS bytes,
       count_if({MON_SRC})::BIGINT AS outbound_flows
FROM flows GROUP BY end_minute, protocol""")

HOST_PAIR_TRAFFIC_SQL = _q(f"""
SELECT CASE WHEN {MON_SRC} THEN src_ip ELSE dst_ip END AS inner_ip,
       CASE WHEN {MON_SRC} THEN dst_ip ELSE src_ip END AS outer_ip,
       count(*)::BIGINT AS flows, sum(packets)::BIGINT AS packets, sum(bytes)::BIGINT AS bytes,
       min(end_ts) AS first_end, max(end_ts) AS last_end
FROM flows GROUP BY 1, 2""")

SUBNET_TRAFFIC_MATRIX_SQL = _q("""
, nets AS (
  SELECT CASE WHEN contains(src_ip, '.') THEN left(src_ip, length(src_ip) - strpos(reverse(src_ip), '.'))
              ELSE src_ip END AS src_net,
         CASE WHEN contains(dst_ip, '.') THEN left(dst_ip, length(dst_ip) - strpos(reverse(dst_ip), '.'))
              ELSE dst_ip END AS dst_net,
         src_ip, packets, bytes
  FROM flows)
SELECT src_net, dst_net, count(*)::BIGINT AS flows, sum(packets)::BIGINT AS packets, sum(bytes)::BIGINT AS bytes,
       count(DISTINCT src_ip)::BIGINT AS hosts
FROM nets GROUP BY 1, 2""")

FIRST_SEEN_PEERS_SQL = _q(f"""
SELECT CASE WHEN {MON_SRC} THEN dst_ip ELSE src_ip END AS outer_ip,
       min(end_ts) AS first_seen, max(end_ts) AS last_seen, count(*)::BIGINT AS flows, sum(bytes)::BIGINT AS bytes,
       count(DISTINCT CASE WHEN {MON_SRC} THEN src_ip ELSE dst_ip END)::BIGINT AS inner_hosts
FROM flows GROUP BY 1""")

INNER_SERVICE_PORTS_SQL = _q(f"""
SELECT dst_ip, protocol, dst_port, count(*)::BIGINT AS flows, sum(bytes)::BIGINT AS bytes,
       count(DISTINCT src_ip)::BIGINT AS clients
FROM flows WHERE {MON_DST} AND NOT {MON_SRC} AND protocol IN ('TCP', 'UDP')
GROUP BY 1, 2, 3""")

SCAN_CANDIDATES_SQL = _q(f"""
SELECT src_ip, end_minute, count(DISTINCT dst_ip)::BIGINT AS targets,
       count(DISTINCT dst_ip || ':' || dst_port)::BIGINT AS ports, count(*)::BIGINT AS flows,
       sum(bytes)::BIGINT AS bytes
FROM flows WHERE NOT {MON_SRC} AND {MON_DST}
GROUP BY 1, 2
HAVING count(DISTINCT dst_ip) >= 20 OR count(DISTINCT dst_ip || ':' || dst_port) >= 20""")

DISTINCT_PEERS_SQL = _q("""
, fan AS (
  SELECT source_file, src_ip AS ip, end_minute, TRUE AS fwd, src_ip, dst_ip FROM flows
  UNION ALL
  SELECT source_file, dst_ip AS ip, end_minute, dst_ip = src_ip AS fwd, src_ip, dst_ip FROM flows)
SELECT source_file, ip, end_minute,
       count(DISTINCT CASE WHEN fwd THEN dst_ip END)::BIGINT AS out_peers,
       count(DISTINCT CASE WHEN NOT fwd THEN src_ip END)::BIGINT AS in_peers
FROM fan GROUP BY 1, 2, 3""")

REJECT_REASON_COUNTS_SQL = _q("""
SELECT source_file, reject_reason, count(*)::BIGINT AS lines, min(value) AS example
FROM parsed WHERE reject_reason IS NOT NULL GROUP BY 1, 2""")

REPEATED_FLOW_RECORDS_SQL = _q("""
SELECT source_file, value, count(*)::BIGINT AS copies
FROM parsed WHERE reject_reason IS NULL GROUP BY 1, 2 HAVING count(*) > 1""")

INGEST_QUALITY_REPORT_SQL = _q(r"""
, sel AS (
  SELECT path AS source_file,
         try_strptime(regexp_extract(path, '^nfcapd\.(\d{12})(\D|$)', 1), '%Y%m%d%H%M') AS ws
  FROM sel_files),
tot AS (SELECT source_file, count(*) AS n FROM lines GROUP BY 1),
pm AS (SELECT source_file, count(*) AS monitored, count_if(reject_reason IS NULL) AS valid,
              count_if(reject_reason IS NOT NULL) AS rejected,
              count(DISTINCT CASE WHEN reject_reason IS NULL THEN value END) AS dv
       FROM parsed GROUP BY 1),
late AS (SELECT f.source_file, count(*) AS n FROM flows f JOIN sel s USING (source_file)
         WHERE f.end_ts < s.ws GROUP BY 1)
SELECT s.source_file, coalesce(tot.n, 0)::BIGINT AS total_lines, coalesce(pm.monitored, 0)::BIGINT AS monitored,
       coalesce(pm.valid, 0)::BIGINT AS valid, coalesce(pm.rejected, 0)::BIGINT AS rejected,
       (coalesce(pm.valid, 0) - coalesce(pm.dv, 0))::BIGINT AS repeated,
       CASE WHEN s.ws IS NULL THEN NULL ELSE coalesce(late.n, 0) END::BIGINT AS late_flows
FROM sel s LEFT JOIN tot USING (source_file) LEFT JOIN pm USING (source_file) LEFT JOIN late USING (source_file)""")

ZONE_MINUTE_TOTALS_SQL = f"""
SELECT end_minute, CASE WHEN {_mon('ip')} THEN 'inner' ELSE 'outer' END AS zone, count(*)::BIGINT AS hosts,
       sum(fwd_flows)::BIGINT AS out_flows, sum(bwd_flows)::BIGINT AS in_flows,
       sum(fwd_bytes)::BIGINT AS out_bytes, sum(bwd_bytes)::BIGINT AS in_bytes,
       sum(fwd_packets)::BIGINT AS out_packets, sum(bwd_packets)::BIGINT AS in_packets
FROM ({CROSS_FILE_HOST_MINUTE_PROFILE_SQL}) GROUP BY 1, 2"""

HOST_HOUR_ROLLUP_SQL = f"""
WITH p AS (SELECT *, date_trunc('hour', end_minute) AS hour, fwd_bytes + bwd_bytes AS total
           FROM ({CROSS_FILE_HOST_MINUTE_PROFILE_SQL})),
pk AS (SELECT ip, hour, max(total) AS peak FROM p GROUP BY 1, 2)
SELECT p.ip, p.hour, count(*)::BIGINT AS active_minutes, sum(fwd_flows)::BIGINT AS fwd_flows,
       sum(bwd_flows)::BIGINT AS bwd_flows, sum(fwd_bytes)::BIGINT AS fwd_bytes, sum(bwd_bytes)::BIGINT AS bwd_bytes,
       sum(fwd_packets)::BIGINT AS fwd_packets, sum(bwd_packets)::BIGINT AS bwd_packets,
       max(pk.peak)::BIGINT AS peak_bytes, min(CASE WHEN p.total = pk.peak THEN p.end_minute END) AS peak_minute
FROM p JOIN pk ON p.ip = pk.ip AND p.hour = pk.hour GROUP BY 1, 2"""

TOP_TALKERS_SQL = f"""
WITH h AS (SELECT date_trunc('hour', end_minute) AS hour, ip, sum(fwd_bytes + bwd_bytes)::BIGINT AS bytes
           FROM ({CROSS_FILE_HOST_MINUTE_PROFILE_SQL}) WHERE {_mon('ip')} GROUP BY 1, 2),
r AS (SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY bytes DESC, ip ASC)::BIGINT AS rank, ip, bytes FROM h)
SELECT hour, rank, ip, bytes FROM r WHERE rank <= 10"""

TRAFFIC_CUBE_SQL = _q(f"""
, k AS (SELECT date_trunc('hour', end_ts) AS hour, protocol,
               CASE WHEN {MON_SRC} AND {MON_DST} THEN 'internal' WHEN {MON_SRC} THEN 'outbound'
                    WHEN {MON_DST} THEN 'inbound' ELSE 'other' END AS kind, packets, bytes FROM flows)
SELECT hour, protocol, kind, count(*)::BIGINT AS flows, sum(packets)::BIGINT AS packets, sum(bytes)::BIGINT AS bytes
FROM k GROUP BY CUBE (hour, protocol, kind)""")

NETWORK_MINUTE_SERIES_SQL = _q("""
, pm AS (SELECT end_minute, count(*) AS flows, sum(bytes) AS bytes FROM flows GROUP BY 1),
s AS (SELECT unnest(generate_series((SELECT min(end_minute) FROM pm), (SELECT max(end_minute) FROM pm),
                                    INTERVAL 1 MINUTE)) AS minute),
j AS (SELECT s.minute, coalesce(pm.flows, 0)::BIGINT AS flows, coalesce(pm.bytes, 0)::BIGINT AS bytes
      FROM s LEFT JOIN pm ON pm.end_minute = s.minute)
SELECT minute, flows, bytes,
       avg(bytes) OVER (ORDER BY minute ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS avg15_bytes
FROM j""")

HOST_ZONE_SQL = f"""
SELECT source_file, ip, CASE WHEN {_mon('ip')} THEN 'inner' ELSE 'outer' END AS zone, count(*)::BIGINT AS minutes
FROM ({HOST_MINUTE_PROFILE_SQL}) GROUP BY 1, 2"""

COMMITTED_FILES_CTE = r"""
stop AS (SELECT min(entry_no) AS s FROM ledger_lines WHERE regexp_full_match(value, '\s*')),
named AS (
  SELECT entry_no, regexp_replace(split_part(value, '#', 2), '^\s+|\s+$', '', 'g') AS name
  FROM ledger_lines
  WHERE contains(value, '#') AND entry_no < coalesce((SELECT s FROM stop), 9223372036854775807)),
committed AS (
  SELECT name, min(entry_no)::BIGINT AS first_entry, count(*)::BIGINT AS entries
  FROM named WHERE name <> '' GROUP BY name)"""

COMMITTED_FILES_SQL = "WITH " + COMMITTED_FILES_CTE + "\nSELECT * FROM committed"

PENDING_INPUTS_SQL = "WITH " + COMMITTED_FILES_CTE + """
SELECT path AS source_file, modified_at, size_bytes FROM log_listing
WHERE kind = 'file' AND starts_with(path, 'nfcapd') AND NOT contains(path, '/')
  AND path NOT IN (SELECT name FROM committed)"""

COMMITTED_RESULTS_SQL = "WITH " + COMMITTED_FILES_CTE + f"""
SELECT source_file, ip, end_minute, fwd_flows, bwd_flows, fwd_bytes, bwd_bytes
FROM ({HOST_MINUTE_PROFILE_SQL}) WHERE source_file IN (SELECT name FROM committed)"""

INCIDENT_TRAFFIC_SQL = _q("""
, lab AS (SELECT label_id, trim(ip) AS ip, label, starts_at, ends_at FROM host_labels)
SELECT l.label_id, l.ip, l.label, count(f.src_ip)::BIGINT AS flows, coalesce(sum(f.bytes), 0)::BIGINT AS bytes,
       count(DISTINCT CASE WHEN f.src_ip = l.ip THEN f.dst_ip ELSE f.src_ip END)::BIGINT AS peers,
       count(DISTINCT CASE WHEN f.src_ip = l.ip THEN f.dst_port END)::BIGINT AS dst_ports
FROM lab l LEFT JOIN flows f
  ON (f.src_ip = l.ip OR f.dst_ip = l.ip) AND f.end_ts >= l.starts_at
     AND (l.ends_at IS NULL OR f.end_ts <= l.ends_at)
GROUP BY 1, 2, 3""")

HOST_ACTIVITY_SESSIONS_SQL = f"""
WITH p AS (SELECT ip, end_minute, fwd_bytes + bwd_bytes AS bytes FROM ({CROSS_FILE_HOST_MINUTE_PROFILE_SQL})),
g AS (SELECT *, CASE WHEN lag(end_minute) OVER (PARTITION BY ip ORDER BY end_minute) IS NULL
                       OR end_minute - lag(end_minute) OVER (PARTITION BY ip ORDER BY end_minute) > INTERVAL 5 MINUTE
                     THEN 1 ELSE 0 END AS new FROM p),
s AS (SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY end_minute ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT ip, min(end_minute) AS session_start, max(end_minute) AS session_end, count(*)::BIGINT AS active_minutes,
       sum(bytes)::BIGINT AS bytes
FROM s GROUP BY ip, sid"""

HOST_TRAFFIC_ANOMALY_SQL = f"""
WITH p AS (SELECT ip, end_minute, (fwd_bytes + bwd_bytes)::BIGINT AS x FROM ({CROSS_FILE_HOST_MINUTE_PROFILE_SQL})),
b AS (SELECT a.ip, a.end_minute, a.x, count(o.x)::BIGINT AS prior_minutes, avg(o.x::DOUBLE) AS prior_mean,
             stddev_pop(o.x::DOUBLE) AS prior_std
      FROM p a JOIN p o ON o.ip = a.ip AND o.end_minute >= a.end_minute - INTERVAL 60 MINUTE
                       AND o.end_minute < a.end_minute
      GROUP BY 1, 2, 3)
SELECT ip, end_minute, x AS bytes, prior_minutes, prior_mean, prior_std, (x - prior_mean) / prior_std AS z
FROM b WHERE prior_minutes >= 5 AND prior_std > 0"""

_CAPTURE = r"""
cap AS (
  SELECT path AS source_file, modified_at, regexp_extract(path, '^nfcapd\.\d{12}\.([^.]+)(\.txt)?$', 1) AS collector,
         try_strptime(substr(path, 8, 12), '%Y%m%d%H%M') AS ws
  FROM log_listing
  WHERE kind = 'file' AND NOT contains(path, '/') AND regexp_full_match(path, 'nfcapd\.\d{12}\.[^.]+(\.txt)?'))"""

DELIVERY_LATENCY_SQL = r"""
WITH s AS (
  SELECT path AS source_file, modified_at,
         try_strptime(regexp_extract(path, '^nfcapd\.(\d{12})(\D|$)', 1), '%Y%m%d%H%M') + INTERVAL 5 MINUTE AS window_end
  FROM log_listing WHERE kind = 'file' AND starts_with(path, 'nfcapd') AND NOT contains(path, '/')),
d AS (SELECT *, epoch_us(modified_at) - epoch_us(window_end) AS us FROM s WHERE window_end IS NOT NULL)
SELECT source_file, window_end, modified_at,
       (CASE WHEN us >= 0 THEN us // 1000000 ELSE -((-us) // 1000000) END)::BIGINT AS latency_s,
       (CASE WHEN us >= 0 THEN us // 1000000 ELSE -((-us) // 1000000) END) > 3600 AS late
FROM d"""

CAPTURE_GAPS_SQL = "WITH " + _CAPTURE + """,
st AS (SELECT DISTINCT collector, ws FROM cap WHERE ws IS NOT NULL AND minute(ws) % 5 = 0),
l AS (SELECT collector, ws, lag(ws) OVER (PARTITION BY collector ORDER BY ws) AS prev FROM st)
SELECT collector, prev + INTERVAL 5 MINUTE AS gap_start, ws - INTERVAL 5 MINUTE AS gap_end,
       ((epoch(ws) - epoch(prev)) // 300 - 1)::BIGINT AS missing
FROM l WHERE prev IS NOT NULL AND ws - prev > INTERVAL 5 MINUTE"""

COLLECTOR_VOLUME_SQL = _q(",\n" + _CAPTURE + """,
fl AS (SELECT source_file, count(*) AS flows, sum(bytes) AS bytes FROM flows GROUP BY 1),
ln AS (SELECT path AS source_file, count(*) AS n FROM flow_log_lines GROUP BY 1)
SELECT c.collector, date_trunc('hour', c.ws) AS hour, count(*)::BIGINT AS files, sum(coalesce(ln.n, 0))::BIGINT AS lines,
       sum(coalesce(fl.flows, 0))::BIGINT AS flows, sum(coalesce(fl.bytes, 0))::BIGINT AS bytes
FROM cap c LEFT JOIN ln USING (source_file) LEFT JOIN fl USING (source_file)
WHERE c.ws IS NOT NULL GROUP BY 1, 2""")

DUPLICATE_INPUT_FILES_SQL = _q("""
, f AS (SELECT source_file, list(value ORDER BY value) AS vs, count(*) AS n FROM lines GROUP BY 1)
SELECT a.source_file AS file_a, b.source_file AS file_b, a.n::BIGINT AS lines
FROM f a JOIN f b ON a.vs = b.vs AND a.source_file < b.source_file""")

PREFIX_MATCH_VOLUME_SQL = "SELECT source_file, ip, end_minute, fwd_flows, bwd_flows, fwd_bytes, bwd_bytes FROM (" + \
    _profile_sql(True, PARSED_FLOWS_CTE.replace("\nflows AS (", "\nall_flows AS (") + """,
flows AS (SELECT * FROM all_flows WHERE starts_with(src_ip, '202.113.') OR starts_with(src_ip, '59.67.')
                                     OR starts_with(dst_ip, '202.113.') OR starts_with(dst_ip, '59.67.'))""") + ")"

HEAVY_HITTERS_SQL = _q("""
, h AS (SELECT date_trunc('hour', end_ts) AS hour, src_ip, bytes FROM flows),
s AS (SELECT hour, src_ip, sum(bytes) AS b FROM h GROUP BY 1, 2),
t AS (SELECT hour, sum(bytes) AS total FROM h GROUP BY 1)
SELECT s.hour, s.src_ip, s.b::DOUBLE AS bytes_est, t.total::BIGINT AS total
FROM s JOIN t USING (hour) WHERE s.b > 0.01 * t.total""")

_RESULT_COLS = """source_file AS filename, ip AS keyIp, strftime(end_minute, '%Y-%m-%d-%H:%M') AS tstamp,
  fwd_packets AS fPackets, fwd_bytes AS fBytes, bwd_packets AS bPackets, bwd_bytes AS bBytes,
  fwd_min_bytes AS minFpktLen, fwd_max_bytes AS maxFpktLen, fwd_mean_bytes::DOUBLE AS meanLenFsm,
  fwd_std_bytes AS stdLenFqsm, bwd_min_bytes AS minBpktLen, bwd_max_bytes AS maxBpktLn,
  bwd_mean_bytes::DOUBLE AS meanLenBsm, bwd_std_bytes AS stdLenBqsm,
  fwd_total_duration AS Ftotalduration, fwd_avg_duration AS Favgduration,
  fwd_long_flows AS FcountdurationMore1, fwd_short_flows AS FcountdurationLess1,
  bwd_total_duration AS Btotalduration, bwd_avg_duration AS Bavgduration,
  bwd_long_flows AS BcountdurationMore1, bwd_short_flows AS BcountdurationLess1,
  fwd_size_0_99 AS fLess100, bwd_size_0_99 AS bLess100, fwd_size_100_499 AS fLess500, bwd_size_100_499 AS bLess500,
  fwd_size_500_999 AS fLess1000, bwd_size_500_999 AS bLess1000, fwd_size_1000_up AS fBig1000,
  bwd_size_1000_up AS bBig1000, fwd_bytes_per_sec AS FavePktPerSecond, bwd_bytes_per_sec AS BavePktPerSecond,
  fwd_flows AS InnerOneToMulty, bwd_flows AS OutOneToMulty"""

FLOW_LOGS_TO_RESULTS_TABLE_SQL = f"SELECT {_RESULT_COLS} FROM ({HOST_MINUTE_PROFILE_SQL})"

RESUME_AFTER_FAILURE_SQL = "WITH " + COMMITTED_FILES_CTE + f"""
SELECT {_RESULT_COLS} FROM ({HOST_MINUTE_PROFILE_SQL}) WHERE source_file NOT IN (SELECT name FROM committed)"""

STREAMING_REJECT_MONITOR_SQL = _q("""
SELECT reject_reason, count(*)::BIGINT AS lines, count(DISTINCT source_file)::BIGINT AS files
FROM parsed WHERE reject_reason IS NOT NULL GROUP BY 1""")

WATERMARKED_MINUTE_PROFILE_SQL = _q("""
, ord AS (
  SELECT s.path AS source_file, l.modified_at, (SELECT max(end_ts) FROM flows f WHERE f.source_file = s.path) AS mx
  FROM sel_files s JOIN log_listing l ON l.path = s.path),
wm AS (SELECT source_file, max(mx) OVER (ORDER BY modified_at, source_file
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS w
       FROM ord),
kept AS (SELECT f.* FROM flows f JOIN wm USING (source_file)
         WHERE wm.w IS NULL OR f.end_minute + INTERVAL 1 MINUTE > wm.w),
fan AS (SELECT src_ip AS ip, end_minute, TRUE AS fwd, bytes FROM kept
        UNION ALL SELECT dst_ip AS ip, end_minute, dst_ip = src_ip AS fwd, bytes FROM kept)
SELECT ip, end_minute, count_if(fwd)::BIGINT AS fwd_flows, count_if(NOT fwd)::BIGINT AS bwd_flows,
       coalesce(sum(CASE WHEN fwd THEN bytes END), 0)::BIGINT AS fwd_bytes,
       coalesce(sum(CASE WHEN NOT fwd THEN bytes END), 0)::BIGINT AS bwd_bytes
FROM fan GROUP BY 1, 2""")

# Spread profile: each flow's [start, end) split over the minutes it overlaps, pro rata.
SPREAD_MINUTE_PROFILE_SQL = _q(r"""
, sp AS (SELECT source_file, src_ip, dst_ip, packets, bytes, epoch_us(start_ts) AS s, epoch_us(end_ts) AS e FROM flows),
pm AS (SELECT *, unnest(generate_series(s - s % 60000000, greatest(e - 1, s) - greatest(e - 1, s) % 60000000,
                                        60000000)) AS m FROM sp),
sh AS (SELECT source_file, src_ip, dst_ip, make_timestamp(m) AS minute,
              CASE WHEN e = s THEN 1.0 ELSE (least(e, m + 60000000) - greatest(s, m))::DOUBLE / (e - s) END AS f,
              packets, bytes FROM pm),
ends AS (SELECT source_file, src_ip AS ip, minute, TRUE AS fwd, packets * f AS p, bytes * f AS b FROM sh
         UNION ALL
         SELECT source_file, dst_ip AS ip, minute, dst_ip = src_ip AS fwd, packets * f, bytes * f FROM sh)
SELECT source_file, ip, minute, count_if(fwd)::BIGINT AS fwd_flows, count_if(NOT fwd)::BIGINT AS bwd_flows,
       coalesce(sum(CASE WHEN fwd THEN p END), 0.0) AS fwd_packets, coalesce(sum(CASE WHEN fwd THEN b END), 0.0) AS fwd_bytes,
       coalesce(sum(CASE WHEN NOT fwd THEN p END), 0.0) AS bwd_packets, coalesce(sum(CASE WHEN NOT fwd THEN b END), 0.0) AS bwd_bytes
FROM ends GROUP BY ALL""")

# Clock skew: flow ends against the five-minute window named in each capture file.
COLLECTOR_CLOCK_SKEW_SQL = _q(r"""
, f AS (SELECT source_file, regexp_extract(source_file, '^nfcapd\.(\d{12})\.([^.]+)(\.txt)?$', 2) AS collector,
               try_strptime(regexp_extract(source_file, '^nfcapd\.(\d{12})\.([^.]+)(\.txt)?$', 1), '%Y%m%d%H%M') AS ws,
               end_ts
        FROM flows WHERE regexp_full_match(source_file, 'nfcapd\.\d{12}\.[^.]+(\.txt)?')),
pf AS (SELECT source_file, collector, ws, count(*) AS flows,
              count_if(end_ts > ws + INTERVAL 5 MINUTE) AS late, count_if(end_ts < ws) AS early,
              max(epoch_us(end_ts) - epoch_us(ws + INTERVAL 5 MINUTE)) AS last_us
       FROM f WHERE ws IS NOT NULL GROUP BY ALL)
SELECT collector, date_trunc('hour', ws) AS hour, count(*)::BIGINT AS files, sum(flows)::BIGINT AS flows,
       sum(late)::BIGINT AS late_flows, sum(early)::BIGINT AS early_flows,
       max(last_us) / 1e6 AS max_overrun_s, avg(last_us) / 1e6 AS mean_last_end_offset_s
FROM pf GROUP BY ALL""")

# Periodic contacts: spacing of each inner/outer pair's distinct flow starts.
PERIODIC_CONTACTS_SQL = _q(f"""
, o AS (SELECT CASE WHEN {MON_SRC} THEN src_ip ELSE dst_ip END AS inner_ip,
               CASE WHEN {MON_SRC} THEN dst_ip ELSE src_ip END AS outer_ip, epoch_ms(start_ts) AS s
        FROM flows WHERE {MON_SRC} OR {MON_DST}),
d AS (SELECT inner_ip, outer_ip, s, count(*) AS n FROM o GROUP BY ALL),
g AS (SELECT *, s - lag(s) OVER (PARTITION BY inner_ip, outer_ip ORDER BY s) AS gap FROM d),
p AS (SELECT inner_ip, outer_ip, sum(n)::BIGINT AS flows, count(*)::BIGINT AS k1, min(s) AS f, max(s) AS l,
             coalesce(sum(gap::HUGEINT * gap::HUGEINT), 0) AS sq
      FROM g GROUP BY ALL HAVING count(*) >= 6)
SELECT inner_ip, outer_ip, flows, k1 AS contact_times, make_timestamp(f * 1000) AS first_start,
       make_timestamp(l * 1000) AS last_start, (l - f)::DOUBLE / (k1 - 1) / 1000.0 AS mean_gap_s,
       sqrt(((k1 - 1)::HUGEINT * sq - (l - f)::HUGEINT * (l - f)::HUGEINT)::DOUBLE) / (k1 - 1) / 1000.0 AS gap_std_s,
       sqrt(((k1 - 1)::HUGEINT * sq - (l - f)::HUGEINT * (l - f)::HUGEINT)::DOUBLE) / (l - f)::DOUBLE AS gap_cv,
       sqrt(((k1 - 1)::HUGEINT * sq - (l - f)::HUGEINT * (l - f)::HUGEINT)::DOUBLE) / (l - f)::DOUBLE <= 0.25 AS regular
FROM p""")

# New peers: per inner host and hour, outside peers never contacted in an earlier hour.
NEW_PEER_COUNTS_SQL = _q(f"""
, a AS (SELECT DISTINCT CASE WHEN {MON_SRC} THEN src_ip ELSE dst_ip END AS inner_ip,
               CASE WHEN {MON_SRC} THEN dst_ip ELSE src_ip END AS outer_ip, date_trunc('hour', end_ts) AS hour
        FROM flows WHERE {MON_SRC} OR {MON_DST}),
f AS (SELECT inner_ip, outer_ip, min(hour) AS first_hour FROM a GROUP BY ALL),
h AS (SELECT a.inner_ip, a.hour, count(*)::BIGINT AS peers, count_if(a.hour = f.first_hour)::BIGINT AS new_peers
      FROM a JOIN f USING (inner_ip, outer_ip) GROUP BY ALL)
SELECT inner_ip, hour, peers, new_peers, peers - new_peers AS returning_peers,
       (SELECT count(*) FROM f WHERE f.inner_ip = h.inner_ip AND f.first_hour <= h.hour)::BIGINT AS known_peers
FROM h""")

# Connections: flows in order of their start, a new connection after five idle minutes.
CONNECTION_RECORDS_SQL = _q(r"""
, e AS (SELECT *, row_number() OVER () AS i, (src_ip < dst_ip OR (src_ip = dst_ip AND src_port <= dst_port)) AS by_a FROM flows),
s AS (SELECT protocol, CASE WHEN by_a THEN src_ip ELSE dst_ip END AS a_ip, CASE WHEN by_a THEN src_port ELSE dst_port END AS a_port,
             CASE WHEN by_a THEN dst_ip ELSE src_ip END AS b_ip, CASE WHEN by_a THEN dst_port ELSE src_port END AS b_port,
             by_a, i, start_ts, end_ts, packets, bytes FROM e),
m AS (SELECT *, max(end_ts) OVER (PARTITION BY protocol, a_ip, a_port, b_ip, b_port ORDER BY start_ts, i
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM s),
n AS (SELECT *, sum(CASE WHEN start_ts <= latest + INTERVAL 5 MINUTE THEN 0 ELSE 1 END) OVER (
                PARTITION BY protocol, a_ip, a_port, b_ip, b_port ORDER BY start_ts, i ROWS UNBOUNDED PRECEDING) AS k FROM m)
SELECT protocol, a_ip, a_port, b_ip, b_port, min(start_ts) AS started_at, max(end_ts) AS ended_at,
       count_if(by_a)::BIGINT AS a_flows, coalesce(sum(packets) FILTER (by_a), 0)::BIGINT AS a_packets,
       coalesce(sum(bytes) FILTER (by_a), 0)::BIGINT AS a_bytes, count_if(NOT by_a)::BIGINT AS b_flows,
       coalesce(sum(packets) FILTER (NOT by_a), 0)::BIGINT AS b_packets, coalesce(sum(bytes) FILTER (NOT by_a), 0)::BIGINT AS b_bytes
FROM n GROUP BY protocol, a_ip, a_port, b_ip, b_port, k""")

# Billing rates, with the windows in which a subnet was silent written out.
SUBNET_BILLING_RATES_SQL = _q(f"""
, w AS (SELECT path, try_strptime(regexp_extract(path, '^nfcapd\\.(\\d{{12}})\\.([^.]+)(\\.txt)?$', 1), '%Y%m%d%H%M') AS ws FROM sel_files),
f AS (SELECT ws, {MON_SRC} AS o, bytes, CASE WHEN {MON_SRC} THEN src_ip ELSE dst_ip END AS ip
      FROM flows JOIN w ON path = source_file WHERE ws IS NOT NULL AND ({MON_SRC}) <> ({MON_DST})),
g AS (SELECT regexp_replace(ip, '\\.[^.]*$', '') AS subnet, ws, coalesce(sum(bytes) FILTER (o), 0) * 8 / 300.0 AS ob,
             coalesce(sum(bytes) FILTER (NOT o), 0) * 8 / 300.0 AS ib FROM f GROUP BY ALL),
a AS (SELECT s.subnet, x.ws, coalesce(ob, 0) AS ob, coalesce(ib, 0) AS ib
      FROM (SELECT DISTINCT subnet FROM g) s CROSS JOIN (SELECT DISTINCT ws FROM w WHERE ws IS NOT NULL) x LEFT JOIN g USING (subnet, ws)),
r AS (SELECT subnet, count(*) AS n, list_sort(list(ob)) AS os, list_sort(list(ib)) AS ins FROM a GROUP BY subnet)
SELECT subnet, n::BIGINT AS windows, os[(95 * n + 99) // 100]::DOUBLE AS out_p95_bps, ins[(95 * n + 99) // 100]::DOUBLE AS in_p95_bps,
       greatest(os[(95 * n + 99) // 100], ins[(95 * n + 99) // 100])::DOUBLE AS billed_bps FROM r""")

# Data loss screening: each hour against all earlier ones of the same host.
EXFILTRATION_CANDIDATES_SQL = _q(f"""
, x AS (SELECT CASE WHEN {MON_SRC} THEN src_ip ELSE dst_ip END AS ip, CASE WHEN {MON_SRC} THEN dst_ip END AS sent_to,
               date_trunc('hour', end_ts) AS hour, CASE WHEN {MON_SRC} THEN bytes ELSE 0 END AS o, CASE WHEN {MON_SRC} THEN 0 ELSE bytes END AS i
        FROM flows WHERE ({MON_SRC}) <> ({MON_DST})),
h AS (SELECT ip, hour, sum(o)::BIGINT AS out_bytes, sum(i)::BIGINT AS in_bytes, count(DISTINCT sent_to)::BIGINT AS peers FROM x GROUP BY ALL),
p AS (SELECT *, (SELECT max(e.out_bytes) FROM h e WHERE e.ip = h.ip AND e.hour < h.hour) AS earlier_peak FROM h)
SELECT ip, hour, out_bytes, in_bytes, earlier_peak, peers FROM p
WHERE earlier_peak > 0 AND out_bytes > 10 * in_bytes AND out_bytes > 10 * earlier_peak""")

# The archive after one run over all files.
FLOW_ARCHIVE_SQL = _q("""
SELECT end_ts::DATE AS flow_day, start_ts, duration_ms, protocol, src_ip, src_port, dst_ip, dst_port, packets, bytes, flows,
       count(*)::BIGINT AS copies, count(DISTINCT source_file)::BIGINT AS files
FROM flows GROUP BY ALL""")

# Open flows: one running count over all starts and ends, and over the first instant of each hour.
OPEN_FLOW_PEAKS_SQL = _q("""
, r AS (SELECT DISTINCT start_ts, duration_ms, protocol, src_ip, src_port, dst_ip, dst_port, packets, bytes, flows, end_ts FROM flows),
h AS (SELECT date_trunc('hour', start_ts) AS hour, count(*)::BIGINT AS started FROM r GROUP BY 1),
i AS (SELECT hour AS x FROM h UNION SELECT start_ts FROM r),
e AS (SELECT start_ts AS t, 0 AS o, 1 AS d FROM r UNION ALL SELECT end_ts, 2, -1 FROM r UNION ALL SELECT x, 1, 0 FROM i),
c AS (SELECT t, o, sum(d) OVER (ORDER BY t, o RANGE UNBOUNDED PRECEDING) AS n FROM e),
p AS (SELECT date_trunc('hour', t) AS hour, t, n FROM c WHERE o = 1)
SELECT hour, any_value(started) AS started, max(n)::BIGINT AS peak, arg_max(t, (n, -epoch_us(t))) AS peak_at
FROM p JOIN h USING (hour) GROUP BY hour""")

# Evidence: a case opens with a label that no earlier-starting one of its address reaches.
INCIDENT_EVIDENCE_SQL = _q(r"""
, l AS (SELECT DISTINCT regexp_replace(ip, '^\s+|\s+$', '', 'g') AS ip, starts_at, coalesce(ends_at, TIMESTAMP '9999-12-31') AS ends_at
        FROM host_labels WHERE ends_at IS NULL OR ends_at >= starts_at),
o AS (SELECT DISTINCT ip, starts_at AS opened_at FROM l
      WHERE NOT EXISTS (FROM l m WHERE m.ip = l.ip AND m.starts_at < l.starts_at AND m.ends_at >= l.starts_at)),
c AS (SELECT o.ip, opened_at, max(l.ends_at) AS closed_at FROM o JOIN l ON l.ip = o.ip AND l.starts_at >= opened_at
        AND NOT EXISTS (FROM o p WHERE p.ip = o.ip AND p.opened_at > o.opened_at AND p.opened_at <= l.starts_at) GROUP BY ALL)
SELECT ip, opened_at, nullif(closed_at, TIMESTAMP '9999-12-31') AS closed_at, source_file, value AS line
FROM c JOIN flows ON (ip = src_ip OR ip = dst_ip) AND end_ts >= opened_at AND start_ts <= closed_at""")

# Watchlist: the first file that shows two hosts in contact, and the earliest contact in it.
WATCHLIST_ALERTS_SQL = _q(f"""
, c AS (SELECT source_file, src_ip AS ip, dst_ip AS target, end_ts FROM flows WHERE {MON_DST}
        UNION ALL SELECT source_file, dst_ip, src_ip, end_ts FROM flows WHERE {MON_SRC}),
m AS (SELECT c.*, modified_at FROM c JOIN log_listing ON path = source_file WHERE ip <> target AND EXISTS (
        FROM host_labels l WHERE trim(l.ip) = c.ip AND end_ts >= starts_at AND end_ts <= coalesce(ends_at, end_ts)))
SELECT ip, target, arg_min(source_file, (modified_at, source_file, end_ts)) AS source_file,
       arg_min(end_ts, (modified_at, source_file, end_ts)) AS contact_at FROM m GROUP BY 1, 2""")
