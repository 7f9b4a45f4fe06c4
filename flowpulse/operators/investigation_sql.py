"""Reference SQL of sessions, contact regularity, SSH exposure, device traffic and first contacts."""

from flowpulse.operators.sql_fragments import AS_OF, SINCE, UNTIL, internal

CONVERSATION_SESSIONS = f"""WITH iv AS (
    SELECT least(src_addr, dst_addr) AS a, greatest(src_addr, dst_addr) AS b, proto, least(src_port, dst_port) AS port, src_addr, bytes, packets,
        CASE WHEN flow_end > flow_start AND epoch_us(flow_start) <> 0 THEN flow_start ELSE received_at END AS s,
        CASE WHEN flow_end > flow_start AND epoch_us(flow_start) <> 0 THEN flow_end ELSE received_at + INTERVAL 1 SECOND END AS e
    FROM flows WHERE received_at <= {AS_OF}
),
marked AS (
    SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY a, b, proto, port ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        + INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS opens FROM iv
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY a, b, proto, port ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS n FROM marked)
SELECT a AS endpoint_a_addr, b AS endpoint_b_addr, proto, port AS service_port, min(s) AS session_start, max(e) AS session_end,
    count(*) AS records, sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets,
    sum(CASE WHEN src_addr = a THEN bytes ELSE 0 END)::BIGINT AS bytes_from_a
FROM numbered GROUP BY a, b, proto, port, n"""

CONTACT_REGULARITY = f"""WITH c AS (
    SELECT DISTINCT src_addr, dst_addr, proto, dst_port, epoch_us(flow_start) AS t FROM flows
    WHERE received_at <= {AS_OF} AND epoch_us(flow_start) > 0 AND {internal('src_addr')} AND NOT {internal('dst_addr')}
),
g AS (SELECT *, (t - lag(t) OVER (PARTITION BY src_addr, dst_addr, proto, dst_port ORDER BY t)) / 1e6 AS gap FROM c)
SELECT src_addr, dst_addr, proto, dst_port, count(*) AS contacts, avg(gap) AS avg_gap_s, stddev_pop(gap) AS stddev_gap_s,
    stddev_pop(gap) / avg(gap) AS variation
FROM g GROUP BY ALL HAVING count(*) >= 3"""

SSH_EXPOSURE_SPREAD = f"""WITH RECURSIVE c AS (
    SELECT DISTINCT src_addr, dst_addr, flow_start AS t, {internal('src_addr')} AS inner_src FROM flows
    WHERE dst_port = 22 AND src_addr <> dst_addr AND {internal('dst_addr')} AND flow_start >= {SINCE} AND flow_start < {UNTIL}
        AND received_at <= {AS_OF}
),
hit AS (
    SELECT dst_addr AS address, t FROM c WHERE NOT inner_src
    UNION
    SELECT c.dst_addr, c.t FROM hit JOIN c ON c.src_addr = hit.address AND c.t >= hit.t
),
first AS (SELECT address, min(t) AS exposed_at FROM hit GROUP BY address)
SELECT f.address, f.exposed_at, min(c.src_addr) AS exposed_by, NOT {internal('min(c.src_addr)')} AS direct
FROM first f JOIN c ON c.dst_addr = f.address AND c.t = f.exposed_at LEFT JOIN first s ON s.address = c.src_addr
WHERE NOT c.inner_src OR s.exposed_at <= c.t GROUP BY f.address, f.exposed_at"""

DEVICE_TRAFFIC_OVER_MOVES = f"""WITH v AS (
    SELECT ip, updated_at, arg_max(mac, (mac, source)) AS mac FROM device_inventory GROUP BY ip, updated_at
),
m AS (
    SELECT f.src_addr, f.bytes, f.packets, coalesce(v.mac, '') AS mac
    FROM (SELECT * FROM flows WHERE received_at <= {AS_OF} AND {internal('src_addr')}) f
    ASOF LEFT JOIN v ON f.src_addr = v.ip AND f.flow_start >= v.updated_at
),
n AS (SELECT mac, arg_max(name, (updated_at, name)) AS name FROM device_inventory WHERE mac <> '' GROUP BY mac)
SELECT mac, coalesce(max(name), '') AS name, sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets, count(*) AS flows,
    count(DISTINCT src_addr) AS addresses
FROM m LEFT JOIN n USING (mac) GROUP BY mac"""

STREAM_FIRST_CONTACTS = f"""SELECT src_addr, dst_addr, min(received_at) AS first_seen, arg_min(proto, (received_at, proto, dst_port)) AS proto,
    arg_min(dst_port, (received_at, proto, dst_port)) AS dst_port
FROM flows WHERE received_at <= {AS_OF} AND {internal('src_addr')} AND NOT {internal('dst_addr')} GROUP BY src_addr, dst_addr"""

DEVICE_FANOUT = f"""WITH f AS (
    SELECT src_addr, epoch_us(received_at) // 3600000000 AS hour, dst_addr, proto, dst_port, count(*) AS n
    FROM flows WHERE received_at <= {AS_OF} AND {internal('src_addr')} GROUP BY ALL
),
h AS (SELECT DISTINCT src_addr, hour FROM f)
SELECT h.src_addr, to_timestamp(h.hour * 3600) AS hour_start, count(DISTINCT f.dst_addr) AS destinations,
    count(DISTINCT (f.dst_addr, f.proto, f.dst_port)) AS services, count(DISTINCT (f.proto, f.dst_port)) AS ports, sum(n)::BIGINT AS flows
FROM h JOIN f ON f.src_addr = h.src_addr AND f.hour BETWEEN h.hour - 23 AND h.hour GROUP BY h.src_addr, h.hour"""

VOLUME_ALARMS = f"""WITH f AS (
    SELECT src_addr, received_at, to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS hour_start, bytes
    FROM flows WHERE received_at <= {AS_OF} AND {internal('src_addr')}
),
h AS (SELECT src_addr, hour_start, sum(bytes)::BIGINT AS bytes FROM f GROUP BY 1, 2),
b AS (
    SELECT h.src_addr, h.hour_start, count(*) AS baseline_hours, greatest(2 * quantile_cont(e.bytes::DOUBLE, 0.95), 3 * avg(e.bytes), 100000000) AS threshold
    FROM h JOIN h e ON e.src_addr = h.src_addr AND e.hour_start < h.hour_start AND hour(e.hour_start) = hour(h.hour_start)
    GROUP BY h.src_addr, h.hour_start HAVING count(*) >= 3
),
r AS (SELECT *, sum(bytes) OVER (PARTITION BY src_addr, hour_start ORDER BY received_at RANGE UNBOUNDED PRECEDING) AS running FROM f)
SELECT r.src_addr, r.hour_start, min(received_at) AS alarm_at, min(running)::BIGINT AS bytes, baseline_hours, threshold
FROM r JOIN b ON b.src_addr = r.src_addr AND b.hour_start = r.hour_start WHERE running > threshold GROUP BY r.src_addr, r.hour_start, baseline_hours, threshold"""
