"""Reference SQL of the current-dimension views."""

from flowpulse.operators.sql_fragments import EXT_CURRENT, INV_CURRENT

INVENTORY_CURRENT = f"WITH {INV_CURRENT} SELECT * FROM inv_current"

EXTERNAL_CURRENT = f"WITH {EXT_CURRENT} SELECT * FROM ext_current"

LIST_KNOWN_DEVICES = (
    f"WITH {INV_CURRENT} SELECT ip, name, device_type, vendor, network, source, last_seen FROM inv_current ORDER BY ip"
)

ADDRESS_HOLDERS = """WITH known AS (SELECT * FROM device_inventory WHERE ip <> '' AND mac <> ''),
held AS (SELECT ip, updated_at, max(mac) AS mac FROM known GROUP BY 1, 2),
turns AS (SELECT *, coalesce(mac <> lag(mac) OVER (PARTITION BY ip ORDER BY updated_at), true)::INTEGER AS turn FROM held),
runs AS (SELECT *, sum(turn) OVER (PARTITION BY ip ORDER BY updated_at) AS run FROM turns),
periods AS (SELECT ip, run, mac, min(updated_at) AS valid_from, count(*) AS syncs FROM runs GROUP BY 1, 2, 3),
names AS (
    SELECT r.ip, r.run, arg_max(k.name, (k.updated_at, k.name)) AS name, count(DISTINCT k.name) AS names
    FROM runs r JOIN known k USING (ip, updated_at, mac) WHERE k.name <> '' GROUP BY 1, 2
)
SELECT p.ip, p.valid_from, lead(p.valid_from) OVER (PARTITION BY p.ip ORDER BY p.valid_from) AS valid_to, p.mac,
    coalesce(n.name, '') AS name, coalesce(n.names, 0) AS names, p.syncs
FROM periods p LEFT JOIN names n USING (ip, run)"""
