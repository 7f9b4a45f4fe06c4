"""Reference SQL (DuckDB) of inventory page flattening."""

_USABLE = "CASE WHEN {x} IS NOT NULL AND {x} NOT IN ('', '[]', '{{}}') THEN {x} END"


def _site(field: str) -> str:
    return _USABLE.format(x=f"json_extract_string(site, '$.{field}')")


FLATTEN_INVENTORY_PAGES = f"""WITH ok AS (
    SELECT * FROM inventory_pages
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY' ELSE FALSE END
),
sited AS (
    SELECT *, coalesce({_site('id')}, {_site('internalReference')}, {_site('name')}, '') AS site_id FROM ok
),
named AS (
    SELECT *, coalesce({_site('name')}, {_site('internalReference')}, CASE WHEN site_id <> '' THEN site_id END, '') AS site_name
    FROM sited
)
SELECT site_id, site_name, endpoint, page_offset, fetched_at, i::INTEGER AS item_index,
       json_extract(body, '$.data[' || i || ']')::VARCHAR AS item
FROM named, LATERAL (SELECT unnest(range(json_array_length(body, '$.data')::BIGINT)) AS i)"""


def _alias(field: str) -> str:
    return _USABLE.format(x=f"json_extract_string(item, '$.{field}')")


def _first(fields: list[str], default: str = "''") -> str:
    return "coalesce(" + ", ".join([_alias(f) for f in fields] + [default]) + ")"


def _last_seen(fields: list[str]) -> str:
    x = "coalesce(" + ", ".join(_alias(f) for f in fields) + ")"
    num = f"TRY_CAST(CASE WHEN regexp_full_match({x}, '[0-9]+(\\.[0-9]+)?') THEN {x} END AS DOUBLE)"
    secs = f"(CASE WHEN {num} > 1e10 THEN {num} / 1000 ELSE {num} END)"
    iso = f"TRY_CAST(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?') THEN {x} END AS TIMESTAMPTZ)"
    return (f"coalesce(to_timestamp(floor({secs})::BIGINT), to_timestamp(epoch_us({iso}) // 1000000), "
            "TIMESTAMPTZ '1970-01-01 00:00:00+00')")


_CLIENT = f"""SELECT {_first(['ipAddress', 'ip', 'lastIp', 'fixedIp', 'networkAddress'])} AS ip,
    {_first(['macAddress', 'mac', 'id'])} AS mac, name_chain AS name, {_first(['hostname', 'hostName'])} AS hostname,
    {_first(['vendor', 'manufacturer', 'oui'])} AS vendor, {_first(['type', 'deviceType', 'osName'], "'client'")} AS device_type,
    {_first(['network', 'networkName', 'vlan', 'ssid'])} AS network, site_id, site_name, 'unifi-client' AS source,
    {_last_seen(['lastSeen', 'last_seen', 'lastConnectionTime', 'lastActivity'])} AS last_seen, fetched_at AS updated_at,
    item AS raw_json
FROM (SELECT *, coalesce({_alias('name')}, {_alias('displayName')}, {_alias('hostname')}, {_alias('hostName')},
        {_alias('clientName')}, {_alias('userName')}, {_first(['macAddress', 'mac', 'id'], 'NULL')},
        {_first(['ipAddress', 'ip', 'lastIp', 'fixedIp', 'networkAddress'], 'NULL')}, '') AS name_chain
      FROM items WHERE endpoint = 'clients')"""

_DEVICE = f"""SELECT {_first(['ipAddress', 'ip', 'lastIp'])} AS ip, {_first(['macAddress', 'mac', 'id'])} AS mac,
    coalesce({_alias('name')}, {_alias('displayName')}, {_alias('model')}, {_first(['macAddress', 'mac', 'id'], 'NULL')},
        {_first(['ipAddress', 'ip', 'lastIp'], 'NULL')}, '') AS name,
    {_first(['hostname', 'hostName'])} AS hostname, 'Ubiquiti' AS vendor,
    {_first(['type', 'model'], "'unifi-device'")} AS device_type, {_first(['network', 'networkName'])} AS network,
    site_id, site_name, 'unifi-device' AS source, {_last_seen(['lastSeen', 'last_seen', 'lastConnectionTime'])} AS last_seen,
    fetched_at AS updated_at, item AS raw_json
FROM items WHERE endpoint = 'devices'"""

SYNC_INVENTORY_FROM_PAGES = f"""WITH items AS ({FLATTEN_INVENTORY_PAGES})
SELECT * FROM ({_CLIENT} UNION ALL {_DEVICE}) WHERE ip <> '' OR mac <> ''"""
