"""Reference SQL (DuckDB) of message decoding: JSON type checks instead of text parsing."""

NUMERIC = ["time_received_ns", "time_flow_start_ns", "time_flow_end_ns", "src_port", "dst_port", "bytes", "packets",
           "in_if", "out_if", "tcp_flags"]
PORTS = {"src_port", "dst_port"}


def _ok(field: str) -> str:
    t = f"json_type(value, '$.{field}')"
    x = f"json_extract_string(value, '$.{field}')"
    digits = f"regexp_full_match({x}, '[0-9]+')"
    if field in PORTS:
        in_range = f"TRY_CAST({x} AS HUGEINT) <= 65535"
    else:
        in_range = f"TRY_CAST({x} AS HUGEINT) <= 9223372036854775807"
    return f"({t} IS NULL OR {t} = 'NULL' OR ({t} IN ('UBIGINT', 'BIGINT', 'VARCHAR') AND {digits} AND {in_range}))"


VALID = ("CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' AND "
         + " AND ".join(_ok(f) for f in NUMERIC) + " ELSE FALSE END")


def _num(field: str, kind: str) -> str:
    return f"coalesce(TRY_CAST(json_extract_string(value, '$.{field}') AS {kind}), 0)"


def _text(field: str) -> str:
    return f"coalesce(json_extract_string(value, '$.{field}'), '')"


def _ts(field: str) -> str:
    return f"make_timestamptz(({_num(field, 'HUGEINT')} // 1000)::BIGINT)"


INGEST_FLOW_MESSAGES = f"""SELECT {_ts('time_received_ns')} AS received_at, {_ts('time_flow_start_ns')} AS flow_start,
    {_ts('time_flow_end_ns')} AS flow_end, {_text('sampler_address')} AS sampler_address, {_text('src_addr')} AS src_addr,
    {_text('dst_addr')} AS dst_addr, {_text('proto')} AS proto, {_num('src_port', 'INTEGER')} AS src_port,
    {_num('dst_port', 'INTEGER')} AS dst_port, {_num('bytes', 'BIGINT')} AS bytes, {_num('packets', 'BIGINT')} AS packets,
    {_num('in_if', 'BIGINT')} AS in_if, {_num('out_if', 'BIGINT')} AS out_if, {_num('tcp_flags', 'BIGINT')} AS tcp_flags,
    {_text('next_hop')} AS next_hop
FROM flow_messages WHERE coalesce({VALID}, FALSE)"""

STREAM_INGEST_FLOWS = INGEST_FLOW_MESSAGES

# The reason text is free; the reference states only which messages are rejected.
QUARANTINE_KEYS = f"""SELECT partition, "offset", value FROM flow_messages WHERE NOT coalesce({VALID}, FALSE)"""
