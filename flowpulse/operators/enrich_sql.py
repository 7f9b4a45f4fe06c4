"""Reference SQL of flow enrichment."""

from flowpulse.operators.sql_fragments import fe, fx

FLOWS_ENRICHED = f"""WITH {fe()}
SELECT received_at, flow_start, flow_end, sampler_address, src_addr, dst_addr, proto, src_port, dst_port, bytes,
       packets, in_if, out_if, tcp_flags, next_hop, src_name, src_mac, src_vendor, src_device_type, src_network,
       dst_name, dst_mac, dst_vendor, dst_device_type, dst_network
FROM fe"""

FLOWS_ENRICHED_EXTERNAL = f"""WITH {fx()}
SELECT received_at, src_addr, dst_addr, proto, dst_port, bytes, src_name, dst_name, src_asn, src_as_name,
       src_country_code, src_reverse_dns, dst_asn, dst_as_name, dst_country_code, dst_reverse_dns,
       src_org_or_name, dst_org_or_name
FROM fx"""
