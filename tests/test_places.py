"""Finding places in one pass over the hits."""

import ipaddress
from pathlytics.plans.ingest import enrich_events
from pathlytics.sources.tables import read_table


def packed(text):
    """The 16 bytes of an address, IPv4 in its IPv6 form."""
    address = ipaddress.ip_address(text)
    return bytearray(address.packed if address.version == 6 else b"\0" * 10 + b"\xff\xff" + address.packed)


def test_bodies_are_decoded_once(spark, small_root):
    names = ["hits", "sites", "salts", "geo_ranges", "trusted_proxies"]
    plan = enrich_events(*[read_table(spark, small_root, n) for n in names])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
