"""Scan files through screening, parsing, classification, scoring and identity.

All hosts, services and findings are made up for these tests. Each nmap port and
each finding exercises one classification rule; the expected values follow from
the rule tables and the scoring constants.
"""

from __future__ import annotations

import datetime as dt
import json
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from exposurelens.sources import scan_files as sf

INGEST = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
SCAN_START = 1740398400  # 2025-02-24 12:00:00 UTC

# port: (service, product, class, severity)
NMAP_PORTS = {
    2049: ("nfs", "", "fileshare_exposed", 65),
    3389: ("ms-wbt-server", "Terminal Desk", "remote_admin_exposed", 70),
    2376: ("tls-api", "Docker Shed", "container_api_exposed", 95),
    8086: ("influxdb", "", "db_exposed", 90),
    7000: ("afs3", "Cassandra Ring", "db_exposed", 90),
    9418: ("git", "", "vcs_protocol_exposed", 55),
    5353: ("zeroconf", "", "service_advertised_mdns", 40),
    554: ("rtsp", "Hall Camera", "media_streaming_exposed", 35),
    9090: ("http", "", "monitoring_exposed", 45),
    6081: ("varnish", "", "cache_exposed", 75),
    5672: ("amqp", "", "queue_exposed", 80),
    7001: ("afs3-callback", "", "fileshare_exposed", 65),
    4200: ("", "", "http_content_leak", 50),
    8181: ("ci", "Jenkins Yard", "debug_port_exposed", 70),
    40404: ("", "", "unknown_service_exposed", 30),
}


def _nmap_doc(ports: str) -> str:
    return (f'<?xml version="1.0"?><nmaprun scanner="nmap" start="{SCAN_START}"><host>'
            '<status state="up"/><address addr="10.20.30.40" addrtype="ipv4"/>'
            '<address addr="02:AB:CD:00:10:20" addrtype="mac"/>'
            f'<hostnames><hostname name="print-room" type="user"/></hostnames><ports>{ports}</ports>'
            "</host></nmaprun>")


NMAP_DOC = _nmap_doc("".join(
    f'<port protocol="tcp" portid="{port}"><state state="open"/>'
    f'<service name="{service}" product="{product}"/></port>'
    for port, (service, product, _, _) in NMAP_PORTS.items())
    + '<port protocol="tcp" portid="21"><state state="closed"/><service name="ftp"/></port>')


def _finding(template, label, tags, url, kind="http"):
    return {"template-id": template, "info": {"name": template, "severity": label, "tags": tags},
            "type": kind, "host": url, "matched-at": url, "timestamp": "2025-02-25T06:30:00Z"}


# template: (label, tags, URL, port, class, severity)
NUCLEI_CASES = {
    "staff-console": ("low", [], "https://10.40.0.1/login", 443, "debug_port_exposed", 60),
    "open-ledger": ("info", ["db"], "tcp://10.40.0.2:6100", 6100, "db_exposed", 90),
    "pod-list": ("critical", ["k8s"], "https://10.40.0.3:6500/", 6500, "container_api_exposed", 95),
    "plain-login": ("low", ["telnet"], "telnet://10.40.0.4", 23, "remote_admin_exposed", 70),
    "guest-share": ("high", ["ftp"], "ftp://10.40.0.5", 21, "fileshare_exposed", 80),
    "old-checkout": ("medium", ["svn"], "http://10.40.0.6:81/.svn", 81, "vcs_protocol_exposed", 60),
    "printer-name": ("info", ["bonjour"], "tcp://10.40.0.7:99", 99, "service_advertised_mdns", 40),
    "exit-relay": ("medium", ["socks"], "tcp://10.40.0.8:1080", 1080, "egress_tunnel_indicator", 60),
    "page-leak": ("info", ["leak"], "http://10.40.0.9/notes", 80, "http_content_leak", 50),
    "busy-broker": ("low", ["kafka"], "tcp://10.40.0.10:77", 77, "queue_exposed", 80),
    "by-port": ("low", ["misc"], "tcp://10.40.0.11:11212", 11212, "cache_exposed", 75),
    "by-nothing": ("low", ["misc"], "tcp://10.40.0.12:40001", 40001, "unknown_service_exposed", 40),
}
NUCLEI_FINDINGS = [_finding(template, label, tags, url)
                   for template, (label, tags, url, *_) in NUCLEI_CASES.items()]


def _files(spark, docs: dict[str, bytes]):
    rows = [(path, dt.datetime(2024, 1, 13, 12, tzinfo=dt.timezone.utc), len(data), data)
            for path, data in docs.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, "
                                       "length bigint, content binary")


def _sources(spark):
    rows = [("/scans/office-1/nmap", "office-1", "Office One", "eu", "lan", "scn-1", " NMAP "),
            ("/scans/office-1/nuclei", "office-1", "Office One", "eu", "lan", "scn-2", "Nuclei"),
            ("/scans/office-1/masscan", "office-1", "Office One", "eu", "lan", "scn-3",
             "masscan")]
    return spark.createDataFrame(rows, "folder string, office_id string, office_name string, "
                                       "region string, network_zone string, scanner_id string, "
                                       "scanner_type string")


def _prefixes(spark):
    return spark.createDataFrame([(1, "02:AB:CD", "Acme"), (2, "02-ab-cd", "Acme Later")],
                                 "entry_no bigint, prefix string, vendor string")


# Made-up files, each broken in one way the screen must catch.
SCREEN_CASES = {
    "/scans/office-1/nmap/ok.xml": (NMAP_DOC.encode(), None),
    "/scans/office-1/nmap/empty.xml": (b"", "malformed_xml"),
    "/scans/office-1/nmap/cut.xml": (NMAP_DOC.encode()[:200], "malformed_xml"),
    "/scans/office-1/nmap/junk.xml": (b"<nmaprun></nmaprun><extra/>", "malformed_xml"),
    "/scans/office-1/nmap/entity.xml": (
        b'<?xml version="1.0"?><!DOCTYPE nmaprun [<!ENTITY e "x">]><nmaprun>&e;</nmaprun>',
        "forbidden_entity"),
    "/scans/office-1/nmap/expansion.xml": (
        b'<!DOCTYPE nmaprun [<!ENTITY a "' + b"x" * 50_000 + b'"><!ENTITY b "' + b"&a;" * 900
        + b'">]><nmaprun args="' + b"&b;" * 20 + b'"/>', "forbidden_entity"),
    "/scans/office-1/nuclei/nested.json": (b"[" * 200_000 + b"]" * 200_000, None),
    "/scans/office-1/nuclei/nested-open.json": (b"[" * 200_000 + b"]" * 199_999, "malformed_json"),
    "/scans/office-1/nuclei/nested-junk.json": (b"[" * 200_000 + b"1 2" + b"]" * 200_000, "malformed_json"),
    "/scans/office-1/nuclei/nested-object.json": (b'{"[": ' * 90_000 + b"1" + b"}" * 90_000, "not_array"),
    "/scans/office-1/nmap/cut-entity.xml": (
        b'<!DOCTYPE nmaprun [<!ENTITY e "x">]><nmaprun><host>', "malformed_xml"),
    "/scans/office-1/nuclei/long-number.json": (b"[" + b"7" * 5_000 + b"]", None),
    "/scans/office-1/nmap/deep.xml": (
        ("<nmaprun>" + "<a>" * 51 + "</a>" * 51 + "</nmaprun>").encode(), "too_deep"),
    "/scans/office-1/nmap/edge.xml": (
        ("<nmaprun>" + "<a>" * 50 + "</a>" * 50 + "</nmaprun>").encode(), None),
    "/scans/office-1/nmap/root.xml": (b"<scan><host/></scan>", "wrong_root"),
    "/scans/office-1/NMAP/UPPER.XML": (NMAP_DOC.encode(), "unsupported_scanner"),
    "/scans/office-1/nuclei/ok.json": (b"[]", None),
    "/scans/office-1/nuclei/object.json": (b'{"template-id": "x"}', "not_array"),
    "/scans/office-1/nuclei/bad.json": (b'[{"template-id": ', "malformed_json"),
    "/scans/office-1/nuclei/zero.json": (b"", "malformed_json"),
    "/scans/office-1/masscan/scan.json": (b"[]", "unsupported_scanner"),
    "/scans/office-9/nmap/scan.xml": (NMAP_DOC.encode(), "unsupported_scanner"),
}


def test_screen_reasons(spark):
    docs = {path: data for path, (data, _) in SCREEN_CASES.items()}
    got = {r["path"]: r["error_type"]
           for r in sf.screen(_files(spark, docs), _sources(spark)).collect()}
    assert got == {path: reason for path, (_, reason) in SCREEN_CASES.items()}


def test_oversized_file_rejected_without_parsing(spark):
    rows = [("/scans/office-1/nmap/huge.xml", dt.datetime(2024, 1, 1), sf.MAX_FILE_BYTES + 1,
             b"<nmaprun/>")]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp, "
                                        "length bigint, content binary")
    assert sf.screen(files, _sources(spark)).first()["error_type"] == "file_too_large"


@pytest.mark.parametrize("mac", ["02:AB:CD:00:10:20", "02-ab-cd-00-10-20", "02abcd001020"])
def test_mac_spellings_give_one_asset(spark, mac):
    import hashlib

    from exposurelens.functions.identity import asset_id
    df = spark.createDataFrame([(mac, "x", "10.0.0.1")], "mac string, h string, ip string")
    assert df.select(asset_id(F.col("mac"), F.col("h"), F.col("ip"))).first()[0] == \
        "aid_" + hashlib.sha256(b"02ABCD001020").hexdigest()[:16]


def test_screening_holds_one_file_of_a_batch_at_a_time():
    files = pa.array([b'["' + b"x" * 1_000_000 + b'"]'] * 40 + [None, b"{}"])
    tracemalloc.start()
    found = sf._content_problem.func(files, pa.array(["json_array"] * 42)).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [None] * 41 + ["not_array"]
    assert peak < 8_000_000


def test_python_gets_few_contents_at_a_time(spark):
    files = spark.createDataFrame([("/scans/a/1.xml", dt.datetime(2025, 1, 1), 1, b"x")],
                                  "path string, modification_time timestamp, length bigint, content binary")
    sources = spark.createDataFrame([], "folder string, office_id string, office_name string, region string, "
                                        "network_zone string, scanner_id string, scanner_type string")
    sf.screen(files, sources)

    @F.arrow_udf("int")
    def batch_size(content: pa.Array) -> pa.Array:
        return pa.array([len(content)] * len(content), pa.int32())

    contents = spark.range(0, 20, 1, 1).select(F.expr("repeat(string(id % 10), 1000000)").alias("content"))
    assert contents.select(batch_size("content").alias("n")).agg(F.max("n")).first()[0] <= 6
