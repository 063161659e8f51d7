"""Market price reports and faults checked against an ElementTree reading of the landed responses."""

import datetime as dt
import math
import xml.etree.ElementTree as ET
from xml.sax.saxutils import unescape

import pytest

from wattgrid.plans import market

MEASURES = {"demand": "demand", "tcl": "tcl", "usep": "USEP", "lcp": "lcp", "regulation": "regulation",
            "primary_reserve": "primaryReserve", "contingency_reserve": "contingencyReserve",
            "eheur": "eheur", "solar": "solar"}


def _inner(body):
    """The report root of a response, or None when the envelope or the report does not parse."""
    try:
        env = ET.fromstring(body.encode("utf-8"))
    except ET.ParseError:
        return None, None
    fault = next((e.text for e in env.iter() if e.tag.split("}")[-1] == "faultstring"), None)
    ret = next((e for e in env.iter() if e.tag.split("}")[-1] == "return"), None)
    if ret is None or not (ret.text or "").strip():
        return None, fault
    try:
        return ET.fromstring(unescape(ret.text, {"&quot;": '"', "&apos;": "'"})), fault
    except ET.ParseError:
        return None, fault


def _number(el):
    if el is None or el.text is None:
        return None
    try:
        v = float(el.text.strip())
    except ValueError:
        return None
    return v if math.isfinite(v) else None


def _date(el):
    try:
        return dt.datetime.strptime(el.text.strip(), "%d-%b-%Y").date()
    except (AttributeError, ValueError):
        return None


def _int(el):
    try:
        return int(el.text.strip())
    except (AttributeError, ValueError):
        return None


@pytest.fixture(params=["small", "odd"])
def base(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_price_reports(spark, base):
    exp = []
    for r in spark.read.parquet(f"{base}/market_raw.parquet").where("feed = 'price' AND status = 200").collect():
        root, _ = _inner(r.body)
        if root is None:
            continue
        for p in root.iter("RealTimePrice"):
            rt = p.find("reportType")
            row = (r.payload_id, _date(p.find("tradingDate")), _int(p.find("period")),
                   rt.text if rt is not None else None,
                   *[_number(p.find(tag)) for tag in MEASURES.values()])
            exp.append(row)
    got = [(r.payload_id, r.date, r.period, r.report_type, *[r[c] for c in MEASURES])
           for r in market.price_reports(spark, base).collect()]
    key = lambda t: tuple((x is None, x) for x in t)
    assert sorted(got, key=key) == sorted(exp, key=key)


def test_quarantined_faults(spark, base):
    exp = {}
    for r in spark.read.parquet(f"{base}/market_raw.parquet").collect():
        root, fault = _inner(r.body)
        if r.status == 200 and root is not None:
            continue
        fault = fault.strip() if fault is not None else None
        fault = fault or None
        reason = "fault" if fault is not None else ("status" if r.status != 200 else "unparsable")
        retry = fault is not None and "optimum connection" in fault.lower()
        exp[r.payload_id] = (reason, fault, retry)
    got = {r.payload_id: (r.reason, r.fault, r.retryable)
           for r in market.quarantine_report_faults(spark, base).collect()}
    assert got == exp
