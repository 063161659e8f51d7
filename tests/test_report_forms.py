"""Market reports in forms that services may send; the responses are made up for the tests."""

import datetime as dt
from xml.sax.saxutils import escape

import pytest

from wattgrid.operators.series import adf_pvalue
from wattgrid.sources import market_xml

ROWS = {
    "price": "<RealTimePrice><tradingDate>05-Mar-2024</tradingDate><period>7</period><USEP>81.5</USEP></RealTimePrice>",
    "catalogue": "<MCR001Report><MCRId>R7</MCRId><FirstDate>05-Mar-2024</FirstDate><FirstPeriod>7</FirstPeriod></MCR001Report>",
    "energy": "<MCR010Report><ResultDate>05-Mar-2024</ResultDate><ResultPeriod>7</ResultPeriod><TotalLoadMW>9</TotalLoadMW></MCR010Report>",
    "ancillary": "<MCR012Report><ResultDate>05-Mar-2024</ResultDate><ResultPeriod>7</ResultPeriod><AncillaryService>REGULATION</AncillaryService></MCR012Report>",
}
READERS = {"price": market_xml.price_reports, "catalogue": market_xml.run_catalogue,
           "energy": market_xml.energy_results, "ancillary": market_xml.ancillary_results}


def _landed(spark, feed, soap, service, report):
    element = market_xml.RESPONSE_ELEMENTS[feed]
    body = (f'<{soap}:Envelope xmlns:{soap}="urn:a"><{soap}:Body><{service}:{element} xmlns:{service}="urn:b">'
            f"<{service}:return>{escape(escape(report))}</{service}:return></{service}:{element}></{soap}:Body></{soap}:Envelope>")
    schema = ("payload_id long, market_id string, feed string, fetched_at timestamp, status int, issue_date date, "
              "issue_period int, run_type string, run_id string, load_scenario string, body string")
    row = (1, "M", feed, dt.datetime(2024, 3, 5), 200, dt.date(2024, 3, 5), 7, "DPR", "R7", "M", body)
    return market_xml.unwrap(spark.createDataFrame([row], schema))


@pytest.mark.parametrize("feed", sorted(ROWS))
@pytest.mark.parametrize("soap, service", [("soap", "m"), ("S-ENV", "ns2")])
def test_rows_count_at_any_depth_and_with_any_prefix(spark, feed, soap, service):
    report = f"<Report>{ROWS[feed]}<Group><Part>{ROWS[feed]}</Part></Group></Report>"
    landed = _landed(spark, feed, soap, service, report)
    assert READERS[feed](landed).count() == 2
    assert market_xml.report_faults(landed).isEmpty()


def test_price_values_of_a_nested_row(spark):
    row = market_xml.price_reports(_landed(spark, "price", "e", "x", f"<R><G>{ROWS['price']}</G></R>")).first()
    assert (row.date, row.period, row.usep, row.demand) == (dt.date(2024, 3, 5), 7, 81.5, None)


def test_stationarity_p_value_has_no_jump_where_its_polynomials_meet():
    assert abs(adf_pvalue(-1.61) - adf_pvalue(-1.6099)) < 0.005
