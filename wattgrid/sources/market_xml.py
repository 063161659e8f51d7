"""Landed market-service responses (SOAP XML) to typed report rows.

A response body is a SOAP envelope. Its ``return`` element holds the report
XML escaped twice: the envelope parser undoes one layer, ``xml_unescape`` the
second, and ``from_xml`` with a declared schema turns each report element, at
any depth, into a row. Namespace prefixes are dropped first, as services choose
them freely. Malformed envelopes or reports land in a corrupt-record column
instead of failing the job, so they can be set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.numeric import parse_number
from wattgrid.functions.text import parse_day_mon_year, parse_int, xml_unescape

RESPONSE_ELEMENTS = {
    "price": "getRealTimePriceResponse",
    "catalogue": "getMCR001Response",
    "energy": "getMCR010Response",
    "ancillary": "getMCR012Response",
}

_XML_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

_ENVELOPE_SCHEMA = (
    "Body STRUCT<"
    + ", ".join(f"{e}: STRUCT<`return`: STRING>" for e in RESPONSE_ELEMENTS.values())
    + ", Fault: STRUCT<faultstring: STRING>>, _corrupt_record STRING"
)


def _without_prefixes(xml: Column | str) -> Column:
    """XML text whose element names have no namespace prefix."""
    return F.regexp_replace(xml, r"(</?)[\w.-]+:(?=[\w.-]+[\s/>])", "$1")


PRICE_FIELDS = ["tradingDate", "period", "reportType", "demand", "tcl", "USEP", "lcp", "regulation",
                "primaryReserve", "secondaryReserve", "contingencyReserve", "eheur", "solar"]
CATALOGUE_FIELDS = ["MCRId", "FirstDate", "FirstPeriod", "LastDate", "LastPeriod", "LoadScenario"]
ENERGY_FIELDS = ["MCRID", "ResultDate", "ResultPeriod", "TotalLoadMW", "TotalCurtailedLoad",
                 "RegulatoryLoadQuantity", "UniformSingaporeEnergyPrice",
                 "CounterfactualUniformSingaporeEnergyPrice", "LoadCurtailmentPrice", "EnergyShortfallMW",
                 "TotalTransmissionLossMW", "EstimatesHourlyEnergyUpliftRebate", "SolarMW"]
ANCILLARY_FIELDS = ["MCRID", "ResultDate", "ResultPeriod", "AncillaryService", "ReserveRequirementMW",
                    "RegulationShortfallMW"]

REPORTS = {
    "price": ("RealTimePrice", PRICE_FIELDS),
    "catalogue": ("MCR001Report", CATALOGUE_FIELDS),
    "energy": ("MCR010Report", ENERGY_FIELDS),
    "ancillary": ("MCR012Report", ANCILLARY_FIELDS),
}

LANDED_COLUMNS = ["payload_id", "market_id", "feed", "fetched_at", "status", "issue_date", "issue_period",
                  "run_type", "run_id", "load_scenario"]


def unwrap(raw: DataFrame) -> DataFrame:
    """Landed columns plus ``fault`` (trimmed faultstring), ``inner`` (report XML) and ``usable``.

    A response is usable when its status is 200, the envelope parses and the
    twice-unescaped return text parses as XML.
    """
    env = F.from_xml(_without_prefixes("body"), _ENVELOPE_SCHEMA, _XML_OPTS)
    ret = F.coalesce(*[F.col(f"_env.Body.{e}.`return`") for e in RESPONSE_ELEMENTS.values()])
    x = raw.select(*LANDED_COLUMNS, env.alias("_env"))
    x = x.select(
        *LANDED_COLUMNS,
        F.col("_env._corrupt_record").isNull().alias("envelope_ok"),
        F.nullif(F.trim(F.col("_env.Body.Fault.faultstring")), F.lit("")).alias("fault"),
        F.when(F.col("_env._corrupt_record").isNull(), xml_unescape(ret)).alias("inner"))
    # the report must parse too; any report root is accepted for this check
    check = F.from_xml("inner", "_probe STRING, _corrupt_record STRING", _XML_OPTS)
    inner_ok = F.col("inner").isNotNull() & (F.trim("inner") != "") & check["_corrupt_record"].isNull()
    return x.withColumn("usable", (F.col("status") == 200) & F.col("envelope_ok") & inner_ok)


def report_rows(unwrapped: DataFrame, feed: str) -> DataFrame:
    """Usable responses of ``feed`` exploded into one row per report element, at any depth, with its 1-based ``pos``."""
    tag, fields = REPORTS[feed]
    elements = F.regexp_extract_all(_without_prefixes("inner"), F.lit(rf"(?s)<{tag}(?:\s[^>]*)?(?:/>|(?<!/)>.*?</{tag}\s*>)"), 0)
    row = F.from_xml("_element", ", ".join(f"`{f}` STRING" for f in fields), _XML_OPTS)
    u = unwrapped.where((F.col("feed") == feed) & F.col("usable"))
    u = u.select(*LANDED_COLUMNS, F.posexplode(elements).alias("pos", "_element"))
    return u.select(*LANDED_COLUMNS, (F.col("pos") + 1).cast("int").alias("pos"), row.alias("_e"))


def price_reports(unwrapped: DataFrame) -> DataFrame:
    """One typed row per RealTimePrice element of each usable price response."""
    r = report_rows(unwrapped, "price")
    e = lambda f: F.col(f"_e.`{f}`")
    return r.select(
        "payload_id", "market_id", "fetched_at", "issue_date", "issue_period",
        parse_day_mon_year(e("tradingDate")).alias("date"), parse_int(e("period")).alias("period"),
        e("reportType").alias("report_type"),
        parse_number(e("demand")).alias("demand"), parse_number(e("tcl")).alias("tcl"),
        parse_number(e("USEP")).alias("usep"), parse_number(e("lcp")).alias("lcp"),
        parse_number(e("regulation")).alias("regulation"),
        parse_number(e("primaryReserve")).alias("primary_reserve"),
        parse_number(e("contingencyReserve")).alias("contingency_reserve"),
        parse_number(e("eheur")).alias("eheur"), parse_number(e("solar")).alias("solar"))


def run_catalogue(unwrapped: DataFrame) -> DataFrame:
    """One row per listed clearing run with its position in the response."""
    r = report_rows(unwrapped, "catalogue")
    e = lambda f: F.col(f"_e.`{f}`")
    return r.select(
        "payload_id", "market_id", "fetched_at", "issue_date", "issue_period", "run_type", "pos",
        e("MCRId").alias("run_id"), parse_day_mon_year(e("FirstDate")).alias("first_date"),
        parse_int(e("FirstPeriod")).alias("first_period"), parse_day_mon_year(e("LastDate")).alias("last_date"),
        parse_int(e("LastPeriod")).alias("last_period"), e("LoadScenario").alias("load_scenario"))


ENERGY_MEASURES = {
    "demand": "TotalLoadMW", "tcl": "TotalCurtailedLoad", "rlq": "RegulatoryLoadQuantity",
    "usep": "UniformSingaporeEnergyPrice", "cusep": "CounterfactualUniformSingaporeEnergyPrice",
    "lcp": "LoadCurtailmentPrice", "energy_shortfall": "EnergyShortfallMW",
    "transmission_loss": "TotalTransmissionLossMW", "eheur": "EstimatesHourlyEnergyUpliftRebate",
    "solar": "SolarMW",
}


def energy_results(unwrapped: DataFrame) -> DataFrame:
    """One typed row per run and target slot; the run id comes from the landed row."""
    r = report_rows(unwrapped, "energy")
    e = lambda f: F.col(f"_e.`{f}`")
    return r.select(
        "payload_id", "market_id", "fetched_at", "issue_date", "run_type", "run_id", "load_scenario",
        parse_day_mon_year(e("ResultDate")).alias("forecast_date"),
        parse_int(e("ResultPeriod")).alias("forecast_period"),
        *[parse_number(e(src)).alias(name) for name, src in ENERGY_MEASURES.items()])


def ancillary_results(unwrapped: DataFrame) -> DataFrame:
    """One row per run, target slot and listed service, with its position."""
    r = report_rows(unwrapped, "ancillary")
    e = lambda f: F.col(f"_e.`{f}`")
    return r.select(
        "payload_id", "market_id", "fetched_at", "issue_date", "run_id", "pos",
        parse_day_mon_year(e("ResultDate")).alias("forecast_date"),
        parse_int(e("ResultPeriod")).alias("forecast_period"),
        e("AncillaryService").alias("service"),
        parse_number(e("ReserveRequirementMW")).alias("requirement"),
        parse_number(e("RegulationShortfallMW")).alias("shortfall"))


def report_faults(unwrapped: DataFrame) -> DataFrame:
    """Responses without a usable report, with the fault text and whether a retry may help."""
    bad = unwrapped.where(~F.col("usable"))
    reason = (F.when(F.col("fault").isNotNull(), "fault")
              .when(F.col("status") != 200, "status").otherwise("unparsable"))
    retry = F.coalesce(F.lower("fault").contains("optimum connection"), F.lit(False))
    return bad.select("payload_id", "market_id", "feed", "fetched_at", "status", reason.alias("reason"),
                      "fault", retry.alias("retryable"))
