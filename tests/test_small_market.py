"""One small market written by hand, and the rows that the market jobs make of it. All responses are made up for the tests."""

import datetime as dt
from xml.sax.saxutils import escape

import pytest

from wattgrid.plans import market
from wattgrid.sinks import tables
from wattgrid.sources import market_xml
from wattgrid.sources.tables import SCHEMAS

DAY, NEXT = dt.date(2024, 3, 5), dt.date(2024, 3, 6)
NOON = dt.datetime(2024, 3, 5, 4)  # at UTC+8
LATE = dt.datetime(2024, 3, 7, 4)
SERVICES = {"R": "REGULATION", "P": "PRIMARY RESERVE", "C": "CONTINGENCY RESERVE"}


def _element(tag, **fields):
    return f"<{tag}>{''.join(f'<{k}>{v}</{k}>' for k, v in fields.items())}</{tag}>"


def _price(date, period, demand, usep):
    return _element("RealTimePrice", tradingDate=date.strftime("%d-%b-%Y"), period=period, demand=demand, USEP=usep)


def _run(name, date, period):
    return _element("MCR001Report", MCRId=name, FirstDate=date.strftime("%d-%b-%Y"), FirstPeriod=period)


def _energy(date, period, load, usep, cusep):
    return _element("MCR010Report", ResultDate=date.strftime("%d-%b-%Y"), ResultPeriod=period, TotalLoadMW=load,
                    UniformSingaporeEnergyPrice=usep, CounterfactualUniformSingaporeEnergyPrice=cusep)


def _service(date, period, service, requirement):
    return _element("MCR012Report", ResultDate=date.strftime("%d-%b-%Y"), ResultPeriod=period,
                    AncillaryService=SERVICES[service], ReserveRequirementMW=requirement)


def _clearing(name, date, period, fetched, cusep):
    """Catalogue, energy and ancillary results of the dispatch run of one slot."""
    return [("catalogue", date, period, fetched, "DPR", None, "M", [_run(name, date, period)]),
            ("energy", date, period, fetched, "DPR", name, "M", [_energy(date, period, 1, 1, cusep)]),
            ("ancillary", date, period, fetched, "DPR", name, "M", [_service(date, period, "P", 7)])]


RESPONSES = [
    ("price", DAY, 47, NOON, None, None, None, [_price(DAY, 47, 100, 50), _price(DAY, 48, 110, 52), _price(NEXT, 1, 120, 54)]),
    # two runs start at the slot, and an earlier catalogue of another scenario lists one whose name sorts first
    ("catalogue", DAY, 47, NOON - dt.timedelta(hours=1), "DPR", None, "H", [_run("A-early", DAY, 47)]),
    ("catalogue", DAY, 47, NOON, "DPR", None, "M", [_run("other", DAY, 46), _run("R47", DAY, 47), _run("B47", DAY, 47)]),
    ("energy", DAY, 47, NOON, "DPR", "R47", "M", [_energy(DAY, 47, 99, 49, 60)]),
    ("energy", DAY, 47, NOON, "DPR", "B47", "M", [_energy(DAY, 47, 1, 1, 999)]),
    ("energy", DAY, 47, NOON, "DPR", "A-early", "H", [_energy(DAY, 47, 1, 1, 998)]),
    ("ancillary", DAY, 47, NOON, "DPR", "A-early", "H", [_service(DAY, 47, "R", 97)]),
    # services in another order, one repeated and one missing
    ("ancillary", DAY, 47, NOON, "DPR", "R47", "M", [_service(DAY, 47, "P", 20), _service(DAY, 47, "R", 10), _service(DAY, 47, "R", 11)]),
    ("catalogue", DAY, 47, NOON, "LAR", None, "M", [_run("L47", DAY, 48)]),
    ("energy", DAY, 47, NOON, "LAR", "L47", "M", [_energy(DAY, 48, 105, 51, 0), _energy(NEXT, 1, "None", 53, 0)]),
    ("price", DAY, 48, NOON, None, None, None, [_price(DAY, 48, 111, 52.5)]),
    *_clearing("R48", DAY, 48, LATE, 61),
    ("price", NEXT, 1, NOON, None, None, None, [_price(NEXT, 1, 121, 55)]),
    *_clearing("R1", NEXT, 1, NOON, 62),
]


def _landed(spark, responses):
    rows = []
    for number, (feed, date, period, fetched, run_type, run_id, scenario, elements) in enumerate(responses):
        tag = market_xml.RESPONSE_ELEMENTS[feed]
        report = escape(escape(f"<Report>{''.join(elements)}</Report>"))
        body = f'<s:Envelope xmlns:s="urn:a"><s:Body><m:{tag} xmlns:m="urn:b"><m:return>{report}</m:return></m:{tag}></s:Body></s:Envelope>'
        rows.append({"payload_id": number, "fetched_at": fetched, "issue_date": date, "issue_period": period, "market_id": "M",
                     "feed": feed, "status": 200, "run_type": run_type, "run_id": run_id, "load_scenario": scenario, "body": body})
    return spark.createDataFrame(rows, SCHEMAS["market_raw"])


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    _landed(spark, RESPONSES).write.parquet(str(folder / "market_raw.parquet"))
    lines = [(1, "M", "2024-03-05"), (2, "X", "2024-03-05 ")]
    spark.createDataFrame(lines, "request_id long, market_id string, line string").write.parquet(str(folder / "repair_requests.parquet"))
    return str(folder)


def test_selected_runs_are_the_first_listed_ones(spark, landing):
    rows = market.selected_runs(spark, landing)
    assert rows.columns == ["market_id", "issue_date", "issue_period", "run_type", "load_scenario", "run_id"]
    assert {tuple(r)[1:] for r in rows.collect()} == {
        (DAY, 47, "DPR", "H", "A-early"), (DAY, 47, "DPR", "M", "R47"), (DAY, 47, "LAR", "M", "L47"),
        (DAY, 48, "DPR", "M", "R48"), (NEXT, 1, "DPR", "M", "R1")}


def test_dispatch_records_take_the_latest_catalogue(spark, landing):
    found = {(r.date, r.period): r for r in market.dispatch_records(spark, landing).collect()}
    assert {k: (r.demand, r.usep, r.cusep) for k, r in found.items()} == {
        (DAY, 47): (100, 50, 60), (DAY, 48): (111, 52.5, 61), (NEXT, 1): (121, 55, 62)}
    first = found[(DAY, 47)]
    assert (first.regulation_requirement, first.primary_reserve_requirement, first.contingency_reserve_requirement) == (11, 20, 0)


def test_ancillary_results_have_a_row_for_each_service(spark, landing):
    assert "fetched_at" not in market.ancillary_results(spark, landing).columns
    found = {r.run_id: (r.regulation_requirement, r.primary_reserve_requirement, r.contingency_reserve_requirement)
             for r in market.dispatch_ancillary(spark, landing).collect()}
    assert found == {"R47": (11, 20, None), "A-early": (97, None, None), "R48": (None, 7, None), "R1": (None, 7, None)}


def test_horizon_prices_are_those_of_the_issue(spark, landing):
    found = {(r.issue_date, r.issue_period, r.offset, r.forecast_date, r.forecast_period, r.usep)
             for r in market.horizon_prices(spark, landing).collect()}
    assert found == {(DAY, 47, 1, DAY, 48, 52), (DAY, 47, 2, NEXT, 1, 54)}


def test_lookahead_rows_and_their_errors_across_midnight(spark, landing):
    rows = {(r.date, r.period, r.load_scenario, r.forecast_date, r.forecast_period): (r.demand, r.usep)
            for r in market.lookahead_records(spark, landing).collect()}
    assert rows == {(DAY, 47, "M", DAY, 48): (105, 51), (DAY, 47, "M", NEXT, 1): (0, 53)}
    errors = {tuple(r) for r in market.lookahead_accuracy(spark, landing).collect()}
    assert errors == {("M", "M", 1, 1, 6, 6, 1, 1.5, 1.5), ("M", "M", 2, 0, None, None, 1, 2, 2)}


def test_repaired_days_gain_what_landed_since(spark, landing, tmp_path):
    on_time = str(tmp_path / "on_time")
    _landed(spark, RESPONSES).where("fetched_at < '2024-03-06'").write.parquet(f"{on_time}/market_raw.parquet")
    stored = market.ingest_dispatch(spark, on_time, str(tmp_path / "out"))
    before = {tuple(r) for r in stored.collect()}
    report = {tuple(r) for r in market.repair_market_days(spark, landing, str(tmp_path / "out")).collect()}
    assert report == {("M", DAY, 1, 1, 2, 0, 46, False), ("X", DAY, 0, 0, 0, 0, 48, False)}
    again = {tuple(r) for r in market.repair_market_days(spark, landing, str(tmp_path / "out")).collect()}
    assert again == report
    after = {tuple(r) for r in tables.read_current(spark, str(tmp_path / "out/dispatch/table"), stored.schema, "date").collect()}
    assert {r for r in after if r[1] != DAY} == {r for r in before if r[1] != DAY} != set()
    assert {(r[2], r[-1]) for r in after if r[1] == DAY} == {(47, False), (48, False)}
    newest = list((tmp_path / "out/repair_market_days/lists").glob("part=1/*/market_id=M/*.txt"))
    assert [p.read_text() for p in newest] == ["2024-03-05\n"]
    whole = {tuple(r) for r in market.ingest_dispatch(spark, landing, str(tmp_path / "out")).collect()}
    assert whole == {tuple(r) for r in market.ingest_dispatch(spark, landing).collect()}


def test_repairs_parse_each_report_once(spark, landing, tmp_path, monkeypatch):
    plans, build = [], market.mk.dispatch_table

    def noted(*tables):
        plans.extend(t._jdf.queryExecution().optimizedPlan().toString() for t in tables)
        return build(*tables)

    monkeypatch.setattr(market.mk, "dispatch_table", noted)
    market.repair_market_days(spark, landing, str(tmp_path / "out"))
    assert len(plans) == 4 and not any("regexp_extract_all" in p for p in plans)


def test_dates_that_lose_their_rows_are_empty(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "v long, date date"
    tables.write_part(spark.createDataFrame([(1, DAY), (2, NEXT)], schema), path, 0, ["date"])
    tables.write_part(spark.createDataFrame([(3, NEXT)], schema), path, 1, ["date"], [DAY, NEXT])
    assert [tuple(r) for r in tables.read_current(spark, path, spark.createDataFrame([], schema).schema, "date").collect()] == [(3, NEXT)]
    tables.write_part(spark.createDataFrame([], schema), path, 2, ["date"], [NEXT])
    assert tables.read_current(spark, path, spark.createDataFrame([], schema).schema, "date").isEmpty()


def test_empty_elements_are_rows_of_their_own(spark):
    rows = market_xml.price_reports(market_xml.unwrap(_landed(spark, [
        ("price", DAY, 47, NOON, None, None, None, ["<RealTimePrice />", "<RealTimePrice/>", _price(DAY, 47, 100, 50)])])))
    assert sorted((r.period or 0, r.demand) for r in rows.collect() if r.period) == [(47, 100)] and rows.count() == 3
