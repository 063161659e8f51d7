"""Market ingestion and audit jobs over landed market-service responses."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattgrid.functions.slots import slot_date, slot_index, slot_period
from wattgrid.operators import market as mk
from wattgrid.plans.models import read_repair_list
from wattgrid.session import work_dir
from wattgrid.sinks.tables import (
    add_part,
    finished_parts,
    job_dir,
    next_part,
    read_current,
    read_parts,
    read_values,
    replace_table,
    report_changes,
    write_part,
)
from wattgrid.sources import market_xml as mx
from wattgrid.sources.tables import SCHEMAS, read_table

PARSERS = {"prices": mx.price_reports, "catalogue": mx.run_catalogue, "energy": mx.energy_results,
           "ancillary": mx.ancillary_results}
DISPATCH_KEY = ["market_id", "date", "period"]
LOOKAHEAD_KEY = mk.LOOKAHEAD_COLUMNS[:6]


class MarketReports:
    """Parsed reports of one set of landed responses, shared by the jobs below."""

    def __init__(self, unwrapped: DataFrame, stored: dict[str, DataFrame] | None = None):
        rows = stored or {name: parse(unwrapped) for name, parse in PARSERS.items()}
        self.unwrapped = unwrapped
        self.prices, self.catalogue = rows["prices"], rows["catalogue"]
        self.energy, self.ancillary = rows["energy"], rows["ancillary"]

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "MarketReports":
        return cls(mx.unwrap(read_table(spark, base_dir, "market_raw")))

    @classmethod
    def load_once(cls, spark: SparkSession, base_dir: str) -> "MarketReports":
        """As :meth:`load`, with the unwrapped responses checkpointed to the shared work folder.

        For jobs that read several report types: each branch then reads the
        checkpoint instead of unwrapping every response again.
        """
        work_dir(spark)
        return cls(mx.unwrap(read_table(spark, base_dir, "market_raw")).checkpoint())

    def known_by_day(self, requests: DataFrame) -> "MarketReports":
        """The reports as each requested market day had them at its end; ``market_id`` then names both."""
        names = ("prices", "catalogue", "energy", "ancillary")
        return MarketReports(mk.known_by_day(self.unwrapped, requests),
                             {name: mk.known_by_day(getattr(self, name), requests) for name in names})

    def issued_on(self, dates: list[datetime.date]) -> "MarketReports":
        """Only the reports issued on the given dates."""
        names = ("prices", "catalogue", "energy", "ancillary")
        chosen = F.col("issue_date").isin(dates)
        return MarketReports(self.unwrapped.where(chosen), {name: getattr(self, name).where(chosen) for name in names})

    def parsed_once(self) -> "MarketReports":
        """The same reports with their rows checkpointed to the shared work folder.

        For jobs that read each report type several times: parsing XML costs far more than reading its rows again,
        and a filter on parsed values would parse every element once more for each value it tests.
        """
        return MarketReports(self.unwrapped, {name: getattr(self, name).checkpoint() for name in PARSERS})

    def runs(self) -> DataFrame:
        return mk.selected_runs(self.unwrapped, self.catalogue)

    def run_energy(self) -> DataFrame:
        return mk.run_energy(self.unwrapped, self.energy)

    def run_ancillary(self) -> DataFrame:
        return mk.run_ancillary(self.unwrapped, self.ancillary)

    def dispatch_records(self) -> DataFrame:
        return mk.dispatch_records(self.prices, self.runs(), self.run_energy(), self.run_ancillary())

    def lookahead_records(self) -> DataFrame:
        return mk.lookahead_records(self.prices, self.runs(), self.run_energy(), self.run_ancillary())

    def provisional(self) -> DataFrame:
        return mk.provisional_dispatch(self.prices)

    def dispatch_table(self) -> DataFrame:
        return mk.dispatch_table(self.dispatch_records(), self.provisional())

    def expected(self) -> DataFrame:
        return mk.expected_slots(self.unwrapped)


def quarantine_report_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed responses without a usable report, with fault text and retry hint."""
    return mx.report_faults(MarketReports.load(spark, base_dir).unwrapped)


def price_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed price rows of every usable price response."""
    return MarketReports.load(spark, base_dir).prices


def run_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listed clearing run of each usable catalogue response."""
    return MarketReports.load(spark, base_dir).catalogue


def energy_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed energy results per run and target slot."""
    return MarketReports.load(spark, base_dir).energy.drop("issue_date")


def ancillary_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ancillary results per run, target slot and listed service."""
    return MarketReports.load(spark, base_dir).ancillary.drop("issue_date", "fetched_at")


def selected_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clearing run feeding the stored tables, per issue slot, run type and scenario."""
    return MarketReports.load_once(spark, base_dir).runs().drop("_landed")


def dispatch_ancillary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ancillary requirement and shortfall columns per run and target slot."""
    return MarketReports.load_once(spark, base_dir).run_ancillary().drop("_services", "market_id")


def horizon_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices of the next twelve slots as each issue slot saw them."""
    return mk.horizon_prices(MarketReports.load(spark, base_dir).prices)


def provisional_dispatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provisional values for the rest of each issue day."""
    return MarketReports.load(spark, base_dir).provisional()


def dispatch_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full dispatch record of every slot."""
    return MarketReports.load_once(spark, base_dir).dispatch_records()


def lookahead_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Look-ahead rows of every issue slot and scenario."""
    return MarketReports.load_once(spark, base_dir).lookahead_records()


def missing_dispatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slots between each market's first and last issue slot without a full record."""
    r = MarketReports.load_once(spark, base_dir)
    return mk.missing_dispatch(r.expected(), r.dispatch_records())


def lookahead_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each issue slot and scenario has exactly twelve look-ahead rows."""
    r = MarketReports.load_once(spark, base_dir)
    return mk.lookahead_completeness(r.expected(), r.lookahead_records())


def store_responses(raw: DataFrame, folder: str, number: int) -> None:
    """Add landed responses to the stored ones, with their faults and parsed report rows.

    Unwrapping is the costly step, so its result is stored first and read by all others.
    """
    spark, landings = raw.sparkSession, f"{folder}/landings"
    unwrapped = mx.unwrap(raw)
    write_part(unwrapped, landings, number, ["issue_date"])
    new = read_parts(spark, landings, unwrapped.schema, [finished_parts(spark, landings)[number]])
    write_part(mx.report_faults(new), f"{folder}/quarantine", number)
    for name, parse in PARSERS.items():
        write_part(parse(new), f"{folder}/{name}", number, ["issue_date"])


def _dates_around(dates: list[datetime.date]) -> list[datetime.date]:
    return sorted({d + datetime.timedelta(k) for d in dates for k in (-1, 0, 1)})


def _reports_around(spark: SparkSession, folder: str, dates: list[datetime.date]) -> MarketReports:
    """Stored reports that rows of the given dates can depend on: those issued a day around them."""
    near = _dates_around(dates)
    unwrapped = mx.unwrap(spark.createDataFrame([], SCHEMAS["market_raw"]))
    schemas = {"landings": unwrapped.schema} | {name: parse(unwrapped).schema for name, parse in PARSERS.items()}
    rows = {name: read_values(spark, f"{folder}/{name}", schema, "issue_date", near) for name, schema in schemas.items()}
    return MarketReports(rows.pop("landings"), rows)


def update_market_table(spark: SparkSession, folder: str, name: str, rows: Callable[[MarketReports], DataFrame],
                        keys: list[str]) -> DataFrame:
    """Bring a stored market table up to date with the stored responses and return it.

    ``rows`` makes the table's rows from reports. Only the dates are built again that
    responses stored since the last update can change. They are built from all stored
    responses, so the order in which these arrived doesn't matter.
    """
    path, landings = f"{folder}/{name}", finished_parts(spark, f"{folder}/landings")
    done = finished_parts(spark, f"{path}_changes")  # numbered as the responses they came from
    new = [part for number, part in landings.items() if number > max(done, default=-1)]
    issued = SCHEMAS["market_raw"]["issue_date"]
    found = read_parts(spark, f"{folder}/landings", StructType([issued]), new).distinct().collect()
    dates = sorted({r.issue_date + datetime.timedelta(k) for r in found for k in (0, 1)})
    built = rows(_reports_around(spark, folder, dates)).where(F.col("date").isin(dates))
    if new:
        before = read_current(spark, path, built.schema, "date").where(F.col("date").isin(dates))
        number = next_part(spark, path)
        write_part(built, path, number, ["date"], dates)
        after = read_parts(spark, path, built.schema, [finished_parts(spark, path)[number]])
        report_changes(before, after, path, keys, max(landings))
    return read_current(spark, path, built.schema, "date")


def _store_new_responses(spark: SparkSession, base_dir: str, folder: str) -> None:
    """Store the landed responses that aren't stored yet."""
    raw, landings = read_table(spark, base_dir, "market_raw"), f"{folder}/landings"
    if finished_parts(spark, landings):
        known = read_parts(spark, landings, StructType([raw.schema["payload_id"]]))
        raw = raw.join(known, "payload_id", "left_anti").select(*raw.columns)
    store_responses(raw, folder, next_part(spark, landings))


def ingest_dispatch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole market job: landed responses to the stored dispatch table.

    Sets unusable responses aside and stores report rows, then builds the dates that new
    responses touch: full records where there are any, else the latest provisional prices.
    The table is partitioned by date; added and updated rows are counted beside it.
    """
    folder = job_dir(spark, "dispatch", out_dir)
    _store_new_responses(spark, base_dir, folder)
    return update_market_table(spark, folder, "table", MarketReports.dispatch_table, DISPATCH_KEY)


def ingest_lookahead(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole market job: landed responses to the stored look-ahead table.

    Targets without a price row or run results are flagged in ``targets`` and kept out of the
    table. Later landings replace the rows of earlier ones.
    """
    folder = job_dir(spark, "lookahead", out_dir)
    _store_new_responses(spark, base_dir, folder)
    update_market_table(spark, folder, "targets", _run_targets, LOOKAHEAD_KEY)
    return update_market_table(spark, folder, "table", MarketReports.lookahead_records, LOOKAHEAD_KEY)


def _run_targets(r: MarketReports) -> DataFrame:
    """All targets of selected look-ahead runs, flagged by what they have; those without both give no row."""
    runs = r.runs().where((F.col("run_type") == "LAR") & F.col("load_scenario").isin("H", "M", "L"))
    ahead = runs.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("_k"))
    slot = slot_index("issue_date", "issue_period") + F.col("_k")
    targets = ahead.select("market_id", "issue_date", "issue_period", "load_scenario", "run_id",
                           slot_date(slot).alias("forecast_date"), slot_period(slot).alias("forecast_period"))
    target = ["market_id", "forecast_date", "forecast_period"]
    energy = r.run_energy().select(*target, "run_id", F.lit(True).alias("_energy"))
    prices = mk.issued_prices(r.prices).select(
        "market_id", "issue_date", "issue_period", F.col("date").alias("forecast_date"),
        F.col("period").alias("forecast_period"), F.lit(True).alias("_price"))
    joined = targets.join(energy, [*target, "run_id"], "left").join(prices, [*target, "issue_date", "issue_period"], "left")
    return joined.select("market_id", F.col("issue_date").alias("date"), F.col("issue_period").alias("period"),
                         "load_scenario", "forecast_date", "forecast_period",
                         F.col("_energy").isNotNull().alias("has_energy"), F.col("_price").isNotNull().alias("has_price"))


def _dispatch_days(table: DataFrame) -> DataFrame:
    days = table.groupBy("market_id", "date").agg(
        F.count("*").cast("int").alias("row_count"),
        F.count_if(F.col("cusep").isNull()).cast("int").alias("provisional_rows"))
    bounds = table.groupBy("market_id").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    spine = bounds.select("market_id", F.explode(F.sequence("_lo", "_hi")).alias("date"))
    return spine.join(days, ["market_id", "date"], "left").select(
        "market_id", "date", F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("provisional_rows", F.lit(0)).alias("provisional_rows"))


def incomplete_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of the dispatch table whose row count is not 48, absent days included."""
    d = _dispatch_days(MarketReports.load_once(spark, base_dir).dispatch_table())
    return d.where(F.col("row_count") != 48).select("market_id", "date", "row_count")


def provisional_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of the dispatch table holding provisional rows (NULL counterfactual price)."""
    d = _dispatch_days(MarketReports.load_once(spark, base_dir).dispatch_table())
    return d.where(F.col("provisional_rows") > 0).select("market_id", "date", "provisional_rows")


def repair_dates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole audit job: the market days that need repair, written one date per line per market.

    The newest part of ``lists`` takes the place of the previous list.
    """
    d = _dispatch_days(MarketReports.load_once(spark, base_dir).dispatch_table())
    inc, prov = F.col("row_count") != 48, F.col("provisional_rows") > 0
    reason = F.when(inc & prov, "both").when(inc, "incomplete").otherwise("provisional")
    out = d.where(inc | prov).select("market_id", F.col("date").alias("repair_date"), reason.alias("reason"))
    folder = job_dir(spark, "repair_dates", out_dir)
    stored = replace_table(out, f"{folder}/table")
    _write_repair_list(stored, f"{folder}/lists")
    return stored


def _write_repair_list(days: DataFrame, path: str) -> None:
    """A text file for each market with its ``repair_date``s in order, as the newest part of ``path``."""
    lines = days.select("market_id", F.date_format("repair_date", "yyyy-MM-dd").alias("line"),
                        "repair_date").repartition("market_id").sortWithinPartitions("market_id", "repair_date")
    spark = days.sparkSession
    add_part(spark, path, next_part(spark, path), lines.select("market_id", "line").write.partitionBy("market_id").text, "market_id")


def repair_market_days(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole repair job: rework the requested days of the stored dispatch table with everything landed since.

    Returns what each requested day held at its own end and holds now. Other days of the table stay as
    they are. The days that still lack a full record of some slot become the next repair list.
    """
    folder = job_dir(spark, "repair_market_days", out_dir)
    requests = replace_table(read_repair_list(spark, base_dir, out_dir), f"{folder}/requests")
    dates = sorted(r.repair_date for r in requests.select("repair_date").distinct().collect())
    reports = MarketReports.load_once(spark, base_dir).issued_on(_dates_around(dates)).parsed_once()
    days = requests.withColumnRenamed("repair_date", "date")
    after = replace_table(reports.dispatch_table().join(days, ["market_id", "date"], "left_semi"), f"{folder}/repaired_rows")
    report = replace_table(mk.repaired_days(requests, reports.known_by_day(requests).dispatch_table(), after), f"{folder}/report")

    table = f"{job_dir(spark, 'dispatch', out_dir)}/table"
    stored = read_current(spark, table, after.schema, "date").where(F.col("date").isin(dates))
    others = stored.join(days, ["market_id", "date"], "left_anti").select(*after.columns)
    write_part(others.union(after), table, next_part(spark, table), ["date"], dates)
    _write_repair_list(report.where("not repaired"), f"{folder}/lists")
    return report


def lookahead_accuracy(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole evaluation job: errors of the market's look-ahead demand and price by scenario and slots ahead, stored."""
    r = MarketReports.load_once(spark, base_dir)
    return replace_table(mk.lookahead_accuracy(r.lookahead_records(), r.dispatch_records()),
                         f"{job_dir(spark, 'lookahead_accuracy', out_dir)}/table")


# Backfill candidates in priority order: the two slots before as_of, then
# as_of's period this many days earlier.
BACKFILL_DAYS_BACK = (11, 10, 7, 6, 5, 4, 3, 2, 1)


def backfill_worklist(spark: SparkSession, base_dir: str, budget: int = 5,
                      days_back=BACKFILL_DAYS_BACK) -> DataFrame:
    """Up to ``budget`` recent slots to re-fetch per market, with a flag per dataset."""
    r = MarketReports.load_once(spark, base_dir)
    asof = r.unwrapped.groupBy("market_id").agg(F.max(slot_index("issue_date", "issue_period")).alias("_a"))
    offsets = [(1, 1), (2, 2)] + [(3 + i, 48 * d) for i, d in enumerate(days_back)]
    cand = asof.select("market_id", "_a", F.explode(F.array(*[
        F.struct(F.lit(p).alias("priority"), F.lit(o).alias("_o")) for p, o in offsets])).alias("_c"))
    s = F.col("_a") - F.col("_c._o")
    cand = cand.select("market_id", F.col("_c.priority").alias("priority"), slot_date(s).alias("date"),
                       slot_period(s).alias("period"))
    keys = ["market_id", "date", "period"]
    full = r.dispatch_records().select(*keys).withColumn("_has", F.lit(True))
    lar = r.lookahead_records().groupBy(*keys).agg(*[
        F.count_if(F.col("load_scenario") == sc).alias(f"_n{sc}") for sc in ("H", "M", "L")])
    j = cand.join(full, keys, "left").join(lar, keys, "left")
    out = j.select("market_id", F.col("priority").cast("int"), "date", "period",
                   F.col("_has").isNull().alias("need_dispatch"),
                   *[(F.coalesce(F.col(f"_n{sc}"), F.lit(0)) != 12).alias(f"need_lar_{sc.lower()}")
                     for sc in ("H", "M", "L")])
    out = out.where(F.col("need_dispatch") | F.col("need_lar_h") | F.col("need_lar_m") | F.col("need_lar_l"))
    from pyspark.sql import Window
    w = Window.partitionBy("market_id").orderBy("priority")
    return out.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= budget).drop("_rk")
