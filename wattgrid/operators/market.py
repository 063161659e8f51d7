"""Market clearing records: dispatch and look-ahead rows from parsed reports.

Reports arrive separately: price reports per issue slot, a run catalogue per
issue slot, run type and scenario, and energy and ancillary results per run.
Copies of one response are resolved to the latest landing (``fetched_at``,
then ``payload_id``). Every step is a grouped ``max_by``/``min_by`` or an
equi-join on slot keys, so all markets and slots are built in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.slots import slot_date, slot_index, slot_period

SERVICES = {"REGULATION": "regulation", "PRIMARY RESERVE": "primary_reserve",
            "CONTINGENCY RESERVE": "contingency_reserve"}
PRICE_MEASURES = ["demand", "tcl", "usep", "lcp", "regulation", "primary_reserve", "contingency_reserve",
                  "eheur", "solar"]
ENERGY_COLUMNS = ["demand", "tcl", "usep", "cusep", "lcp", "transmission_loss", "energy_shortfall", "rlq",
                  "eheur", "solar"]
ANCILLARY_COLUMNS = [f"{p}_{k}" for p in SERVICES.values() for k in ("requirement", "shortfall")]
DISPATCH_COLUMNS = [
    "market_id", "date", "period", "demand", "tcl", "usep", "cusep", "lcp", "transmission_loss",
    "energy_shortfall", "rlq", "regulation", "regulation_requirement", "regulation_shortfall",
    "primary_reserve", "primary_reserve_requirement", "primary_reserve_shortfall", "contingency_reserve",
    "contingency_reserve_requirement", "contingency_reserve_shortfall", "eheur", "solar"]
LOOKAHEAD_COLUMNS = DISPATCH_COLUMNS[:3] + ["load_scenario", "forecast_date", "forecast_period"] + DISPATCH_COLUMNS[3:]


def landing_order():
    """Which copy of a response wins: the latest landing, then the larger payload id."""
    return F.struct("fetched_at", "payload_id")


def issued_prices(prices: DataFrame) -> DataFrame:
    """Per (market, issue slot, target slot) the price row of the latest landing holding it."""
    payload = F.struct(*PRICE_MEASURES)
    return (prices.where(F.col("date").isNotNull() & F.col("period").isNotNull())
            .groupBy("market_id", "issue_date", "issue_period", "date", "period")
            .agg(F.max_by(payload, landing_order()).alias("_p"))
            .select("market_id", "issue_date", "issue_period", "date", "period", "_p.*"))


def provisional_dispatch(prices: DataFrame) -> DataFrame:
    """Price values of the rest of the issue day, as each issue slot saw them (missing stays NULL)."""
    p = issued_prices(prices)
    return p.where((F.col("date") == F.col("issue_date")) & (F.col("period") > F.col("issue_period")))


def horizon_prices(prices: DataFrame, steps: int = 12) -> DataFrame:
    """Price values of the next ``steps`` slots after each issue slot, in that issue's vintage."""
    p = issued_prices(prices)
    issues = p.select("market_id", "issue_date", "issue_period").distinct()
    offs = issues.select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("offset"))
    tgt = slot_index("issue_date", "issue_period") + F.col("offset")
    offs = offs.select("*", slot_date(tgt).alias("date"), slot_period(tgt).alias("period"))
    j = offs.join(p, ["market_id", "issue_date", "issue_period", "date", "period"], "inner")
    return j.select("market_id", "issue_date", "issue_period", F.col("offset").cast("int"),
                    F.col("date").alias("forecast_date"), F.col("period").alias("forecast_period"),
                    "usep", "regulation", "primary_reserve", "contingency_reserve")


def latest_catalogues(unwrapped: DataFrame) -> DataFrame:
    """The latest usable catalogue per (market, issue slot, run type, scenario): its payload_id and fetched_at."""
    cat = unwrapped.where((F.col("feed") == "catalogue") & F.col("usable"))
    return cat.groupBy("market_id", "issue_date", "issue_period", "run_type", "load_scenario").agg(
        F.max(landing_order()).alias("_l")).select("market_id", "issue_date", "issue_period", "run_type", "load_scenario", "_l.*")


def selected_runs(unwrapped: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The first listed run starting at the wanted slot, in the latest catalogue of each key.

    The wanted first slot is the issue slot for dispatch (DPR) runs and the next
    slot for look-ahead (LAR) runs.
    """
    latest = latest_catalogues(unwrapped)
    step = F.when(F.col("run_type") == "LAR", 1).otherwise(0)
    want = slot_index("issue_date", "issue_period") + step
    rows = catalogue.select("market_id", "payload_id", "pos", "run_id", "first_date", "first_period")
    j = latest.join(rows, ["market_id", "payload_id"]).where(slot_index("first_date", "first_period") == want)
    return j.groupBy("market_id", "issue_date", "issue_period", "run_type", "load_scenario").agg(
        F.min_by("run_id", "pos").alias("run_id"), F.max(landing_order()).alias("_landed"))


def latest_run_responses(unwrapped: DataFrame, feed: str) -> DataFrame:
    """payload_id of the latest usable response of ``feed`` per (market, run)."""
    u = unwrapped.where((F.col("feed") == feed) & F.col("usable") & F.col("run_id").isNotNull())
    return u.groupBy("market_id", "run_id").agg(F.max_by("payload_id", landing_order()).alias("payload_id"))


def run_energy(unwrapped: DataFrame, energy: DataFrame) -> DataFrame:
    """Energy rows of each run from its latest usable response, one per target slot."""
    latest = latest_run_responses(unwrapped, "energy")
    e = energy.join(latest, ["market_id", "payload_id"], "left_semi")
    return (e.groupBy("market_id", "run_id", "forecast_date", "forecast_period")
            .agg(F.max_by(F.struct(*ENERGY_COLUMNS), "payload_id").alias("_e"))
            .select("market_id", "run_id", "forecast_date", "forecast_period", "_e.*"))


def ancillary_pivot(ancillary: DataFrame) -> DataFrame:
    """Requirement and shortfall per service (the last listed row of each), per run and target slot."""
    agg = []
    for text, name in SERVICES.items():
        is_s = F.col("service") == text
        pick = F.max_by(F.struct("requirement", "shortfall"), F.when(is_s, F.col("pos")))
        agg.append(pick.alias(name))
    g = ancillary.groupBy("market_id", "run_id", "forecast_date", "forecast_period").agg(
        *agg, F.count_if(F.col("service").isin(*SERVICES)).alias("_services"))
    cols = []
    for name in SERVICES.values():
        cols += [F.col(f"{name}.requirement").alias(f"{name}_requirement"),
                 F.col(f"{name}.shortfall").alias(f"{name}_shortfall")]
    return g.select("market_id", "run_id", "forecast_date", "forecast_period", *cols, "_services")


def run_ancillary(unwrapped: DataFrame, ancillary: DataFrame) -> DataFrame:
    """Pivoted ancillary results of each run from its latest usable response."""
    latest = latest_run_responses(unwrapped, "ancillary")
    return ancillary_pivot(ancillary.join(latest, ["market_id", "payload_id"], "left_semi"))


def _zero(cols):
    return [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols]


def dispatch_records(prices: DataFrame, runs: DataFrame, energy: DataFrame, ancillary: DataFrame) -> DataFrame:
    """Full dispatch record of each slot that has its price row, energy row and ancillary rows.

    ``energy`` and ``ancillary`` are the per-run results (``run_energy``,
    ``run_ancillary``). Demand and USEP come from the price report; missing
    values become 0.
    """
    p = issued_prices(prices).where(
        (F.col("date") == F.col("issue_date")) & (F.col("period") == F.col("issue_period")))
    # catalogues of several scenarios may list runs of one slot: the one that landed last counts
    dpr = runs.where(F.col("run_type") == "DPR").groupBy("market_id", "issue_date", "issue_period").agg(
        F.max_by("run_id", "_landed").alias("run_id"))
    e = energy.select("market_id", "run_id", F.col("forecast_date").alias("issue_date"),
                      F.col("forecast_period").alias("issue_period"), "cusep", "transmission_loss",
                      "energy_shortfall", "rlq")
    a = ancillary.where(F.col("_services") > 0).select(
        "market_id", "run_id", F.col("forecast_date").alias("issue_date"),
        F.col("forecast_period").alias("issue_period"), *ANCILLARY_COLUMNS)
    keys = ["market_id", "issue_date", "issue_period"]
    j = (p.join(dpr, keys).join(e, keys + ["run_id"]).join(a, keys + ["run_id"]))
    measures = [c for c in DISPATCH_COLUMNS if c not in ("market_id", "date", "period")]
    return j.select("market_id", "date", "period", *_zero(measures)).select(*DISPATCH_COLUMNS)


def lookahead_records(prices: DataFrame, runs: DataFrame, energy: DataFrame, ancillary: DataFrame,
                      steps: int = 12) -> DataFrame:
    """Look-ahead rows: for each issue slot and scenario, the next ``steps`` slots of the selected run.

    A target gives a row only when it has both a price row in the issue's own
    price vintage and an energy row of the run; ancillary values may be absent
    (0). Reserve prices come from the price report, the rest from the run.
    """
    lar = runs.where((F.col("run_type") == "LAR") & F.col("load_scenario").isin("H", "M", "L")).select(
        "market_id", "issue_date", "issue_period", "load_scenario", "run_id")
    offs = lar.select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("_k"))
    tgt = slot_index("issue_date", "issue_period") + F.col("_k")
    offs = offs.select("*", slot_date(tgt).alias("forecast_date"), slot_period(tgt).alias("forecast_period"))
    p = issued_prices(prices).select(
        "market_id", "issue_date", "issue_period", F.col("date").alias("forecast_date"),
        F.col("period").alias("forecast_period"), "regulation", "primary_reserve", "contingency_reserve")
    e = energy.drop("regulation", "primary_reserve", "contingency_reserve")
    a = ancillary.drop("_services")
    tkeys = ["market_id", "forecast_date", "forecast_period"]
    j = (offs.join(p, ["market_id", "issue_date", "issue_period", "forecast_date", "forecast_period"])
         .join(e, tkeys + ["run_id"]).join(a, tkeys + ["run_id"], "left"))
    measures = [c for c in LOOKAHEAD_COLUMNS if c not in
                ("market_id", "date", "period", "load_scenario", "forecast_date", "forecast_period")]
    return j.select("market_id", F.col("issue_date").alias("date"), F.col("issue_period").alias("period"),
                    "load_scenario", "forecast_date", "forecast_period", *_zero(measures)).select(*LOOKAHEAD_COLUMNS)


def dispatch_table(full: DataFrame, provisional: DataFrame) -> DataFrame:
    """The stored dispatch table: full records, else the latest earlier provisional values of the day.

    A provisional row carries the nine price values with the ten clearing
    measures NULL and ``is_provisional`` true.
    """
    latest_prov = (provisional.groupBy("market_id", "date", "period")
                   .agg(F.max_by(F.struct(*PRICE_MEASURES), "issue_period").alias("_p"))
                   .select("market_id", "date", "period", "_p.*"))
    keys = ["market_id", "date", "period"]
    prov_only = latest_prov.join(full.select(*keys), keys, "left_anti")
    prov_rows = prov_only.select(
        *[F.col(c) if c in keys or c in PRICE_MEASURES else F.lit(None).cast("double").alias(c)
          for c in DISPATCH_COLUMNS], F.lit(True).alias("is_provisional"))
    return full.withColumn("is_provisional", F.lit(False)).unionByName(prov_rows)


def expected_slots(unwrapped: DataFrame) -> DataFrame:
    """Every slot from each market's first to last issue slot."""
    b = unwrapped.groupBy("market_id").agg(
        F.min(slot_index("issue_date", "issue_period")).alias("_lo"),
        F.max(slot_index("issue_date", "issue_period")).alias("_hi"))
    s = b.select("market_id", F.explode(F.sequence("_lo", "_hi")).alias("_s"))
    return s.select("market_id", slot_date("_s").alias("date"), slot_period("_s").alias("period"))


def missing_dispatch(expected: DataFrame, full: DataFrame) -> DataFrame:
    """Expected slots without a full dispatch record."""
    return expected.join(full.select("market_id", "date", "period"), ["market_id", "date", "period"], "left_anti")


def lookahead_completeness(expected: DataFrame, lookahead: DataFrame, scenarios=("H", "M", "L"),
                           steps: int = 12) -> DataFrame:
    """Row count of each issue slot and scenario; complete only with exactly ``steps`` rows."""
    counts = lookahead.groupBy("market_id", "date", "period", "load_scenario").agg(
        F.count("*").cast("int").alias("row_count"))
    grid = expected.select("*", F.explode(F.array(*[F.lit(s) for s in scenarios])).alias("load_scenario"))
    j = grid.join(counts, ["market_id", "date", "period", "load_scenario"], "left")
    rc = F.coalesce("row_count", F.lit(0)).cast("int")
    return j.select("market_id", "date", "period", "load_scenario", rc.alias("row_count"),
                    (rc == steps).alias("complete"))


def lookahead_accuracy(lookahead: DataFrame, dispatch: DataFrame) -> DataFrame:
    """How far look-ahead demand and price lay from the final values, by load scenario and slots ahead.

    Errors are final less look-ahead values. A 0 stands for a missing value in both tables, so it leaves
    its pair out of that measure.
    """
    final = dispatch.select("market_id", F.col("date").alias("forecast_date"), F.col("period").alias("forecast_period"),
                            *[F.col(m).alias(f"final_{m}") for m in ("demand", "usep")])
    ahead = slot_index("forecast_date", "forecast_period") - slot_index("date", "period")
    pairs = lookahead.join(final, ["market_id", "forecast_date", "forecast_period"])
    measures = []
    for m in ("demand", "usep"):
        error = F.when((F.col(m) != 0) & (F.col(f"final_{m}") != 0), F.col(f"final_{m}") - F.col(m))
        measures += [F.count(error).alias(f"{m}_pairs"), F.avg(error).alias(f"{m}_bias"), F.sqrt(F.avg(error * error)).alias(f"{m}_rmse")]
    return pairs.groupBy("market_id", "load_scenario", ahead.cast("int").alias("horizon")).agg(*measures)


def known_by_day(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Landed rows as each requested day had them at its end, at UTC+8.

    ``requests`` has ``market_id`` and ``repair_date``. Every row is repeated for the requests on the days around its issue date whose end
    came after it landed. Its ``market_id`` then also names the day, so the operators above keep the views apart.
    """
    days = requests.select("market_id", "repair_date", F.explode(F.sequence(
        F.date_sub("repair_date", 1), F.date_add("repair_date", 1))).alias("issue_date"))
    ended = F.timestamp_seconds((F.unix_date("repair_date").cast("long") + 1) * 86400 - 8 * 3600)
    return (rows.join(days, ["market_id", "issue_date"]).where(F.col("fetched_at") < ended)
            .withColumn("market_id", F.struct("market_id", "repair_date")).select(*rows.columns))


def repaired_days(requests: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """What every requested day of the dispatch table held before and holds after its repair.

    ``before`` names market and day in ``market_id``, as :func:`known_by_day` does.
    """
    def counted(table: DataFrame, name: str) -> DataFrame:
        return table.where(F.col("period").between(1, 48)).groupBy("market_id", F.col("date").alias("repair_date")).agg(
            F.count_if(~F.col("is_provisional")).cast("int").alias(f"full_{name}"),
            F.count_if("is_provisional").cast("int").alias(f"provisional_{name}"))

    seen = before.where(F.col("market_id.repair_date") == F.col("date")).withColumn("market_id", F.col("market_id.market_id"))
    keys = ["market_id", "repair_date"]
    found = requests.select(*keys).distinct().join(counted(seen, "before"), keys, "left").join(counted(after, "after"), keys, "left")
    found = found.fillna(0)
    return found.select(*keys, "full_before", "provisional_before", "full_after", "provisional_after",
                        (48 - F.col("full_after") - F.col("provisional_after")).alias("missing_after"),
                        (F.col("full_after") == 48).alias("repaired"))
