"""Why a section's measures differ from the same measures over its whole feed.

Each section keeps the rows that pass its conditions, one after another: device
type, game, status, patron, lookup (joins drop rows without a match and repeat rows
with several), zone name, last name and play count.  A row that fails one condition
counts up to it and no further.  So every feed is read once: its rows carry, for each
section, the number of the last condition they pass, and are summed by it.  A
measure after a condition is the sum over all rows that came at least that far.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitboss.functions.columns import gaming_day, in_values, not_in_values, passes_name_test
from pitboss.operators.joins import broadcast_if_bounded, device_zone_links, patron_links
from pitboss.plans import sections as S
from pitboss.sources.tables import FloorSources

#: Conditions in the order in which they apply; a row's ``passed`` counts along this list.
CONDITIONS = ("device_type", "game", "status", "patron", "lookup", "zone", "name", "play_count")
LOOKUP = CONDITIONS.index("lookup") + 1
KEYS = ("property", "gamingday")
GAP_COLUMNS = [f"by_{name}" for name in CONDITIONS]

Sums = Callable[[str], Column]


@dataclass(frozen=True)
class Section:
    """A section's conditions, the times a row counts once looked up and once tested, and its measures.

    Measures are formulas over sums of the feed's columns, by the name they have in the report.
    """

    tests: Mapping[str, Column]
    measures: Mapping[str, Callable[[Sums], Column]]
    found: Column | None = None
    tested: Column | None = None

    def passed(self) -> Column:
        """How many of ``CONDITIONS`` a row passes before the first that it fails; a NULL test fails."""
        out = None
        for k, name in enumerate(CONDITIONS):
            if name in self.tests:
                fails = ~F.coalesce(self.tests[name], F.lit(False))
                out = F.when(fails, k) if out is None else out.when(fails, k)
        return F.lit(len(CONDITIONS)) if out is None else out.otherwise(len(CONDITIONS))


def _explained(rows: DataFrame, sections: Mapping[str, Section], values: Sequence[str], once: Sequence[str] = ()) -> DataFrame:
    """The measures of ``sections`` over ``rows`` (KEYS, ``values`` and the columns that conditions look at).

    ``once`` names a column of which each distinct value counts once, as ``trips``.
    """
    one = F.lit(1).cast("long")
    entries = F.array(*[F.struct(F.lit(name).alias("section"), s.passed().cast("int").alias("passed"),
                                 F.coalesce(s.found if s.found is not None else one, F.lit(0)).alias("found"),
                                 F.coalesce(s.tested if s.tested is not None else one, F.lit(0)).alias("tested"))
                        for name, s in sections.items()])
    graded = rows.select(*KEYS, *values, *once, F.inline(entries))
    if once:
        furthest = Window.partitionBy(*KEYS, "section", *once).orderBy(F.desc("passed"))
        first = (F.row_number().over(furthest) == 1) & F.col(once[0]).isNotNull()
        graded, values = graded.withColumn("trips", first.cast("long")), [*values, "trips"]
    times = {"": one, "_found": F.col("found"), "_tested": F.col("tested")}
    sums = (graded.groupBy(*KEYS, "section", "passed")
            .agg(*[F.sum(F.col(v) * (one if v == "trips" else n.cast("int"))).alias(v + kind) for v in values for kind, n in times.items()]))

    def after(name: str, step: int) -> Sums:
        """Sums of the section's rows that passed the first ``step`` conditions."""
        kind = "" if step < LOOKUP else "_found" if step == LOOKUP else "_tested"
        kept = (F.col("section") == name) & (F.col("passed") >= step)
        return lambda value: F.sum(F.when(kept, F.col(value + kind)))

    columns, out = [], []
    for name, section in sections.items():
        steps = [0] + [k + 1 for k, c in enumerate(CONDITIONS) if c in section.tests]
        for measure, formula in section.measures.items():
            columns += [F.coalesce(formula(after(name, step)), F.lit(0)).cast(S.MONEY_OUT).alias(f"{measure}_{step}") for step in steps]
            gaps = {CONDITIONS[b - 1]: F.col(f"{measure}_{b}") - F.col(f"{measure}_{a}") for a, b in zip(steps, steps[1:])}
            out.append(F.struct(
                F.lit(name).alias("section"), F.lit(measure).alias("measure"), F.col(f"{measure}_0").cast("double").alias("feed_value"),
                F.col(f"{measure}_{steps[-1]}").cast("double").alias("section_value"),
                *[gaps.get(c, F.lit(None)).cast("double").alias(f"by_{c}") for c in CONDITIONS]))
    return sums.groupBy(*KEYS).agg(*columns).select(*KEYS, F.inline(F.array(*out)))


def _meters(src: FloorSources) -> DataFrame:
    links = broadcast_if_bounded(device_zone_links(src.device, src.gaming_zone, src.rules), src.device_rows)
    money = ["coin_in", "coin_out", "jackpot", "est_cash_drop"]
    rows = (src.device_day.join(links, "device_id", "left").withColumn("gamingday", gaming_day())
            .select(*KEYS, *money, F.col("asset_num").isNotNull().cast("long").alias("units"), "play_count", "zone_links", "slot_links", "hybrid_links"))

    def win(s: Sums) -> Column:
        return s("coin_in") - s("coin_out") - s("jackpot")

    def section(links: str, plays: Column, measures: Mapping[str, Callable[[Sums], Column]]) -> Section:
        return Section({"lookup": F.col("zone_links") > 0, "zone": F.col(links) > 0, "play_count": plays}, measures, F.col("zone_links"), F.col(links))

    return _explained(rows, {
        "slot_floor_daily": section("slot_links", F.col("play_count") >= 0, {
            "slotunits": lambda s: s("units"), "propslotci": lambda s: s("coin_in"), "propslotgrosswin": win,
            "propslotestcashdrop": lambda s: s("est_cash_drop")}),
        "hybrid_floor_daily": section("hybrid_links", F.col("play_count") > 0, {
            "hybridunits": lambda s: s("units"), "prophybridestcashdrop": lambda s: s("est_cash_drop"), "prophybridwin": win}),
    }, [*money, "units"])


def _sessions(src: FloorSources) -> DataFrame:
    """Rated play.  Sessions are first summed by patron and all that the conditions look at."""
    r = src.rules
    zones = broadcast_if_bounded(device_zone_links(src.device, src.gaming_zone, r), src.device_rows)
    names = broadcast_if_bounded(patron_links(src.patron, r), src.patron_rows)
    sums = ["seconds", "cash_buy_in", "total_buy_in", "walk_with"]
    looked_at = {
        "machine": in_values("device_type", r.slot_device_types), "table": in_values("device_type", r.table_device_types),
        "rated": in_values("device_type", r.rated_device_types), "plays": not_in_values("game_id", [r.poker_game]),
        "closed": F.col("status") == F.lit(r.closed_status)}
    rows = (src.rating.join(zones, "device_id", "left").withColumn("gamingday", gaming_day())
            .groupBy(*KEYS, "patron_id", *[c.alias(name) for name, c in looked_at.items()], "zone_links", "slot_links", "hybrid_links")
            .agg(*[F.sum(c).alias(c) for c in sums]).join(names, "patron_id", "left"))
    carded = F.col("patron_id") != F.lit(r.house_patron)

    def measures(trips: str, seconds: str, win: str, cash: str | None = None) -> dict[str, Callable[[Sums], Column]]:
        out = {trips: lambda s: s("trips"), seconds: lambda s: s("seconds"), win: lambda s: s("total_buy_in") - s("walk_with")}
        return out | ({cash: lambda s: s("cash_buy_in")} if cash else {})

    def machines(links: str, *names: str) -> Section:
        return Section({"device_type": F.col("machine"), "status": F.col("closed"), "patron": carded, "lookup": F.col("zone_links") > 0,
                        "zone": F.col(links) > 0}, measures(*names), F.col("zone_links"), F.col(links))

    def named(tests: Mapping[str, Column], *names: str) -> Section:
        return Section({**tests, "status": F.col("closed"), "lookup": F.col("patron_links") > 0, "name": F.col("name_links") > 0},
                       measures(*names), F.col("patron_links"), F.col("name_links"))

    return _explained(rows, {
        "carded_slot_daily": machines("slot_links", "cardedslottrips", "cardedslotsec", "cardedslotgrosswin", "cardedslotci"),
        "carded_hybrid_daily": machines("hybrid_links", "cardedhybridtrips", "cardedhybridsec", "cardedhybridwin", "cardedhybridcashdrop"),
        "carded_table_daily": named({"device_type": F.col("table"), "game": F.col("plays")},
                                    "cardedtabletrips", "cardedtablesec", "cardedtablegrosswin", "cardedtabledrop"),
        "carded_total_daily": named({"device_type": F.col("rated"), "patron": carded}, "cardedtotaltrips", "cardedtotalsec", "cardedtotalgrosswin"),
    }, sums, ["patron_id"])


def _ledger(src: FloorSources) -> DataFrame:
    poker = src.rules.poker_game
    columns = list(S.LEDGER_COLUMNS[:14])
    rows = src.table_shift.select("property", gaming_day().alias("gamingday"), *columns, "game_id",
                                  (F.col("other_drop") + F.col("other_drop_adj")).alias("other"))
    return _explained(rows, {
        "table_games_daily": Section({"game": not_in_values("game_id", [poker])}, {
            "proptabledrop": lambda s: S.ledger_win(s)[0], "proptablegrosswin": lambda s: S.ledger_win(s)[1], "tablempl": lambda s: s("other")}),
        "poker_daily": Section({"game": F.col("game_id") == F.lit(poker)}, {"proppokerwin": lambda s: S.ledger_win(s)[1]}),
    }, [*columns, "other"])


def _signups(src: FloorSources) -> DataFrame:
    rows = src.signup.select("property", F.col("signup_date").alias("gamingday"), "last_name", F.col("patron_id").isNotNull().cast("long").alias("members"))
    name = passes_name_test("last_name", src.rules.placeholder_prefixes)
    return _explained(rows, {"signups_daily": Section({"name": name}, {"newsignups": lambda s: s("members")})}, ["members"])


def _free_play(src: FloorSources) -> DataFrame:
    """Free play has no conditions, so both values are the section's."""
    values = [F.struct(F.lit("free_play_daily").alias("section"), F.lit(m).alias("measure"), F.coalesce(m, F.lit(0.0)).alias("feed_value"),
                       F.coalesce(m, F.lit(0.0)).alias("section_value"), *[F.lit(None).cast("double").alias(c) for c in GAP_COLUMNS])
              for m in ("allfspused", "eprused")]
    return S.free_play_daily(src).select(*KEYS, F.inline(F.array(*values)))


def section_reconciliation(src: FloorSources) -> DataFrame:
    """Each report measure per property and day beside its value over the whole feed, with the gap by condition.

    ``by_`` columns are NULL for conditions that the section lacks; the others add up to
    ``section_value - feed_value``.  A measure without rows, or NULL, counts as 0.
    """
    src = src.with_dimension_bounds()
    parts = [_meters(src), _sessions(src), _free_play(src), _ledger(src), _signups(src)]
    return reduce(DataFrame.unionByName, parts).select("section", "measure", *KEYS, "feed_value", "section_value", *GAP_COLUMNS)
