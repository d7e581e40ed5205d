"""The nine report sections and the slot floor spine.

Every section returns its keys, ``(property, gamingday)`` or ``(gamingday)``
when pooled across properties, plus its measures, one row per key that has
at least one kept row.  Measures are not zero-filled here.

Sections that read the same feed share one aggregation with conditional
sums, so each feed is scanned once per report:

* ``device_day``: slot floor (the spine) and hybrid floor;
* ``rating`` on machines: carded slot and carded hybrid;
* ``rating`` with patron names: carded table and carded total;
* ``table_shift``: table games and poker.

Distinct patron counts are computed in two explicit steps: sessions are
first summed per key and patron (partial aggregation happens before the
shuffle, so the house patron's many sessions collapse early), and the
second step counts patron rows.  Dimension joins use one-row-per-id
multiplicity tables (see :mod:`pitboss.operators.joins`), which keeps the
results equal to joining every repeated dimension row.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitboss.functions.columns import gaming_day, in_values, passes_name_test, rate_multiplier
from pitboss.operators.joins import broadcast_if_bounded, device_zone_classes, named_patron_counts
from pitboss.sources.tables import FloorSources

MONEY_OUT = "decimal(38,2)"
COUNT_OUT = "bigint"
RATIO_OUT = "double"

LEDGER_COLUMNS = (
    "posted_drop", "audit_adj", "marker", "marker_adj", "closer", "closer_adj",
    "opener", "opener_adj", "credit", "credit_adj", "fill", "fill_adj",
    "jackpot", "jackpot_adj", "other_drop", "other_drop_adj",
)


def section_keys(pooled: bool) -> list[str]:
    return ["gamingday"] if pooled else ["property", "gamingday"]


def _weighted(cond: Column, value: Column, weight: str) -> Column:
    """Σ value·weight over rows meeting ``cond``; NULL values add nothing."""
    return F.sum(F.when(cond, value * F.col(weight).cast("int")))


# ---------------------------------------------------------------------------
# Machine floor: device_day -> slot floor (spine) and hybrid floor
# ---------------------------------------------------------------------------

def machine_floor_measures(src: FloorSources, keys: Sequence[str]) -> DataFrame:
    """Slot and hybrid meter sums per key from one pass over ``device_day``.

    Slot rows have ``play_count >= 0`` (idle machines count) on a device in
    a named non-hybrid zone; hybrid rows have ``play_count > 0`` in a hybrid
    zone.  ``*_rows`` tell whether a key has any kept row for that section.
    """
    meters = src.device_day.select("property", "year", "month", "day", "device_id", "asset_num",
                                   "play_count", "coin_in", "coin_out", "jackpot", "est_cash_drop")
    classes = broadcast_if_bounded(device_zone_classes(src.device, src.gaming_zone, src.rules),
                                   src.device_rows)
    rows = meters.join(classes, "device_id").withColumn("gamingday", gaming_day())
    slot = (F.col("play_count") >= 0) & (F.col("slot_links") > 0)
    hyb = (F.col("play_count") > 0) & (F.col("hybrid_links") > 0)
    aggs = []
    for tag, cond, w in (("slot", slot, "slot_links"), ("hyb", hyb, "hybrid_links")):
        aggs += [
            F.sum(F.when(cond, F.col(w))).alias(f"{tag}_rows"),
            F.sum(F.when(cond & F.col("asset_num").isNotNull(), F.col(w))).alias(f"{tag}_units"),
            _weighted(cond, F.col("coin_in"), w).alias(f"{tag}_ci"),
            _weighted(cond, F.col("coin_out"), w).alias(f"{tag}_co"),
            _weighted(cond, F.col("jackpot"), w).alias(f"{tag}_jp"),
            _weighted(cond, F.col("est_cash_drop"), w).alias(f"{tag}_ecd"),
        ]
    return rows.groupBy(*keys).agg(*aggs)


_HYB_SUMS = ("hyb_rows", "hyb_units", "hyb_ci", "hyb_co", "hyb_jp", "hyb_ecd")


def spine_with_pooled_hybrid(src: FloorSources) -> DataFrame:
    """The slot spine carrying the all-property hybrid floor of its day, from one pass.

    Hybrid floor measures are plain sums and counts, so the all-property
    value of a day is the sum of the per-property ones; a window over the
    per-property aggregation (a few rows per day) adds them up without a
    second scan of the machine meters.  NULL days carry NULL, as a join on
    the day would never match them.
    """
    keys = section_keys(False)
    m = machine_floor_measures(src, keys)
    day = Window.partitionBy("gamingday")
    pooled = m.select(*keys, "slot_rows", "slot_units", "slot_ci", "slot_co", "slot_jp", "slot_ecd",
                      *[F.sum(c).over(day).alias(c) for c in _HYB_SUMS])
    matched = (F.col("hyb_rows") > 0) & F.col("gamingday").isNotNull()
    return pooled.where(F.col("slot_rows") > 0).select(
        *keys, *_slot_floor_cols(), *_gated(matched, _hybrid_cols()))


def _slot_floor_cols() -> list[Column]:
    return [
        F.coalesce(F.col("slot_units"), F.lit(0)).cast(COUNT_OUT).alias("slotunits"),
        F.col("slot_ci").cast(MONEY_OUT).alias("propslotci"),
        (F.col("slot_ci") - F.col("slot_co") - F.col("slot_jp")).cast(MONEY_OUT).alias("propslotgrosswin"),
        F.col("slot_ecd").cast(MONEY_OUT).alias("propslotestcashdrop"),
    ]


def _hybrid_cols() -> dict[str, Column]:
    return {
        "hybridunits": F.coalesce(F.col("hyb_units"), F.lit(0)).cast(COUNT_OUT),
        "prophybridestcashdrop": F.col("hyb_ecd").cast(MONEY_OUT),
        "prophybridwin": (F.col("hyb_ci") - F.col("hyb_co") - F.col("hyb_jp")).cast(MONEY_OUT),
    }


def _slot_floor_from(measures: DataFrame, keys: Sequence[str]) -> DataFrame:
    return measures.where(F.col("slot_rows") > 0).select(*keys, *_slot_floor_cols())


def _hybrid_floor_from(measures: DataFrame, keys: Sequence[str]) -> DataFrame:
    return measures.where(F.col("hyb_rows") > 0).select(
        *keys, *[c.alias(name) for name, c in _hybrid_cols().items()])


def slot_floor_daily(src: FloorSources) -> DataFrame:
    """Whole-floor slot meters per property and gaming day; the report's spine.

    ``slotunits`` counts rows with an asset number (not distinct);
    ``propslotgrosswin`` is Σcoin_in − Σcoin_out − Σjackpot.  The money
    measures may be NULL.
    """
    keys = section_keys(False)
    return _slot_floor_from(machine_floor_measures(src, keys), keys)


def hybrid_floor_daily(src: FloorSources, pooled: bool = False) -> DataFrame:
    """Whole-floor meters of played machines in hybrid zones."""
    keys = section_keys(pooled)
    return _hybrid_floor_from(machine_floor_measures(src, keys), keys)


# ---------------------------------------------------------------------------
# Rated play: rating -> carded slot, carded hybrid, carded table, carded total
# ---------------------------------------------------------------------------

_SLOT_OUT = ["cardedslottrips", "cardedslotsec", "cardedslotci", "cardedslotgrosswin"]
_HYB_OUT = ["cardedhybridtrips", "cardedhybridsec", "cardedhybridcashdrop", "cardedhybridwin"]
_TABLE_OUT = ["cardedtabletrips", "cardedtablesec", "cardedtabledrop", "cardedtablegrosswin"]
_TOTAL_OUT = ["cardedtotaltrips", "cardedtotalsec", "cardedtotalgrosswin"]

_CARDED = {
    "carded_slot_daily": ("slot", _SLOT_OUT),
    "carded_hybrid_daily": ("hyb", _HYB_OUT),
    "carded_table_daily": ("tbl", _TABLE_OUT),
    "carded_total_daily": ("tot", _TOTAL_OUT),
}


def _session_sums(prefix: str, weight: Column) -> list[Column]:
    """Per-patron sums of one section; ``weight`` is NULL on rows the section does not keep."""
    return [
        F.sum(weight).alias(f"{prefix}_rows"),
        F.sum(F.col("seconds") * weight).alias(f"{prefix}_sec"),
        F.sum(F.col("cash_buy_in") * weight).alias(f"{prefix}_cash"),
        F.sum(F.col("total_buy_in") * weight).alias(f"{prefix}_buy"),
        F.sum(F.col("walk_with") * weight).alias(f"{prefix}_walk"),
    ]


def _session_rollup(prefix: str, present: Column, weight: Column, out: Sequence[str]) -> list[Column]:
    """Second step of a carded section: patrons, seconds, cash and win per key."""
    def wsum(name: str) -> Column:
        return F.sum(F.when(present, F.col(f"{prefix}_{name}") * weight))

    trips, sec = out[0], out[1]
    cols = [F.count(F.when(present, 1)).cast(COUNT_OUT).alias(trips),
            wsum("sec").cast(COUNT_OUT).alias(sec)]
    if len(out) == 4:
        cols.append(wsum("cash").cast(MONEY_OUT).alias(out[2]))
    cols.append((wsum("buy") - wsum("walk")).cast(MONEY_OUT).alias(out[-1]))
    return cols


def _rated_sessions(src: FloorSources, prefixes: Collection[str]) -> tuple[DataFrame, dict[str, Column]]:
    """Sessions that any of the sections ``prefixes`` may keep, and the weight of a session in each section.

    Only device types that the wanted sections keep are read, and the zone join
    is left out where no wanted section needs it.
    """
    r = src.rules
    kept_types = {"slot": r.slot_device_types, "hyb": r.slot_device_types, "tbl": r.table_device_types, "tot": r.rated_device_types}
    sessions = (src.rating
                .where((F.col("status") == F.lit(r.closed_status))
                       & in_values("device_type", sorted({t for prefix in prefixes for t in kept_types[prefix]}))
                       & F.col("patron_id").isNotNull())
                .select("property", "year", "month", "day", "patron_id", "device_id", "device_type",
                        "game_id", "seconds", "cash_buy_in", "total_buy_in", "walk_with")
                .withColumn("gamingday", gaming_day()))
    if {"slot", "hyb"} & set(prefixes):
        classes = broadcast_if_bounded(device_zone_classes(src.device, src.gaming_zone, r), src.device_rows)
        sessions = sessions.join(classes, "device_id", "left")
    carded = F.col("patron_id") != F.lit(r.house_patron)
    machine = in_values("device_type", r.slot_device_types) & carded
    table = in_values("device_type", r.table_device_types) & (
        F.col("game_id").isNotNull() & (F.col("game_id") != F.lit(r.poker_game)))
    one = F.lit(1)
    weights = {
        "slot": F.when(machine & (F.col("slot_links") > 0), F.col("slot_links").cast("int")),
        "hyb": F.when(machine & (F.col("hybrid_links") > 0), F.col("hybrid_links").cast("int")),
        "tbl": F.when(table, one),
        "tot": F.when(carded, one),
    }
    return sessions, weights


def rated_play_measures(src: FloorSources, keys: Sequence[str], names: Sequence[str] = tuple(_CARDED)) -> DataFrame:
    """The carded sections ``names`` (all four by default) per key from one pass over ``rating``.

    Kept sessions are closed, on device types 1 to 3, with a patron id:

    * slot and hybrid: device type 1 or 2, patron not the house, weighted by
      the device's non-hybrid or hybrid zone links (a left join to the
      one-row-per-device zone table);
    * table: device type 3, game not NULL and not poker, house patron kept;
    * total: any of the three device types and games, patron not the house.

    Sessions are summed per key and patron first, so the house patron's many
    sessions collapse before any shuffle; the per-patron rows then join the
    table of patrons with real names (table and total need one), and the
    second step counts patron rows as distinct patrons.  ``*_present`` marks
    keys where a section has at least one kept session.

    The name join is left out where no wanted section needs it.
    """
    wanted = {_CARDED[name][0]: _CARDED[name][1] for name in names}
    sessions, weights = _rated_sessions(src, wanted)
    one = F.lit(1)
    per_patron = (sessions.groupBy(*keys, "patron_id")
                  .agg(*[c for prefix in wanted for c in _session_sums(prefix, weights[prefix])]))
    if wanted.keys() & {"tbl", "tot"}:
        named_patrons = broadcast_if_bounded(named_patron_counts(src.patron, src.rules), src.patron_rows)
        per_patron = per_patron.join(named_patrons, "patron_id", "left")
    named = F.col("name_links") > 0
    presence = {
        "slot": F.col("slot_rows") > 0,
        "hyb": F.col("hyb_rows") > 0,
        "tbl": (F.col("tbl_rows") > 0) & named,
        "tot": (F.col("tot_rows") > 0) & named,
    }
    weight = {"slot": one, "hyb": one, "tbl": F.col("name_links"), "tot": F.col("name_links")}
    aggs = []
    for prefix, out in wanted.items():
        aggs.append(F.count(F.when(presence[prefix], 1)).alias(f"{prefix}_present"))
        aggs += _session_rollup(prefix, presence[prefix], weight[prefix], out)
    return per_patron.groupBy(*keys).agg(*aggs)


def _carded_section(src: FloorSources, name: str, pooled: bool) -> DataFrame:
    keys = section_keys(pooled)
    prefix, out = _CARDED[name]
    m = rated_play_measures(src, keys, [name])
    return m.where(F.col(f"{prefix}_present") > 0).select(*keys, *out)


def carded_slot_daily(src: FloorSources, pooled: bool = False) -> DataFrame:
    """Rated slot play: distinct patrons, seconds, cash buy-in and win on non-hybrid machines."""
    return _carded_section(src, "carded_slot_daily", pooled)


#: Shares into which the patrons of a property and day are dealt in :func:`carded_slot_parts`.
PATRON_SHARES = 16


def carded_slot_parts(src: FloorSources) -> DataFrame:
    """Carded slot play of some sessions, in a form that adds up with that of others.

    Sums can be added, distinct counts can't, so the patron ids themselves are
    kept, once each.  There is a row per property, gaming day and share of the
    patrons.  A patron always falls into the same share, which keeps the
    lists short.
    """
    sessions, weights = _rated_sessions(src, ["slot"])
    weight = F.col("slot_weight")
    parts = (sessions.withColumn("slot_weight", weights["slot"]).where(weight.isNotNull())
             .groupBy(*section_keys(False), F.pmod(F.hash("patron_id"), F.lit(PATRON_SHARES)).alias("patron_share"))
             .agg(F.collect_set("patron_id").alias("patrons"), *_session_sums("slot", weight)))
    return parts.select(*section_keys(False), "patron_share", "patrons", F.col("slot_sec").cast(COUNT_OUT).alias("slot_sec"),
                        *[F.col(c).cast(MONEY_OUT).alias(c) for c in ("slot_cash", "slot_buy", "slot_walk")])


def carded_slot_from_parts(parts: DataFrame) -> DataFrame:
    """The rows of :func:`carded_slot_daily` over all sessions behind ``parts``."""
    keys = section_keys(False)
    sums = ("slot_sec", "slot_cash", "slot_buy", "slot_walk")
    shares = parts.groupBy(*keys, "patron_share").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("patrons")))).alias("patrons"), *[F.sum(c).alias(c) for c in sums])
    trips, sec, cash, win = _SLOT_OUT
    return shares.groupBy(*keys).agg(
        F.sum("patrons").cast(COUNT_OUT).alias(trips), F.sum("slot_sec").cast(COUNT_OUT).alias(sec),
        F.sum("slot_cash").cast(MONEY_OUT).alias(cash), (F.sum("slot_buy") - F.sum("slot_walk")).cast(MONEY_OUT).alias(win))


def carded_hybrid_daily(src: FloorSources, pooled: bool = False) -> DataFrame:
    """Rated play on hybrid-zone machines."""
    return _carded_section(src, "carded_hybrid_daily", pooled)


def carded_table_daily(src: FloorSources, pooled: bool = False) -> DataFrame:
    """Rated table play, poker excluded, for patrons with real names."""
    return _carded_section(src, "carded_table_daily", pooled)


def carded_total_daily(src: FloorSources, pooled: bool = False) -> DataFrame:
    """All rated play (slot, hybrid, table, poker) for named, carded patrons."""
    return _carded_section(src, "carded_total_daily", pooled)


# ---------------------------------------------------------------------------
# Promotional play and signups
# ---------------------------------------------------------------------------

def free_play_daily(src: FloorSources, pooled: bool = False) -> DataFrame:
    """Points redeemed, converted to money at the site's rate, plus non-cashable credit.

    ``eprused`` = Σ points/rate; ``allfspused`` = Σ (points/rate + noncashable).
    Sites without a rate add nothing.  Points are scaled to the common
    denominator of all rates and summed as exact integers; the one division
    per group happens at the end, in double precision.
    """
    return free_play_measures(src, section_keys(pooled))


def free_play_measures(src: FloorSources, keys: Sequence[str]) -> DataFrame:
    """The measures of :func:`free_play_daily` by other columns of ``patron_day``."""
    mult, denom = rate_multiplier("site_id", src.rules)
    scaled = F.col("points_used") * mult
    cash = F.col("noncashable_used")
    d = float(denom)
    agg = (src.patron_day
           .withColumn("gamingday", gaming_day())
           .groupBy(*keys)
           .agg(F.sum(scaled).alias("_pts"),
                F.sum(F.when(cash.isNotNull(), scaled)).alias("_pts_c"),
                F.sum(F.when(scaled.isNotNull(), cash)).alias("_cash")))
    return agg.select(
        *keys,
        (F.col("_pts_c").cast(RATIO_OUT) / F.lit(d) + F.col("_cash").cast(RATIO_OUT)).alias("allfspused"),
        (F.col("_pts").cast(RATIO_OUT) / F.lit(d)).alias("eprused"),
    )


def signups_daily(src: FloorSources, pooled: bool = False) -> DataFrame:
    """New enrolments per enrolment date, placeholder names excluded.

    ``newsignups`` counts kept rows with a patron id; repeats count again.
    """
    keys = section_keys(pooled)
    kept = (src.signup
            .where(passes_name_test("last_name", src.rules.placeholder_prefixes))
            .withColumn("gamingday", F.col("signup_date")))
    return kept.groupBy(*keys).agg(F.count("patron_id").cast(COUNT_OUT).alias("newsignups"))


# ---------------------------------------------------------------------------
# Table ledger: table_shift -> table games and poker
# ---------------------------------------------------------------------------

def ledger_win(s) -> tuple[Column, Column]:
    """Drop and win of a table ledger, from ``s(column)``, the sum of each column."""
    drop = s("posted_drop") + s("audit_adj") + s("marker") + s("marker_adj")
    win = ((s("closer") + s("closer_adj")) - (s("opener") + s("opener_adj"))
           + (s("credit") + s("credit_adj")) - (s("fill") + s("fill_adj"))
           + drop - (s("jackpot") + s("jackpot_adj")))
    return drop, win


def ledger_measures(src: FloorSources, keys: Sequence[str]) -> DataFrame:
    """Table-game and poker ledger sums per key from one pass over ``table_shift``.

    Every ledger column is summed separately (an all-NULL column makes the
    drop or win NULL).  ``tablempl`` sums the row-level other drop plus its
    adjustment, skipping rows where either is NULL.
    """
    poker = F.col("game_id") == F.lit(src.rules.poker_game)
    table = F.col("game_id").isNotNull() & (F.col("game_id") != F.lit(src.rules.poker_game))
    aggs = [F.count(F.when(table, 1)).alias("tbl_rows"), F.count(F.when(poker, 1)).alias("pk_rows"),
            F.sum(F.when(table, F.col("other_drop") + F.col("other_drop_adj"))).alias("tbl_mpl")]
    for c in LEDGER_COLUMNS[:14]:
        aggs.append(F.sum(F.when(table, F.col(c))).alias(f"tbl_{c}"))
        aggs.append(F.sum(F.when(poker, F.col(c))).alias(f"pk_{c}"))
    return (src.table_shift
            .withColumn("gamingday", gaming_day())
            .groupBy(*keys).agg(*aggs))


def _table_games_from(m: DataFrame, keys: Sequence[str]) -> DataFrame:
    drop, win = ledger_win(lambda c: F.col(f"tbl_{c}"))
    return m.where(F.col("tbl_rows") > 0).select(
        *keys, drop.cast(MONEY_OUT).alias("proptabledrop"), win.cast(MONEY_OUT).alias("proptablegrosswin"),
        F.col("tbl_mpl").cast(MONEY_OUT).alias("tablempl"))


def _poker_from(m: DataFrame, keys: Sequence[str]) -> DataFrame:
    _, win = ledger_win(lambda c: F.col(f"pk_{c}"))
    return m.where(F.col("pk_rows") > 0).select(*keys, win.cast(MONEY_OUT).alias("proppokerwin"))


def table_games_daily(src: FloorSources, pooled: bool = False) -> DataFrame:
    """Table ledger drop, win and other drop, poker excluded (NULL game in neither)."""
    keys = section_keys(pooled)
    return _table_games_from(ledger_measures(src, keys), keys)


def poker_daily(src: FloorSources, pooled: bool = False) -> DataFrame:
    """Poker table win from the shift ledger (game exactly the poker code)."""
    keys = section_keys(pooled)
    return _poker_from(ledger_measures(src, keys), keys)


# ---------------------------------------------------------------------------
# Section groups: one frame per shared aggregation, for attaching to the spine
# ---------------------------------------------------------------------------

# The nine sections in the order their columns appear in the report.
SECTION_NAMES = (
    "carded_slot_daily", "free_play_daily", "table_games_daily", "carded_table_daily",
    "hybrid_floor_daily", "carded_hybrid_daily", "carded_total_daily", "poker_daily",
    "signups_daily",
)


def _gated(present: Column, cols: dict[str, Column]) -> list[Column]:
    """Section columns that are NULL where the section has no row for the key."""
    return [F.when(present, c).alias(name) for name, c in cols.items()]


def section_groups(src: FloorSources, pooled: bool, names: Sequence[str]) -> list[tuple[DataFrame, list[str]]]:
    """Frames to attach to the spine, each from one aggregation, with the sections they carry.

    Sections computed from the same aggregation travel in one frame, so the
    report joins each feed's result once.  A section's columns are NULL on
    keys where that section has no row.
    """
    keys = section_keys(pooled)
    wanted = set(names)
    groups: list[tuple[DataFrame, list[str]]] = []
    carded = [n for n in _CARDED if n in wanted]
    if carded:
        rated = rated_play_measures(src, keys, carded)
        cols = []
        for name in carded:
            prefix, out = _CARDED[name]
            cols += _gated(F.col(f"{prefix}_present") > 0, {c: F.col(c) for c in out})
        groups.append((rated.select(*keys, *cols), carded))
    if wanted & {"table_games_daily", "poker_daily"}:
        lg = ledger_measures(src, keys)
        cols = []
        if "table_games_daily" in wanted:
            drop, win = ledger_win(lambda c: F.col(f"tbl_{c}"))
            cols += _gated(F.col("tbl_rows") > 0, {"proptabledrop": drop.cast(MONEY_OUT),
                                                    "proptablegrosswin": win.cast(MONEY_OUT),
                                                    "tablempl": F.col("tbl_mpl").cast(MONEY_OUT)})
        if "poker_daily" in wanted:
            _, win = ledger_win(lambda c: F.col(f"pk_{c}"))
            cols += _gated(F.col("pk_rows") > 0, {"proppokerwin": win.cast(MONEY_OUT)})
        groups.append((lg.select(*keys, *cols), sorted(wanted & {"table_games_daily", "poker_daily"})))
    if "hybrid_floor_daily" in wanted:
        groups.append((hybrid_floor_daily(src, pooled=pooled), ["hybrid_floor_daily"]))
    if "free_play_daily" in wanted:
        groups.append((free_play_daily(src, pooled), ["free_play_daily"]))
    if "signups_daily" in wanted:
        groups.append((signups_daily(src, pooled), ["signups_daily"]))
    return groups


def spine_with_hybrid(src: FloorSources) -> DataFrame:
    """The slot floor spine carrying the hybrid floor columns of the same key.

    Both come from one aggregation of ``device_day``; the hybrid columns are
    NULL where the key has no hybrid row, and on NULL keys, which a join
    of the two sections would never match.
    """
    keys = section_keys(False)
    m = machine_floor_measures(src, keys)
    matched = (F.col("hyb_rows") > 0) & F.col("property").isNotNull() & F.col("gamingday").isNotNull()
    return m.where(F.col("slot_rows") > 0).select(*keys, *_slot_floor_cols(), *_gated(matched, _hybrid_cols()))
