"""Row filters used by the sections.

Each is a plain ``where`` on built-in expressions, so Catalyst pushes the
simple ones (equality, ``IN``, ``startswith``, comparisons) into the Parquet
scan.  NULL follows SQL three-valued logic: it fails a test and its negation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboss.functions.columns import in_values, not_in_values, passes_name_test
from pitboss.functions.rules import DEFAULT_RULES, FloorRules


def project_columns(df: DataFrame, mapping: Mapping[str, str | Column] | None = None) -> DataFrame:
    """Select and alias columns or expressions; ``None`` passes all columns through."""
    if mapping is None:
        return df.select("*")
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def closed_carded(status: str = "status", patron: str = "patron_id",
                  rules: FloorRules = DEFAULT_RULES) -> Column:
    """Finished session of a carded patron: status exactly CLOSED and patron not the house."""
    return (F.col(status) == F.lit(rules.closed_status)) & (F.col(patron) != F.lit(rules.house_patron))


def filter_closed_carded(df: DataFrame, rules: FloorRules = DEFAULT_RULES) -> DataFrame:
    return df.where(closed_carded(rules=rules))


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    return df.where(in_values(col, values))


def filter_not_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    return df.where(not_in_values(col, values))


def exclude_prefixes(df: DataFrame, col: str,
                     prefixes: Iterable[str] = DEFAULT_RULES.placeholder_prefixes) -> DataFrame:
    """Drop rows whose ``col`` is NULL or starts with one of ``prefixes``."""
    return df.where(passes_name_test(col, prefixes))


def exclude_pattern(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """SQL ``col NOT LIKE pattern``; NULL drops.  Without wildcards it is inequality."""
    return df.where(~F.col(col).like(pattern))


def filter_threshold(df: DataFrame, col: str, bound, inclusive: bool = False) -> DataFrame:
    """``col > bound`` or, when inclusive, ``col >= bound``; NULL drops."""
    c = F.col(col)
    return df.where(c >= F.lit(bound) if inclusive else c > F.lit(bound))


def non_hybrid_zones(zone: DataFrame, rules: FloorRules = DEFAULT_RULES) -> DataFrame:
    """Zones with a name that is not a hybrid zone name (exact text; NULL name drops)."""
    return filter_not_in(zone, "zone_name", rules.hybrid_zones)


def named_patrons(patron: DataFrame, rules: FloorRules = DEFAULT_RULES) -> DataFrame:
    """Patrons whose last name is a real name, not a refusal or unknown placeholder."""
    return exclude_prefixes(patron, "last_name", rules.placeholder_prefixes)


def played_device_days(device_day: DataFrame) -> DataFrame:
    """Machine-day meter rows with at least one play."""
    return filter_threshold(device_day, "play_count", 0)


def closed_carded_machine_ratings(rating: DataFrame, rules: FloorRules = DEFAULT_RULES) -> DataFrame:
    """Closed, carded sessions on slot machines outside the poker game (NULL game drops)."""
    return (rating
            .where(closed_carded(rules=rules))
            .where(in_values("device_type", rules.slot_device_types))
            .where(not_in_values("game_id", [rules.poker_game])))
