"""Business constants of the floor report.

These values decide which rows each section keeps.  Text codes are compared
exactly as stored: case and trailing spaces are significant.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Zone names that mark a hybrid (electronic table) area of the floor.
HYBRID_ZONES = ("ZONE W", "WT")

# Device types of rated sessions: 1 and 2 are slot machines, 3 is a table game.
SLOT_DEVICE_TYPES = (1, 2)
TABLE_DEVICE_TYPES = (3,)
RATED_DEVICE_TYPES = (1, 2, 3)

# Only finished sessions are reported.
CLOSED_STATUS = "CLOSED"

# Patron 0 is the house placeholder for uncarded play.
HOUSE_PATRON = 0

# The poker game code, in rated sessions and in the table ledger.
POKER_GAME = "5023"

# Last names that start with these words are refusal or unknown placeholders.
PLACEHOLDER_NAME_PREFIXES = ("Refused", "Unknown")

# Loyalty points per money unit at each loyalty site; other sites have no rate.
SITE_POINT_RATES = {"43": 800, "56": 400, "58": 200, "197": 300}


@dataclass(frozen=True)
class FloorRules:
    """Constants that a property group may override, with the standard defaults."""

    hybrid_zones: tuple[str, ...] = HYBRID_ZONES
    slot_device_types: tuple[int, ...] = SLOT_DEVICE_TYPES
    table_device_types: tuple[int, ...] = TABLE_DEVICE_TYPES
    rated_device_types: tuple[int, ...] = RATED_DEVICE_TYPES
    closed_status: str = CLOSED_STATUS
    house_patron: int = HOUSE_PATRON
    poker_game: str = POKER_GAME
    placeholder_prefixes: tuple[str, ...] = PLACEHOLDER_NAME_PREFIXES
    site_point_rates: dict[str, int] = field(default_factory=lambda: dict(SITE_POINT_RATES))


DEFAULT_RULES = FloorRules()
