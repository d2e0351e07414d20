"""Business rules of the shortfall report, kept as data.

The daily report attributes undespatched units to warehouse areas. Which storage
types make up an area, the order in which areas are searched, which storage types
never count and which bins each delivery type ignores are warehouse policy, not
code, so they live here as a frozen value that every operator takes as a parameter.
``DEFAULT_RULES`` is the warehouse's standing configuration.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Areas in search priority order, each with the storage types that belong to it.
# The search runs backwards from the despatch end of the warehouse to goods-in.
# HP is ranked but holds no storage type; NoStock takes the uncovered remainder.
DEFAULT_AREA_TYPES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("916", ("916",)),
    ("OPD", ("OPD",)),
    ("Open_tote", (
        "201", "202", "203", "204", "205", "206", "207", "208", "209", "210",
        "211", "212", "213", "214", "215", "216", "217", "218", "219", "220",
        "221", "222", "223", "224", "225", "226", "227", "228",
    )),
    ("Chute-end", ("1",)),
    ("Mezz", ("MS", "MSX", "MIX", "MP")),
    ("MPR", ("MPR",)),
    ("PBS", ("PB1", "PB2", "PB3", "PB4")),
    ("FM", ("FM",)),
    ("FP", ("FP",)),
    ("Putaway", ("P&D", "BPD")),
    ("Inbound", ("600", "601", "603", "604", "609")),
    ("999", ("999",)),
    ("923", ("923",)),
    ("HP", ()),
)

# Area that receives shortfall no stock explains; ranked last.
NO_STOCK_AREA = "NoStock"
NO_STOCK_RANK = 15

# Storage types whose stock never counts towards any delivery type.
DEFAULT_EXCLUDED_TYPES: tuple[str, ...] = ("TIN", "TCR", "TIO", "MPB")

# Bins ignored per delivery type, whatever their storage type.
# ZLFA: chute bins 1 to 24 and CELL 201 to CELL 228. ZLFS: INBOUND and 50.
DEFAULT_BIN_EXCLUSIONS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("ZLFA", (
        "1", "2", "3", "4", "5", "6", "7", "8", "9", "10", "11", "12",
        "13", "14", "15", "16", "17", "18", "19", "20", "21", "22", "23", "24",
        "CELL 201", "CELL 202", "CELL 203", "CELL 204", "CELL 205", "CELL 206",
        "CELL 207", "CELL 208", "CELL 209", "CELL 210", "CELL 211", "CELL 212",
        "CELL 213", "CELL 214", "CELL 215", "CELL 216", "CELL 217", "CELL 218",
        "CELL 219", "CELL 220", "CELL 221", "CELL 222", "CELL 223", "CELL 224",
        "CELL 225", "CELL 226", "CELL 227", "CELL 228",
    )),
    ("ZLFS", ("INBOUND", "50")),
)

# Delivery types the daily report covers.
DEFAULT_REPORTED_TYPES: tuple[str, ...] = ("ZLFA", "ZLFS")


@dataclass(frozen=True)
class AttributionRules:
    """Area map, search order and exclusions used by stock preparation and attribution.

    ``area_types`` lists areas in priority order (rank 1 first). ``bin_exclusions``
    maps each reported delivery type to the bins it ignores; its keys are the
    delivery types the attribution runs for.
    """

    area_types: tuple[tuple[str, tuple[str, ...]], ...] = DEFAULT_AREA_TYPES
    excluded_types: tuple[str, ...] = DEFAULT_EXCLUDED_TYPES
    bin_exclusions: tuple[tuple[str, tuple[str, ...]], ...] = DEFAULT_BIN_EXCLUSIONS
    no_stock_area: str = NO_STOCK_AREA
    no_stock_rank: int = NO_STOCK_RANK
    reported_types: tuple[str, ...] = field(default=DEFAULT_REPORTED_TYPES)

    @property
    def areas(self) -> tuple[str, ...]:
        """Areas in priority order, excluding the no-stock fallback."""
        return tuple(area for area, _ in self.area_types)

    @property
    def stock_areas(self) -> tuple[str, ...]:
        """Areas that can hold stock (at least one storage type maps to them)."""
        return tuple(area for area, types in self.area_types if types)

    @property
    def storage_area(self) -> dict[str, str]:
        """Storage type -> area."""
        return {t: area for area, types in self.area_types for t in types}

    def area_rank(self) -> dict[str, int]:
        """Area -> 1-based rank, with the no-stock area last."""
        ranks = {area: i + 1 for i, area in enumerate(self.areas)}
        ranks[self.no_stock_area] = self.no_stock_rank
        return ranks

    def bins_for(self, dlv_type: str) -> tuple[str, ...]:
        return dict(self.bin_exclusions).get(dlv_type, ())

    def with_priority(self, order: list[str] | tuple[str, ...]) -> "AttributionRules":
        """The same rules with the stock areas searched in ``order``.

        ``order`` must name every stock area exactly once; areas without storage
        types keep their place after them, ahead of the no-stock fallback.
        """
        order = tuple(order)
        if sorted(order) != sorted(self.stock_areas):
            raise ValueError(f"priority must name each stock area once: {self.stock_areas}")
        by_area = dict(self.area_types)
        empty = tuple((a, t) for a, t in self.area_types if not t)
        return replace(self, area_types=tuple((a, by_area[a]) for a in order) + empty)


DEFAULT_RULES = AttributionRules()
