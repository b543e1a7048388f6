"""Business rules for a run: the as-of time, the reporting period and the retail chain's special cases."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from typing import Any

_RUN_NAME_FORMAT = "%Y%m%dT%H%M%S"


@dataclass(frozen=True)
class KnownBadUpdate:
    """A stock update with a known data entry error, identified by location, variant and exact timestamp string."""

    location_code: str
    variant_id: int
    updated_at: str


@dataclass(frozen=True)
class PlaceholderLocation:
    """The placeholder that the dashboard uses for sales with no location."""

    location_code: str
    location_id: int
    msa: str


@dataclass(frozen=True)
class Rules:
    """All job inputs other than the source tables. Jobs never read the system clock."""

    # Logical run time in UTC. Open-ended inventory intervals end at this time.
    as_of: datetime = datetime(2020, 12, 21, 3)
    # The first day with complete sales; nothing earlier is reported.
    report_start: date = date(2020, 9, 9)
    # The calendar table ends this many days before the last business day.
    calendar_lag_days: int = 2
    # Fixed UTC offset for converting orders and catalogue loads to local time; ignores DST changes.
    local_shift_hours: int = -4
    # The shops' actual time zone; used only by audits.
    business_zone: str = "America/New_York"
    # Catalogue rows with this variant id are placeholders.
    placeholder_variant_id: int = 1
    # Locations that hold stock but are not shops.
    excluded_locations: tuple[str, ...] = (
        "MIA-027 Warehouse Receiving",
        "GVA-Training",
    )
    wrong_entries: tuple[KnownBadUpdate, ...] = (
        KnownBadUpdate("MIA-003", 52000000000037, "2020-11-15T10:20:45-05:00"),
    )
    # Maps customer names that represent a shop to the location id for their orders.
    house_accounts: Mapping[str, int] = field(
        default_factory=lambda: {
            "DP 014": 7100000014,
            "DP Sales 014": 7100000014,
            "DP Sales 017": 7100000017,
            "DP Sales 01": 7100000001,
        }
    )
    # Market area by location name prefix, and the fallback for all other locations.
    market_areas: Mapping[str, str] = field(default_factory=lambda: {"MIA": "Miami"})
    other_market_area: str = "New MSA"
    stand_in: PlaceholderLocation = PlaceholderLocation("MIA-blanks", 0, "Miami")

    @property
    def run_name(self) -> str:
        """``as_of`` formatted for file names and journal steps; the inverse of ``parse_run_as_of``."""
        return self.as_of.strftime(_RUN_NAME_FORMAT)

    @property
    def planning_date(self) -> date:
        """The business day that the run closes."""
        return (self.as_of + timedelta(hours=self.local_shift_hours)).date()

    @property
    def whole_weeks(self) -> tuple[date, date]:
        """The first Monday and the last Sunday of the reporting period."""
        first_monday = self.report_start + timedelta(
            days=-self.report_start.weekday() % 7
        )
        last_sunday = self.planning_date - timedelta(
            days=self.planning_date.isoweekday() % 7
        )
        return first_monday, last_sunday

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "Rules":
        """Build rules from parsed JSON. Missing fields use their defaults; unknown fields raise an error."""
        parsers = {
            "as_of": datetime.fromisoformat,
            "report_start": date.fromisoformat,
            "excluded_locations": tuple,
            "wrong_entries": lambda entries: tuple(
                KnownBadUpdate(**entry) for entry in entries
            ),
            "stand_in": lambda location: PlaceholderLocation(**location),
        }
        return cls(
            **{
                name: parsers[name](value) if name in parsers else value
                for name, value in settings.items()
            }
        )

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None or self.as_of.microsecond:
            raise ValueError(
                "as_of must be a UTC time in whole seconds, given without a zone"
            )


def parse_run_as_of(run_name: str) -> datetime:
    """Parse the ``as_of`` timestamp from a run name."""
    return datetime.strptime(run_name, _RUN_NAME_FORMAT)


DEFAULT_RULES = Rules()
