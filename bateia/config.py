"""Business rule configuration: labels, spelling variants, date formats and thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

Spellings = Mapping[str, tuple[str, ...]]

# State name variants in the source systems, keyed by state code. The first is the canonical name.
STATE_SPELLINGS = {
    "SC": ("SANTA CATARINA", "STA CATARINA", "S. CATARINA"),
    "PR": ("PARANA", "PARANÁ"),
    "RJ": ("RIO DE JANEIRO",),
    "MG": ("MINAS GERAIS",),
    "SP": ("SAO PAULO", "SÃO PAULO"),
}

# Sales region names, keyed by region code.
REGION_SPELLINGS = {
    "S": ("SUL",),
    "N": ("NORTE",),
    "NE": ("NORDESTE",),
    "SE": ("SUDESTE",),
    "CO": ("CENTRO-OESTE",),
}

# Formats the source systems use for dates and timezone-naive timestamps.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "yyyy/MM/dd")
TIME_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss", "dd/MM/yyyy HH:mm", "yyyy-MM-dd")


@dataclass(frozen=True)
class Rules:
    """Configurable business rules and their defaults."""

    missing_label: str = "NÃO INFORMADO"
    unnamed_carrier: str = "NAO INFORMADO"
    cancelled_status: str = "CANCELADO"
    in_transit_status: str = "IN TRANSIT"
    delivered_status: str = "DELIVERED"
    returned_status: str = "RETURNED"
    lost_status: str = "LOST"
    closed_ticket_status: str = "CLOSED"
    critical_severity: str = "HIGH"
    invalid_region_code: str = "XX"
    southern_region: str = "SUL"
    home_currency: str = "BRL"
    sla_days: int = 3
    min_fact_rows: int = 900
    calendar_start: date = date(2024, 1, 1)
    calendar_end: date = date(2026, 12, 31)
    date_formats: tuple[str, ...] = DATE_FORMATS
    time_formats: tuple[str, ...] = TIME_FORMATS
    state_codes: Spellings = field(default_factory=lambda: STATE_SPELLINGS)
    region_codes: Spellings = field(default_factory=lambda: REGION_SPELLINGS)

    @property
    def state_names(self) -> Spellings:
        """State spelling variants keyed by canonical name instead of state code."""
        return {
            name: (code, *variants)
            for code, (name, *variants) in self.state_codes.items()
        }


DEFAULT_RULES = Rules()
