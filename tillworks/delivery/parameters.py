"""Parameters for the standard delivery reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class ReportParameters:
    """Filter values for the standard reports. Reports use ``as_of`` as the current date, never the system clock."""

    as_of: date = date(2021, 12, 28)
    restaurant_code: str = "5be0a7c31d9f4e62b8a4c07f3e19d256"
    last_names: tuple[str, ...] = (
        "БРЮЛАНОВА",
        "ВЕЛТОРИНА",
        "ЖУРМАЙОВА",
        "КВИРУСЕНКО",
        "ТЮЛЬВЁЖИНА",
    )
    dish_prefix: str = "salat"
    partner_type: str = "Пекарня"
    partner_city: str = "NATION_2"
    price_threshold: Decimal = Decimal("1000.00")
    birth_city_id: int = 1
    birth_days: int = 3
    sales_start: date = date(2021, 1, 1)
    sales_end: date = date(2021, 1, 2)


DEFAULT_PARAMETERS = ReportParameters()
