"""Business constants of the marketplace warehouse, gathered in one frozen object.

Every operator takes a ``Settings`` instance (``cfg``) instead of reading
literals, so a team can rerun the whole build for another window or snapshot
by passing different settings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Order statuses that count as real sales.
    in_scope_statuses: tuple[str, ...] = (
        "delivered",
        "shipped",
        "invoiced",
        "processing",
        "approved",
    )
    # Half-open analysis window on the purchase time.
    window_start: dt.datetime = dt.datetime(2017, 1, 1)
    window_end: dt.datetime = dt.datetime(2018, 9, 1)
    # Recency is measured against midnight of this day.
    snapshot: dt.datetime = dt.datetime(2018, 8, 31)
    # Last month of the cohort triangle.
    snapshot_month: dt.date = dt.date(2018, 8, 1)
    # Calendar dimension range (inclusive); widened to cover the window.
    calendar_start: dt.date = dt.date(2016, 1, 1)
    calendar_end: dt.date = dt.date(2018, 12, 31)
    # Inclusive bounding box of the country, used to reject bad coordinates.
    lat_min: float = -34.0
    lat_max: float = 5.5
    lng_min: float = -74.0
    lng_max: float = -32.0
    # Shipping limits after this instant are flagged as anomalies.
    shipping_limit_cutoff: dt.datetime = dt.datetime(2018, 12, 31)
    # Category label words that keep their usual spelling instead of title case.
    label_acronyms: tuple[tuple[str, str], ...] = (
        ("cds", "CDs"),
        ("dvds", "DVDs"),
        ("pc", "PC"),
        ("tv", "TV"),
        ("usb", "USB"),
        ("hdmi", "HDMI"),
        ("blu", "Blu"),
        ("ray", "Ray"),
    )
    # Misspelt English category names in the lookup and their fixes.
    category_typo_fixes: tuple[tuple[str, str], ...] = (
        ("garden_furnture", "garden_furniture"),
        ("home_comfrot", "home_comfort"),
        ("constuction_materials", "construction_materials"),
        ("musical_instrumnets", "musical_instruments"),
        ("helth_supplements", "health_supplements"),
    )
    # Lookup rows that the source lacks: (source name, English name, label).
    category_additions: tuple[tuple[str, str, str], ...] = (
        ("smerdo_humi", "smart_home", "Smart Home"),
        ("codshino_eppkoensiso_smekko", "kitchen_appliances_small", "Small Kitchen Appliances"),
        ("unknown", "unknown", "Unknown"),
    )
    unknown_category: str = "unknown"
    unknown_label: str = "Unknown"
    # Name of the single cohort that holds everybody who first bought before the window.
    @property
    def pre_window_cohort(self) -> str:
        return f"pre-{self.window_start.year}"

    # Months of the like-for-like comparison: January up to the snapshot month.
    @property
    def like_for_like_last_month(self) -> int:
        return self.snapshot_month.month

    # Number of equal-count score bands in RFM scoring.
    score_bands: int = 5
    seller_bands: int = 10
    top_k: int = 10
    residual_percentiles: tuple[float, ...] = (0.50, 0.75, 0.90, 0.95, 0.99)
    scoped_states: tuple[str, ...] = ("AQ", "QT")


DEFAULT = Settings()
