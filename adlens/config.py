"""Parameters of an analysis.

A :class:`Study` bundles everything an analyst would otherwise hard-code in a
query: the advertiser, the audience, how placement names are parsed, which
activity tags play which role (by tag-name prefix, so that new tags of the same
kind are picked up, or by id), how campaigns are
classified, and the time windows.  Studies are frozen, so they can be shared
between jobs and used as defaults.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Taxonomy:
    """How a ``_``-delimited placement name is read.

    Offsets are zero-based token positions.  A name with fewer tokens than an
    offset gives null for that field.
    """

    delimiter: str = "_"
    audience: int = 1
    tactic: int = 2
    size: int = 3
    product: int = 6
    partner: int = 7

    @property
    def min_tokens(self) -> int:
        """Tokens a name needs for every field to be present."""
        return max(self.audience, self.tactic, self.size, self.product, self.partner) + 1


@dataclass(frozen=True)
class Tags:
    """Activity tags of one kind, and the reporting dates on which they count.

    A tag belongs to the kind by a case-sensitive prefix of its name or by its
    id.  Without ``dates`` (first and last, either may be None) the kind follows
    the study's dates.
    """

    prefixes: tuple[str, ...] = ()
    ids: tuple[str, ...] = ()
    dates: tuple[dt.date | None, dt.date | None] | None = None


@dataclass(frozen=True)
class Study:
    """Scope and rules of one client's analyses."""

    # Advertisers whose media and conversions are analysed.
    advertiser_ids: tuple[str, ...] = ("4410021",)
    # Campaigns whose impressions and clicks are analysed; none named means all.
    campaign_ids: tuple[str, ...] = ()
    # The cookie id the ad server gives to users it could not identify.
    anonymous_user: str = "0"
    # Audience segment read from the placement name (token ``taxonomy.audience``).
    audience: str = "PRO"
    taxonomy: Taxonomy = field(default_factory=Taxonomy)
    # Partner token text that means "no partner".
    missing_partner: str = "NULL"
    # The roles of activity tags.
    conversions: Tags = Tags(("Application Submit", "Application Approved"))
    logins: Tags = Tags(("Login",))
    approvals: Tags = Tags(("Application Approved",))
    targets: Tags = Tags(("Application Submit",))
    starts: Tags = Tags(("Application Start",))
    # Tags shown as steps of a journey; no prefix and no id means all.
    steps: Tags = Tags()
    # A campaign is a paid-search campaign when its name contains this text.
    search_marker: str = "Search"
    # Ordered (substring, tier) rules over campaign names; first match wins.
    tier_rules: tuple[tuple[str, str], ...] = (("ATL", "ATL"), ("BTL", "BTL"))
    default_tier: str = "Other"
    # Displaced attribution: the credited campaign contains ``credited_marker``;
    # competing touches contain none of ``excluded_markers``.
    credited_marker: str = "ATL"
    excluded_markers: tuple[str, ...] = ("ATL", "HOUSE")
    # Post-view window of the overlap report, in whole seconds, inclusive.
    post_view_seconds: int = 14 * 24 * 60 * 60
    # Attribution window in whole 24-hour days, inclusive.
    window_days: int = 14
    # Activity sub-type text that marks an unusable conversion row.
    unusable_sub_type: str = "null"
    # Advertiser reporting zone, hours from UTC (fixed, no daylight saving).
    zone_offset_hours: int = -5
    # Optional inclusive reporting-date bounds of impressions and clicks, and of tags without their own.
    start_date: dt.date | None = None
    end_date: dt.date | None = None

    def with_dates(self, start: dt.date | None, end: dt.date | None) -> "Study":
        return replace(self, start_date=start, end_date=end)


# The bank study the bundled jobs run: its consumer-banking advertiser, the
# prospecting ("PRO") audience and its application / login tags.
BANK_STUDY = Study()
