"""Business rules and defaults for matching orders to visitors."""

from __future__ import annotations

from dataclasses import dataclass

# Customers are keyed by normalized phone and site. Phone comes first because Spark sorts on
# a prefix of the first column, and phone has much higher cardinality than site.
CUSTOMER_KEY = ("phone", "site")

# Unique key of a conversion event. Excludes the visitor ID because a later touch can change it.
EVENT_KEY = ("run_date", "category", "tracker", "label", "occurrence")

# Event categories for production and test conversions.
LIVE_CATEGORY = "Verified Order"
TEST_CATEGORY = "Verified Order Testing"

# The only HTTP status treated as success, for both report fetches and deliveries.
HTTP_OK = 200

# Reserved labels used in reports alongside the touch source names.
WEB_SOURCE = "web"
NO_SOURCE = "none"
TOTAL_LABEL = "ALL"


@dataclass(frozen=True)
class TouchSource:
    """A source table of customer touches and its visitor ID column."""

    name: str
    table: str
    id_column: str = "cid"


@dataclass(frozen=True)
class Rules:
    """Configuration for matching orders to visitors.

    Attributes:
        phone_digits: number of trailing digits that identify a customer, regardless of prefix.
        min_phone_length: minimum length of a touch's raw phone number, in characters.
        placeholder_ids: sentinel values that source systems write for a missing visitor ID.
        form_category: category of the web events whose label contains a phone number.
        lookback_days: window, in days, in which a web order form can be matched to an order.
        max_attempts: maximum number of fetch attempts per report page.
        sources: touch sources, highest priority first.
    """

    phone_digits: int = 10
    min_phone_length: int = 6
    placeholder_ids: tuple[str, ...] = ("0", "", "cidTest")
    form_category: str = "Order"
    lookback_days: int = 45
    max_attempts: int = 10
    sources: tuple[TouchSource, ...] = (
        TouchSource("request", "request_touches"),
        TouchSource("contact", "contact_touches"),
        TouchSource("chat", "chat_touches", id_column="ga_cid"),
        TouchSource("communication", "communication_touches"),
    )

    def __post_init__(self) -> None:
        for name in ("phone_digits", "lookback_days", "max_attempts"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        names = [*self.source_names, WEB_SOURCE, NO_SOURCE, TOTAL_LABEL]
        if not self.sources or len(set(names)) < len(names):
            raise ValueError(
                f"touch sources need distinct, unreserved names: {self.source_names}"
            )

    @property
    def source_names(self) -> tuple[str, ...]:
        """Names of the touch sources, highest priority first."""
        return tuple(source.name for source in self.sources)


DEFAULT_RULES = Rules()
