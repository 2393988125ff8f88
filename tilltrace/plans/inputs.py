"""Views of the raw tables with the matching rules applied."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tilltrace.operators import attribution, cleaning, web
from tilltrace.rules import DEFAULT_RULES, Rules
from tilltrace.sources.tables import Tables


class Inputs:
    """Cleaned views of the raw tables. Orders, touches and forms are streams if the tables are."""

    def __init__(self, raw: Tables, rules: Rules = DEFAULT_RULES) -> None:
        self.raw = raw
        self.rules = rules

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> Inputs:
        """Read inputs from `<folder>/<table>.parquet`."""
        return cls(Tables.from_folder(spark, folder), rules)

    @classmethod
    def streamed_from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        **options: str,
    ) -> Inputs:
        """Read inputs from `<folder>/<table>.parquet` as streaming file sources."""
        return cls(Tables.streamed_from_folder(spark, folder, **options), rules)

    @property
    def sites(self) -> DataFrame:
        """The validated site registry."""
        return self.raw.sites

    @cached_property
    def orders(self) -> DataFrame:
        """The eligible orders of registered sites, across all dates."""
        return cleaning.eligible_orders(self.raw.orders, self.sites, self.rules)

    @cached_property
    def raw_touches(self) -> DataFrame:
        """The raw rows from all touch sources."""
        return self.raw.touches(self.rules.sources)

    @cached_property
    def touches(self) -> DataFrame:
        """The valid touches, including those of unregistered sites."""
        return cleaning.valid_touches(self.raw_touches, self.rules)

    @cached_property
    def registered_touches(self) -> DataFrame:
        """The valid touches of registered sites."""
        return cleaning.filter_sites(self.touches, self.sites)

    @cached_property
    def forms(self) -> DataFrame:
        """The web order form hits that have a customer key, across all dates."""
        return web.order_forms(self.raw.web_events, self.sites, self.rules)

    @cached_property
    def customer_days(self) -> DataFrame:
        """The order totals and attributed visitor per customer key and order day."""
        lookback = self.rules.lookback_days
        return attribution.customer_days(
            self.orders, self.touches, self.forms, lookback
        )

    @cached_property
    def attributed(self) -> DataFrame:
        """All eligible orders with their attributed visitor and attribution source."""
        lookback = self.rules.lookback_days
        return attribution.attribute_each_day(
            self.orders, self.touches, self.forms, lookback
        )

    def orders_of(self, day: date, last_day: date | None = None) -> DataFrame:
        """Return the eligible orders for one UTC day or a date range."""
        return cleaning.filter_order_day(self.orders, day, last_day)

    def orders_with_cid(
        self, day: date, sites: DataFrame | Sequence[str] | None = None
    ) -> DataFrame:
        """Return one day's orders with the client id of their best touch.

        If `sites` is None or [], all sites are included.
        """
        daily_orders = cleaning.filter_order_day(self.raw.orders, day)
        orders = cleaning.eligible_orders(daily_orders, sites, self.rules)
        return attribution.orders_with_cid(orders, self.touches)

    def forms_up_to(self, as_of: date) -> DataFrame:
        """Return the order forms in the lookback window ending on `as_of`."""
        return web.filter_lookback(self.forms, as_of, self.rules.lookback_days, "date")

    def attributed_on(self, day: date, as_of: date | None = None) -> DataFrame:
        """Attribute one day's orders. The web lookback ends on `as_of`, which defaults to `day`."""
        recent_forms = self.forms_up_to(as_of or day)
        return attribution.attribute_orders(
            self.orders_of(day), self.touches, recent_forms
        )
