"""Non-materialized views of the models over a feed directory, for jobs that only read them."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import dashboard, firm_usage, user_engagement
from tallyhouse.models.dimensions import FIRM, USER, Dimension, signups
from tallyhouse.models.usage import Usage
from tallyhouse.sources.feeds import EVENTS, FIRMS, USERS
from tallyhouse.sources.scratch import Scratch


@dataclass
class LazyViews:
    """Models exposed as lazy query plans, so Catalyst computes only the columns that a job uses.

    Set `one_scan` when a job needs all three event models, so they share a materialized summary.
    If `since` is set, those models start on the first day of its month.
    """

    spark: SparkSession
    input_dir: str
    run_date: date
    one_scan: bool = False
    since: date | None = None

    @cached_property
    def events(self) -> DataFrame:
        return EVENTS.read(self.spark, self.input_dir)

    @cached_property
    def usage(self) -> Usage:
        usage = Usage.of(
            self.events, self.run_date, self.since and self.since.replace(day=1)
        )
        return usage.stored(Scratch(self.spark, "usage")) if self.one_scan else usage

    @cached_property
    def dim_user(self) -> DataFrame:
        return USER.build(USERS.read(self.spark, self.input_dir), self.run_date)

    @cached_property
    def dim_firm(self) -> DataFrame:
        return FIRM.build(FIRMS.read(self.spark, self.input_dir), self.run_date)

    @cached_property
    def user_engagement(self) -> DataFrame:
        return user_engagement.build(self.usage, self.dim_user)

    @cached_property
    def firm_usage(self) -> DataFrame:
        return firm_usage.build(self.usage, self.dim_firm)

    @cached_property
    def platform_dashboard(self) -> DataFrame:
        return dashboard.build(self.usage, self.user_engagement, self.firm_usage)

    @cached_property
    def user_months(self) -> DataFrame:
        return user_engagement.user_months(self.events, self.run_date)

    @cached_property
    def signups(self) -> DataFrame:
        return signups(USERS.read(self.spark, self.input_dir), self.run_date)

    def current(self, dimension: Dimension) -> DataFrame:
        """Return the latest snapshot of each user or firm."""
        feed_df = dimension.feed.read(self.spark, self.input_dir)
        return dimension.latest(dimension.snapshots(feed_df, self.run_date))
