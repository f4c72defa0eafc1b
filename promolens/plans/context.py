"""The inputs every report starts from: raw tables, cleaned tables, the fact.

Building a :class:`Retail` reads nothing; each DataFrame is a lazy plan and
Catalyst prunes the columns and pushes the filters of whatever report uses it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from promolens import schemas
from promolens.operators.baskets import enriched_transactions, with_coupon_flag
from promolens.operators.campaigns import window_lines
from promolens.operators.quality import CleanTables, apply_quality_rules, clean_table
from promolens.sources.published import read_fact_window
from promolens.sources.tables import RetailTables, load_tables


class Retail:
    """Raw, cleaned and enriched views of one retail data set."""

    def __init__(self, raw: RetailTables, lo: int = 1, hi: int = 714, published_fact: str | None = None):
        self.raw = raw
        self.lo = lo
        self.hi = hi
        self.published_fact = published_fact
        self._clean_cache: dict[str, DataFrame] = {}

    @classmethod
    def load(
        cls, spark: SparkSession, root: str, lo: int = 1, hi: int = 714, published_fact: str | None = None
    ) -> "Retail":
        """Tables under ``root``.  With ``published_fact`` (the folder of the
        day-partitioned fact written by the daily job) reports read the fact
        for [lo, hi] from there, touching only those days, instead of
        attributing the purchase lines again."""
        return cls(load_tables(spark, root), lo, hi, published_fact)

    @cached_property
    def cleaned(self) -> CleanTables:
        return apply_quality_rules(self.raw.as_dict())

    def clean(self, name: str) -> DataFrame:
        """One cleaned table; only its own rule is planned."""
        if name not in self._clean_cache:
            raw = self.raw.as_dict()[name]
            rule = next(((k, u) for t, k, u in schemas.QUALITY_RULES if t == name), None)
            self._clean_cache[name] = clean_table(raw, *rule) if rule else raw
        return self._clean_cache[name]

    @cached_property
    def lines(self) -> DataFrame:
        """The purchase lines of the window, for reports that use neither campaigns nor basket flags."""
        return self.fact if self.published_fact else window_lines(self.raw.transaction_data, self.lo, self.hi)

    @cached_property
    def coupon_flagged(self) -> DataFrame:
        """The purchase lines with ``basket_with_disc``, for reports that use no campaign: nothing is attributed."""
        return self.fact if self.published_fact else with_coupon_flag(self.lines)

    @cached_property
    def fact(self) -> DataFrame:
        """The enriched fact over the window, built from the cleaned campaigns
        (or read from the published fact when one was given)."""
        if self.published_fact:
            spark = self.raw.transaction_data.sparkSession
            return read_fact_window(spark, self.published_fact, self.lo, self.hi)
        return self._enriched()

    @cached_property
    def fact_by_day(self) -> DataFrame:
        """The fact with the rows of a day together, for publishing it by day."""
        return self.fact.repartition("day") if self.published_fact else self._enriched(by_day=True)

    def _enriched(self, by_day: bool = False) -> DataFrame:
        return enriched_transactions(
            self.raw.transaction_data,
            self.clean("campaign_desc"),
            self.clean("campaign_table"),
            self.raw.coupon,
            self.lo,
            self.hi,
            by_day,
        )
