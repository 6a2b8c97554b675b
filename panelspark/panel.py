"""Single access point for source feeds and star schema tables."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from panelspark.operators.joins import filter_by_keys
from panelspark.plans import dimensions, facts
from panelspark.sources.feeds import (
    CASES,
    LOCATIONS,
    POLICY,
    POPULATION,
    VACCINATION_TOTALS,
    Feed,
)
from panelspark.sources.target import Target
from panelspark.sources.warehouse import Warehouse

_SHORT_CODE_COLUMNS = {
    CASES.name: "country_code",
    VACCINATION_TOTALS.name: "location_key",
}


def open_panel(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> "Panel":
    """Create a panel over the feeds in `data_dir`.

    If given, `target_dir` is the target of an earlier refresh from these feeds. Its tables are read instead of rebuilt.
    """

    def read_feed(feed: Feed) -> DataFrame:
        return feed.read(spark, data_dir)

    return (
        LoadedPanel(read_feed, Target(spark, target_dir).warehouse)
        if target_dir
        else Panel(read_feed)
    )


class Panel:
    """Star schema tables defined as query plans over source feeds. Each feed is opened lazily on first use."""

    def __init__(self, read_feed: Callable[[Feed], DataFrame]) -> None:
        self._read = read_feed
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    def feed(self, feed: Feed) -> DataFrame:
        """Return a feed's raw rows."""
        cache_key = (feed.name, *feed.columns)
        if cache_key not in self._opened:
            self._opened[cache_key] = self._read(feed)
        return self._opened[cache_key]

    def narrowed(self, country_filter: Column) -> "Panel":
        """Return a panel that may skip building cases and vaccinations for locations not matching `country_filter`.

        Spark cannot push a filter on names or alpha-3 codes below the windows, so this filters the feeds instead.
        """

        def read_filtered_feed(feed: Feed) -> DataFrame:
            code_col = _SHORT_CODE_COLUMNS.get(feed.name)
            df = self.feed(feed)
            return (
                filter_by_keys(
                    df, code_col, self.location.filter(country_filter).select("alpha_2")
                )
                if code_col
                else df
            )

        return Panel(read_filtered_feed)

    def size(self, *feeds: Feed) -> int:
        """Estimate the total row count of the tables derived from the given daily feeds, without building them."""
        return sum(self.feed(feed).count() for feed in feeds)

    @property
    def case_days(self) -> DataFrame:
        """The cheapest table to read that contains every `date_reported` in the case fact table."""
        return self.feed(CASES)

    @cached_property
    def location(self) -> DataFrame:
        """See `dimensions.build_location_dim`."""
        return dimensions.build_location_dim(self.feed(LOCATIONS))

    @cached_property
    def population(self) -> DataFrame:
        """See `dimensions.build_population_by_year`."""
        return dimensions.build_population_by_year(self.feed(POPULATION))

    @cached_property
    def case_fact(self) -> DataFrame:
        """See `facts.case_fact`."""
        return facts.case_fact(self.feed(CASES), self.location, self.population)

    @cached_property
    def vaccinations(self) -> DataFrame:
        """See `facts.build_vaccination_table`."""
        return facts.build_vaccination_table(
            self.feed(VACCINATION_TOTALS), self.location, self.population
        )

    @cached_property
    def doses(self) -> DataFrame:
        """See `facts.build_dose_reports`."""
        return facts.build_dose_reports(
            self.feed(VACCINATION_TOTALS), self.location, self.population
        )

    @cached_property
    def policy(self) -> DataFrame:
        """See `facts.build_policy_table`."""
        return facts.build_policy_table(self.feed(POLICY))


class LoadedPanel(Panel):
    """A panel backed by star schema tables stored in a warehouse."""

    def __init__(
        self, read_feed: Callable[[Feed], DataFrame], warehouse: Warehouse
    ) -> None:
        super().__init__(read_feed)
        self._warehouse = warehouse

    def narrowed(self, country_filter: Column) -> Panel:
        """Return this panel unchanged, since Spark pushes later filters down to the stored table scans."""
        return self

    def size(self, *feeds: Feed) -> int:
        return sum(self._warehouse.table(feed.name).count() for feed in feeds)

    @property
    def case_days(self) -> DataFrame:
        return self.case_fact

    @cached_property
    def location(self) -> DataFrame:
        return self._warehouse.table("location")

    @cached_property
    def case_fact(self) -> DataFrame:
        return self._warehouse.table("cases_deaths")

    @cached_property
    def vaccinations(self) -> DataFrame:
        return self._warehouse.table("vaccinations")

    @cached_property
    def doses(self) -> DataFrame:
        return facts.filter_known_countries(self.vaccinations)

    @cached_property
    def policy(self) -> DataFrame:
        return self._warehouse.table("government_measures")
