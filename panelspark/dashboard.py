"""Serve all dashboard data from the two published extracts."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.plans import charts, maps
from panelspark.plans.map_classes import CASE_MAPS, DEATH_MAPS, VACCINATION_MAPS
from panelspark.refresh.extracts import CASES_EXTRACT, ROW_INDEX, VACCINATIONS_EXTRACT
from panelspark.sources.target import Target
from panelspark.sources.workspace import materialize


class Dashboard:
    """Read-only access to a target's chart data, with no dependency on the feeds or the warehouse.

    Each extract is parsed once, on first use; a missing extract raises an error. Map methods return all supported
    measures when `measure` is omitted.
    """

    def __init__(self, target: Target) -> None:
        self._target = target

    def cases_map(self, measure: str | None = None, compat: bool = False) -> DataFrame:
        """Return the case map frames. See `maps.build_map_frames`."""
        measures = charts.resolve_measures(measure, CASE_MAPS)
        return maps.build_map_frames(self._cases, "date_reported", measures, compat)

    def deaths_map(self, measure: str | None = None, compat: bool = False) -> DataFrame:
        """Return the death map frames. See `maps.build_map_frames`."""
        measures = charts.resolve_measures(measure, DEATH_MAPS)
        return maps.build_map_frames(self._cases, "date_reported", measures, compat)

    def vaccinations_map(
        self, measure: str | None = None, compat: bool = False
    ) -> DataFrame:
        """Return the vaccination map frames. See `maps.build_vaccination_frames`."""
        measures = charts.resolve_measures(measure, VACCINATION_MAPS)
        return maps.build_vaccination_frames(self._vaccinations, compat, measures)

    def names(self) -> DataFrame:
        """Return the selectable country names for the line chart, with their `position`."""
        return charts.rank_country_names(
            self._cases.filter(F.col("country_name").isNotNull())
        )

    def line(self, names: Sequence[str], measure: str) -> DataFrame:
        """Return the line chart series, including axis ranges. See `charts.build_line_series`."""
        return charts.build_line_series(
            self._cases, charts.compute_date_axis(self._cases), names, measure
        )

    def line_frames(
        self, codes: Sequence[str], measure: str, stride: int = 1
    ) -> DataFrame:
        """Return the animation points; the first code determines the frames. See `charts.build_frame_points`."""
        return charts.build_frame_points(
            self._cases, codes, measure, paced_by=codes[0], stride=stride
        )

    def impact(self, codes: Sequence[str] = charts.FEATURED_COUNTRIES) -> DataFrame:
        """Return the vaccination impact data. See `charts.build_impact_panel`."""
        return charts.build_impact_panel(
            self._cases,
            self._vaccinations,
            charts.compute_date_axis(self._cases),
            codes,
        )

    @cached_property
    def _cases(self) -> DataFrame:
        return materialize(CASES_EXTRACT.read(self._target).drop(ROW_INDEX))

    @cached_property
    def _vaccinations(self) -> DataFrame:
        return materialize(VACCINATIONS_EXTRACT.read(self._target).drop(ROW_INDEX))
