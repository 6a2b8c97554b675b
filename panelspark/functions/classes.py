"""Binning of measures for maps and legends."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.columns import ColumnOrName, as_column

MISSING_LABEL = "missing data"
MISSING_COLOUR = "#D3D3D3"


@dataclass(frozen=True)
class BinningScheme:
    """Half-open bins `[low, high)` between consecutive edges. The last edge starts a bin with no upper bound.

    Labels are derived from the edges, formatted as written and suffixed with `unit`.
    """

    edges: tuple[float, ...]
    colours: tuple[str, ...]
    unit: str = ""

    def __post_init__(self) -> None:
        if not self.edges or any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError(f"edges must rise strictly, got {self.edges}")
        if len(self.colours) != len(self.edges):
            raise ValueError(
                f"{len(self.edges)} classes need as many colours, got {len(self.colours)}"
            )

    @property
    def labels(self) -> list[str]:
        """The label of the bin that starts at each edge."""
        edge_labels = [f"{edge}{self.unit}" for edge in self.edges]
        return [f"{low}-{high}" for low, high in pairwise(edge_labels)] + [
            f"{edge_labels[-1]}+"
        ]

    @property
    def underflow_label(self) -> str:
        """The label for values below the first edge."""
        return f"<{self.edges[0]}{self.unit}"

    def legend(self, underflow: bool) -> dict[str, str]:
        """Return colours by label, in legend order. The underflow bin shares the lowest bin's colour."""
        underflow_entry = {self.underflow_label: self.colours[0]} if underflow else {}
        return {
            MISSING_LABEL: MISSING_COLOUR,
            **underflow_entry,
            **dict(zip(self.labels, self.colours)),
        }

    def label(self, value: ColumnOrName, compat: bool = False) -> Column:
        """Return the bin label for `value`.

        With `compat`, values below the first edge get the top bin's label, for charts without an underflow bin.
        """
        value = as_column(value)
        *bounded_labels, top_label = self.labels
        label = F.when(value.isNull() | F.isnan(value), MISSING_LABEL)
        for edge, bin_label in zip(
            self.edges, [top_label if compat else self.underflow_label, *bounded_labels]
        ):
            label = label.when(value < edge, bin_label)
        return label.otherwise(top_label)
