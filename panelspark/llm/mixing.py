"""Corpus sampling to match target token shares across multiple dimensions, such as source, language and topic.

Token counts are aggregated per cell, a combination of one level from each dimension. Iterative proportional fitting,
or raking (Deming and Stephan, 1940), then rescales the cells one dimension at a time until all marginals match their
targets. A cell's scale factor is the sampling rate for its documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import ColumnOrName, as_column, alias_columns
from panelspark.llm.batches import Words, hash_strings, iter_text_slices
from panelspark.llm.expressions import uniform
from panelspark.llm.partitioning import MAX_BROADCAST_ROWS, join_lookup_table
from panelspark.operators.joins import union_all, with_group_aggregates
from panelspark.sources.workspace import materialize

_MAX_SCALE = 1e100


@dataclass(frozen=True)
class Dimension:
    """A stratification variable and the target token share for each of its levels.

    `shares` maps levels (strings or `None`) to relative weights; unlisted levels get weight 0. If it is omitted, the
    observed shares are raised to `exponent`: 1 preserves them and 0 makes them uniform. Null is a regular level.
    """

    name: str
    level: ColumnOrName
    shares: Mapping[str | None, float] | None = None
    exponent: float = 0.5


@dataclass(frozen=True)
class Mixture:
    """A calibrated mixture. `cells` holds `levels`, `tokens`, the sampling `rate` and per-level token `targets`."""

    dimensions: Sequence[Dimension]
    cells: DataFrame = field(repr=False)

    def draw(self, docs: DataFrame, id_col: str = "doc_id", seed: int = 0) -> DataFrame:
        """Add each row's sampling `rate` and number of sampled `copies`, replacing any columns with those names.

        The random draw depends only on the id and seed, so duplicate rows share a draw, as do rows with a null id.
        Cells not seen during calibration get rate 0.
        """
        with_copies = self._drawn(
            docs, docs.drop("rate", "copies").columns, id_col, seed
        )
        return with_copies.select("row.*", "rate", "copies")

    def sample(
        self, docs: DataFrame, id_col: str = "doc_id", seed: int = 0
    ) -> DataFrame:
        """Return each input row unchanged, once per sampled copy."""
        with_copies = self._drawn(docs, docs.columns, id_col, seed)
        return with_copies.select(
            "row", F.explode(F.array_repeat(F.lit(0), "copies"))
        ).select("row.*")

    def marginals(self) -> DataFrame:
        """Return the `available`, `target` and `expected` token counts for each `dimension` and `level`."""
        aggregates = alias_columns(
            available=F.sum("tokens"), expected=F.sum(F.col("tokens") * F.col("rate"))
        )
        return union_all(
            self.cells.groupBy(
                *alias_columns(
                    dimension=F.lit(dimension.name), level=F.col("levels")[index]
                )
            ).agg(F.max(F.col("targets")[index]).alias("target"), *aggregates)
            for index, dimension in enumerate(self.dimensions)
        )

    def _drawn(
        self, docs: DataFrame, columns: Sequence[str], id_col: str, seed: int
    ) -> DataFrame:
        row = F.struct(*(F.col(f"`{name.replace('`', '``')}`") for name in columns))
        uniform_draw = uniform(F.lit(f"mixture {seed}"), F.col(id_col))
        keyed_docs = docs.select(
            *alias_columns(
                row=row, levels=_dimension_levels(self.dimensions), chance=uniform_draw
            )
        )
        with_rates = join_lookup_table(
            keyed_docs,
            self.cells.select("levels", "rate"),
            "levels",
            spread_by="chance",
        ).fillna(0.0, ["rate"])
        return with_rates.withColumn(
            "copies", F.floor(F.col("rate") + F.col("chance")).cast("int")
        )


def calibrate_mixture(
    docs: DataFrame,
    dimensions: Sequence[Dimension],
    tokens: ColumnOrName,
    *,
    budget: float = 0.5,
    max_rate: float = 1.0,
    tolerance: float = 1e-6,
    max_sweeps: int = 20_000,
    max_local_cells: int = MAX_BROADCAST_ROWS,
) -> Mixture:
    """Fit sampling rates to each dimension's target shares, for a sample of `budget` times the total `tokens`.

    Rates are capped at `max_rate`; rates above 1 oversample documents. A level too small for its target is included in
    full, and the last dimension takes precedence when targets conflict. `Mixture.marginals` shows both cases. Raking
    converges when a sweep reallocates at most a `tolerance` fraction of the tokens, and raises `RuntimeError` if that
    does not happen within `max_sweeps`.

    Null and negative token counts are treated as 0, like empty texts, and those rows are still sampled at their cell's
    rate. Duplicate rows are all counted. Empty input produces no cells. Raking runs on the driver for up to
    `max_local_cells` cells and is distributed otherwise, with the same result.
    """
    token_counts = docs.select(
        *alias_columns(
            levels=_dimension_levels(dimensions),
            tokens=F.greatest(as_column(tokens), F.lit(0)),
        )
    )
    cells = materialize(
        token_counts.groupBy("levels").agg(
            F.sum("tokens").cast("double").alias("tokens")
        )
    )
    n_cells, total_tokens = cells.agg(
        F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0.0))
    ).first()
    raker = _LocalRaker(cells) if n_cells <= max_local_cells else _SparkRaker(cells)
    raker.set_targets(dimensions, budget, total_tokens)
    for _ in range(max_sweeps):
        if raker.sweep(max_rate) <= tolerance * total_tokens:
            return Mixture(dimensions, materialize(raker.result()))
    raise RuntimeError(f"raking did not settle in {max_sweeps} sweeps")


def lexical_topic(
    text: ColumnOrName, n_topics: int = 8, min_word_length: int = 5
) -> Column:
    """Assign a proxy topic to unlabelled text by hashing its long words into buckets and picking the most frequent.

    Texts dominated by the same words get the same topic. Ties go to the lowest bucket; texts with no long words get 0.
    """

    def find_top_bucket(texts: pa.Array) -> np.ndarray:
        words = Words.of(pc.utf8_lower(texts), trim=".,;:!?\"'()")
        is_long_word = pc.utf8_length(words.vocabulary).to_numpy() >= min_word_length
        buckets = (hash_strings(words.vocabulary) % n_topics).astype(np.int64)
        counts = np.bincount(
            words.owners * n_topics + buckets[words.codes],
            is_long_word[words.codes],
            len(texts) * n_topics,
        )
        return counts.reshape(len(texts), n_topics).argmax(axis=1)

    @F.arrow_udf("int")
    def topic(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [find_top_bucket(chunk) for chunk in iter_text_slices(texts)]
            ),
            pa.int32(),
        )

    return topic(text)


class _LocalRaker:
    """Driver-side raking for a cell table known to be small enough to collect."""

    def __init__(self, cells: DataFrame) -> None:
        self._spark = cells.sparkSession
        self._table = cells.toArrow()
        self._tokens = self._table["tokens"].to_numpy()

    def set_targets(
        self, dimensions: Sequence[Dimension], budget: float, total_tokens: float
    ) -> None:
        self._scale = self._rate = np.full(len(self._tokens), float(budget))
        self._margins = []
        for index, dimension in enumerate(dimensions):
            levels = pc.list_element(
                self._table["levels"].combine_chunks(), index
            ).dictionary_encode("encode")
            codes, names = levels.indices.to_numpy(), levels.dictionary.to_pylist()
            level_tokens = np.bincount(codes, self._tokens, len(names))
            shares = dimension.shares
            weights = (
                level_tokens**dimension.exponent
                if shares is None
                else np.array([shares.get(name, 0) for name in names])
            )
            weights = np.where(level_tokens > 0, weights, 0.0)
            self._margins.append(
                (codes, (budget * total_tokens * weights / (weights.sum() or 1))[codes])
            )

    def sweep(self, max_rate: float) -> float:
        """Fit each dimension in turn and return the total absolute change in expected tokens."""
        for codes, target in self._margins:
            expected = np.bincount(
                codes, self._tokens * np.minimum(self._scale, max_rate)
            )[codes]
            ratio = np.divide(
                target,
                expected,
                out=np.ones(len(codes)),
                where=expected > 1 / _MAX_SCALE,
            )
            # If a level must shrink but all its scales exceed max_rate, first rescale so the smallest is at the cap.
            min_scale = (
                pd.Series(self._scale).groupby(codes).transform("min").to_numpy()
            )
            ratio *= np.where(ratio < 1, max_rate / np.maximum(min_scale, max_rate), 1)
            self._scale = np.minimum(self._scale * ratio, _MAX_SCALE)
        previous_rate, self._rate = self._rate, np.minimum(self._scale, max_rate)
        return self._tokens @ np.abs(self._rate - previous_rate)

    def result(self) -> DataFrame:
        targets = np.column_stack([target for _, target in self._margins])
        table = self._table.append_column("rate", pa.array(self._rate))
        table = table.append_column(
            "targets", pa.array(targets.tolist(), pa.list_(pa.float64()))
        )
        return self._spark.createDataFrame(table)


class _SparkRaker:
    """Distributed raking for any number of cells. Marginals use a salted join because levels may be heavily skewed."""

    def __init__(self, cells: DataFrame) -> None:
        self._cells = cells

    def set_targets(
        self, dimensions: Sequence[Dimension], budget: float, total_tokens: float
    ) -> None:
        self._size = len(dimensions)
        initial_rate = F.lit(float(budget))
        cells = self._cells.withColumns(
            {
                "scale": initial_rate,
                "rate": initial_rate,
                "targets": F.array().cast("array<double>"),
            }
        )
        for index, dimension in enumerate(dimensions):
            cells = self._with_marginals(cells, index, supply=F.sum("tokens"))
            weight = F.when(F.col("supply") > 0, self._weight(dimension)).otherwise(0.0)
            total_weight = (
                cells.groupBy("level")
                .agg(F.max(weight).alias("weight"))
                .agg(F.sum("weight"))
                .first()[0]
            )
            targets = F.array_append(
                "targets", weight * (budget * total_tokens / (total_weight or 1))
            )
            cells = materialize(cells.withColumn("targets", targets).drop("supply"))
        self._cells = cells

    def sweep(self, max_rate: float) -> float:
        """Fit each dimension in turn and return the total absolute change in expected tokens."""
        cells = self._cells
        rate_cap = F.lit(float(max_rate))
        rate = F.least("scale", rate_cap)
        for index in range(self._size):
            cells = self._with_marginals(
                cells,
                index,
                expected=F.sum(F.col("tokens") * rate),
                least=F.min("scale"),
            )
            ratio = F.when(
                F.col("expected") > 1 / _MAX_SCALE,
                F.col("targets")[index] / F.col("expected"),
            ).otherwise(1)
            ratio *= F.when(
                ratio < 1, rate_cap / F.greatest("least", rate_cap)
            ).otherwise(1)
            scale = F.least(F.col("scale") * ratio, F.lit(_MAX_SCALE))
            cells = materialize(
                cells.withColumn("scale", scale).drop("expected", "least")
            )
        self._cells = cells.withColumn("rate", rate)
        return (
            cells.agg(F.sum(F.col("tokens") * F.abs(rate - F.col("rate")))).first()[0]
            or 0.0
        )

    def result(self) -> DataFrame:
        return self._cells.select("levels", "tokens", "rate", "targets")

    @staticmethod
    def _with_marginals(
        cells: DataFrame, index: int, **aggregates: Column
    ) -> DataFrame:
        with_level = cells.withColumn("level", F.col("levels")[index])
        return with_group_aggregates(
            with_level, ["level"], *alias_columns(**aggregates), spread_by="levels"
        )

    @staticmethod
    def _weight(dimension: Dimension) -> Column:
        if dimension.shares is None:
            return F.pow("supply", dimension.exponent)
        entries = [
            (level, float(share))
            for level, share in dimension.shares.items()
            if level is not None
        ]
        shares = F.create_map(*map(F.lit, chain(*entries))).cast("map<string,double>")
        null_share = F.when(
            F.col("level").isNull(), float(dimension.shares.get(None, 0))
        )
        return F.coalesce(null_share, F.try_element_at(shares, "level"), F.lit(0.0))


def _dimension_levels(dimensions: Sequence[Dimension]) -> Column:
    return F.array(
        *(as_column(dimension.level).cast("string") for dimension in dimensions)
    )
