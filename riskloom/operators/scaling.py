"""Clipping and scaling of numeric columns, fitted once and reusable on new data."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from riskloom import storage
from riskloom.functions.frames import assign, measure
from riskloom.functions.numbers import clip
from riskloom.functions.sql import ident, literal
from riskloom.operators.quantiles import (
    Quantile,
    approximate_quantiles,
    exact_quantiles,
    locate_quantiles,
)

CLIP_QUANTILES = (0.01, 0.99)
MODES = ("standard", "minmax")


@dataclass(frozen=True)
class Scale:
    """Clip to optional bounds, subtract ``centre`` and divide by ``spread``. Nulls are preserved."""

    centre: float = 0.0
    spread: float = 1.0
    clip_low: float | None = None
    clip_high: float | None = None

    def expression(self, value_expr: str) -> str:
        """Return a SQL expression that clips and scales ``value_expr``."""
        clipped = clip(f"double({value_expr})", self.clip_low, self.clip_high)
        return f"(({clipped} - {literal(self.centre)}) / {literal(self.spread)})"

    def apply(self, value: float | None) -> float | None:
        """Clip and scale a single Python value, such as a bin edge."""
        if value is None:
            return None
        if self.clip_low is not None:
            value = max(value, self.clip_low)
        if self.clip_high is not None:
            value = min(value, self.clip_high)
        return (value - self.centre) / self.spread


@dataclass(frozen=True)
class Scaler:
    """Maps column names to their fitted :class:`Scale`."""

    scales: Mapping[str, Scale]

    def __getitem__(self, column: str) -> Scale:
        return self.scales[column]

    def __or__(self, other: "Scaler") -> "Scaler":
        return Scaler({**self.scales, **other.scales})

    def transform(self, frame: DataFrame) -> DataFrame:
        """Replace each fitted column present in ``frame`` with its scaled values."""
        present_columns = [name for name in self.scales if name in frame.columns]
        return assign(
            frame,
            {name: self[name].expression(ident(name)) for name in present_columns},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        storage.save_json(
            spark, path, {name: asdict(scale) for name, scale in self.scales.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        return cls(
            {
                name: Scale(**params)
                for name, params in storage.load_json(spark, path).items()
            }
        )


def fit_winsorizer(
    frame: DataFrame,
    columns: Sequence[str],
    quantiles: tuple[float, float] = CLIP_QUANTILES,
    approximate: bool = False,
) -> Scaler:
    """Fit a scaler that clips each column to the given quantiles without rescaling it."""
    bounds = (approximate_quantiles if approximate else exact_quantiles)(
        frame, columns, quantiles
    )
    return Scaler({name: Scale(0.0, 1.0, *bounds.get(name, ())) for name in columns})


def fit_scaler(
    frame: DataFrame,
    columns: Sequence[str],
    mode: str = "standard",
    weight: str | None = None,
) -> Scaler:
    """Fit a ``standard`` (mean 0, population standard deviation 1) or ``minmax`` (0..1) scaler.

    Constant columns scale to 0. ``weight`` names a frequency weight column, so customer
    metrics can be fitted at payment level without joining them to the payments.
    """
    if mode not in MODES:
        raise ValueError(f"Unknown scaling mode {mode!r}; use one of {MODES}")
    if weight:
        frame = frame.filter(f"{ident(weight)} > 0")

    def build_stats_expr(x: str) -> str:
        if mode == "minmax":
            return f"min({x}), max({x}) - min({x})"
        return (
            f"{_weighted_mean_expr(x, weight)}, NULL"
            if weight
            else f"avg({x}), stddev_pop({x})"
        )

    value_exprs = {name: f"double({ident(name)})" for name in columns}
    stats = measure(
        frame,
        {
            name: f"array(min({x}), max({x}), {build_stats_expr(x)})"
            for name, x in value_exprs.items()
        },
    )
    scales = {
        name: Scale(low or 0.0) if low == high else Scale(centre, spread)
        for name, (low, high, centre, spread) in stats.items()
    }
    # Spark has no weighted standard deviation. Use a second pass around the mean to avoid catastrophic cancellation.
    variance_exprs = {
        name: _weighted_mean_expr(
            f"pow({value_exprs[name]} - {literal(scale.centre)}, 2)", weight
        )
        for name, scale in scales.items()
        if scale.spread is None
    }
    for name, variance in measure(frame, variance_exprs).items():
        scales[name] = replace(scales[name], spread=variance**0.5)
    return Scaler(scales)


def fit_clipped_scaler(
    frame: DataFrame,
    columns: Sequence[str],
    mode: str = "standard",
    quantiles: tuple[float, float] = CLIP_QUANTILES,
) -> Scaler:
    """Fit a scaler that winsorizes, scales, then winsorizes the result at the same quantiles.

    Clipping and scaling are monotonic, so the second bounds interpolate between the same
    neighbouring rows as the first and need no extra scan. They are tighter and supersede the
    first bounds, so all three steps reduce to a single :class:`Scale`.
    """
    quantiles_by_column = locate_quantiles(frame, columns, quantiles)
    winsorizer = Scaler(
        {
            name: Scale(0.0, 1.0, low.value, high.value)
            for name, (low, high) in quantiles_by_column.items()
        }
    )
    scales = dict(fit_scaler(winsorizer.transform(frame), columns, mode).scales)
    for name, column_quantiles in quantiles_by_column.items():
        winsorize = winsorizer[name].apply
        low, high = (
            Quantile(winsorize(q.below), winsorize(q.above), q.fraction).value
            for q in column_quantiles
        )
        scales[name] = replace(scales[name], clip_low=low, clip_high=high)
    return Scaler(scales)


def _weighted_mean_expr(value_expr: str, weight: str) -> str:
    return f"sum({value_expr} * {ident(weight)}) / sum(if(isnotnull({value_expr}), {ident(weight)}, NULL))"
