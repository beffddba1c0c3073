"""Two-way fixed effects regression for any number of units and a small number of periods.

Unit effects are removed by demeaning within each unit. Period effects are solved from a small
system of normal equations, whose entries are aggregated in Spark. The result is exact and needs
no iteration.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from screentide.functions.expressions import named, quoted
from screentide.operators.combining import join_lookup
from screentide.workspace import materialize

# Minimum fraction of the variation in x that must remain after the fixed effects to fit a slope.
_MIN_VARIATION = 1e-9


def _aggregate_units(observations: DataFrame) -> DataFrame:
    """Return each unit's totals, centred cross products and a short array of per-period sums.

    Repartitioning by unit before `collect_list` ensures that each array is built only once.
    """
    return (
        observations.groupBy("family", "cluster", "unit", "period")
        .agg(
            *named(
                n="count(*)", x="sum(x)", y="sum(y)", xx="sum(x * x)", xy="sum(x * y)"
            )
        )
        .repartition("family", "cluster", "unit")
        .groupBy("family", "cluster", "unit")
        .agg(
            *named(
                cells="sort_array(collect_list(struct(period, n, x, y)))",
                n="sum(n)",
                x="sum(x)",
                y="sum(y)",
                xx="sum(xx) - sum(x) * sum(x) / sum(n)",
                xy="sum(xy) - sum(x) * sum(y) / sum(n)",
            )
        )
    )


def _estimate_period_effects(units: DataFrame, periods: int) -> DataFrame:
    """Estimate the period effects `on_x` and `on_y` per `family`, controlling for unit effects."""
    # The matrix is symmetric, so only its upper triangle is aggregated. The diagonal entries also
    # hold the right-hand sides for x and y.
    is_diagonal = "int(cell.period = peer.period)"
    equations = (
        units.selectExpr("*", "posexplode(cells) AS (place, cell)")
        .selectExpr("*", "explode(slice(cells, place + 1, size(cells))) AS peer")
        .groupBy("family", *named(period="cell.period", other="peer.period"))
        .agg(
            *named(
                weight=f"sum(cell.n * ({is_diagonal} - peer.n / n))",
                x=f"sum({is_diagonal} * (cell.x - cell.n * x / n))",
                y=f"sum({is_diagonal} * (cell.y - cell.n * y / n))",
            )
        )
    )

    def solve_normal_equations(entries: pd.DataFrame) -> pd.DataFrame:
        matrix = np.zeros((periods, periods))
        rhs = np.zeros((periods, 2))
        matrix[entries["period"], entries["other"]] = entries["weight"]
        matrix[entries["other"], entries["period"]] = entries["weight"]
        np.add.at(rhs, entries["period"].to_numpy(), entries[["x", "y"]].to_numpy())
        x_effects, y_effects = np.linalg.lstsq(matrix, rhs, rcond=1e-10)[0].T
        return pd.DataFrame(
            {"family": entries["family"][:1], "on_x": [x_effects], "on_y": [y_effects]}
        )

    schema = "family string, on_x array<double>, on_y array<double>"
    return equations.groupBy("family").applyInPandas(solve_normal_equations, schema)


def _sum_over_cells(term: str) -> str:
    return f"aggregate(cells, 0D, (total, cell) -> total + {term})"


def _residual_cross_product(first: str, second: str) -> str:
    """Build SQL for a unit's sum of `first * second`, both net of unit and period effects."""
    first_effect = f"on_{first}[cell.period]"
    second_effect = f"on_{second}[cell.period]"
    cross_terms = _sum_over_cells(
        f"cell.n * {first_effect} * {second_effect}"
        f" - {first_effect} * (cell.{second} - cell.n * {second} / n)"
        f" - {second_effect} * (cell.{first} - cell.n * {first} / n)"
    )
    mean_correction = f"{_sum_over_cells(f'cell.n * {first_effect}')} * {_sum_over_cells(f'cell.n * {second_effect}')} / n"
    return f"{first}{second} + {cross_terms} - {mean_correction}"


def fixed_effects_slope(
    rows: DataFrame,
    *,
    x: str,
    y: str,
    group: str,
    cluster: str,
    unit: str,
    period: str,
    periods: int,
) -> DataFrame:
    """Estimate the `slope` of y on x per `group`, with (cluster, unit) and period fixed effects.

    `group` is a string column, and `period` holds integers from 0 to `periods - 1`. `std_error` is
    the cluster-robust standard error. `naive_slope` is the pooled OLS slope without fixed effects.
    """
    observations = rows.selectExpr(
        f"{quoted(group)} AS family",
        f"{quoted(cluster)} AS cluster",
        f"{quoted(unit)} AS unit",
        f"{quoted(period)} AS period",
        f"double({quoted(x)}) AS x",
        f"double({quoted(y)}) AS y",
    )
    units = materialize(_aggregate_units(observations))
    effects = materialize(_estimate_period_effects(units, periods))
    clusters = (
        join_lookup(units, effects, ["family"], nulls_match=True)
        .groupBy("family", "cluster")
        .agg(
            *named(
                net_xx=f"sum({_residual_cross_product('x', 'x')})",
                net_xy=f"sum({_residual_cross_product('x', 'y')})",
                raw_xx="sum(xx + x * x / n)",
                raw_xy="sum(xy + x * y / n)",
                n="sum(n)",
                x="sum(x)",
                y="sum(y)",
            )
        )
    )
    residual_variation = (
        f"if(sum(net_xx) > {_MIN_VARIATION} * sum(raw_xx), sum(net_xx), NULL)"
    )
    slope = f"(sum(net_xy) / {residual_variation})"
    squared_scores = (
        f"sum(net_xy * net_xy) - 2 * {slope} * sum(net_xy * net_xx)"
        f" + {slope} * {slope} * sum(net_xx * net_xx)"
    )
    small_sample_correction = "try_divide(count(*), count(*) - 1)"
    return clusters.groupBy(*named(**{group: "family"})).agg(
        *named(
            row_count="sum(n)",
            clusters="count(*)",
            naive_slope="try_divide(sum(raw_xy) - sum(x) * sum(y) / sum(n),"
            " sum(raw_xx) - sum(x) * sum(x) / sum(n))",
            slope=slope,
            std_error=f"sqrt({small_sample_correction} * greatest({squared_scores}, 0)) / {residual_variation}",
        )
    )
