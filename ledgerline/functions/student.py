"""Tail probabilities of Student's t distribution, as a Spark SQL expression."""

from __future__ import annotations

from numpy.polynomial.legendre import leggauss

from ledgerline.functions.expressions import double, let

QUADRATURE_POINTS = 48
MIN_P_VALUE = 1e-12


def two_sided_p(t_stat: str, dof: str) -> str:
    """Return SQL for a t statistic's two-sided p-value. Values below ``MIN_P_VALUE`` become 0.

    Substituting ``t = sqrt(dof) * tan(angle)`` makes the density proportional to
    ``cos(angle) ** (dof - 1)``. This integrand is smooth and negligible beyond twelve standard
    deviations, so Gauss-Legendre quadrature needs few nodes at any sample size.
    """
    nodes = ", ".join(
        f"named_struct('at', {double((node + 1) / 2)}, 'weight', {double(weight)})"
        for node, weight in zip(*leggauss(QUADRATURE_POINTS))
    )

    def integrate_tail(angle: str) -> str:
        length = f"least(pi() / 2 - {angle}, 12 / sqrt({dof}))"
        # Computing log(cos) with log1p preserves precision at the tiny angles of large samples.
        log_cosine = f"-log1p(pow(tan({angle} + node.at * {length}), 2)) / 2"
        merge_expr = f"area + node.weight * exp(({dof} - 1) * {log_cosine})"
        return (
            f"({length} * aggregate(array({nodes}), 0D, (area, node) -> {merge_expr}))"
        )

    tail_area = integrate_tail(f"atan(abs({t_stat}) / sqrt({dof}))")
    p_value = f"{tail_area} / {integrate_tail('0D')}"
    thresholded_p = let("p", p_value, f"if(p < {double(MIN_P_VALUE)}, 0D, p)")
    return f"if({dof} >= 1 AND {t_stat} IS NOT NULL, {thresholded_p}, NULL)"
