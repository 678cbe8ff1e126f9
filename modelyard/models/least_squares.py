"""Batched damped Gauss-Newton solver for many small least-squares problems.

The solver only needs sums over each problem's rows, so the rows can be in one task or distributed.
"""

from collections.abc import Callable

import numpy as np

# Takes problem indices and their parameters and returns Z'Z for each problem, where Z is the Jacobian of
# the residuals (one column per parameter) followed by a column with the residuals themselves.
Products = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Above this damping, steps are lost to rounding error, so the problem is treated as converged.
MAX_DAMPING = 1e12


def levenberg_marquardt(
    gram_fn: Products,
    initial_params: np.ndarray,
    tolerance: float,
    max_steps: int,
    free_mask: np.ndarray | bool = True,
    bound: float = np.inf,
    damping: float = 1e-3,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each problem's parameters, sum of squared errors and convergence flag (Marquardt, 1963).

    Only parameters in ``free_mask`` are updated, clipped to ``[-bound, bound]``. A problem has converged when no
    single parameter can reduce its error by more than the relative ``tolerance``. The error never increases.
    """
    params, (num_problems, num_params) = initial_params.copy(), initial_params.shape
    free_mask = np.broadcast_to(free_mask, params.shape)
    sums = gram_fn(np.arange(num_problems), params)
    damping = np.full(num_problems, damping)
    converged = np.zeros(num_problems, dtype=bool)
    active = np.flatnonzero(np.isfinite(sums).all(axis=(1, 2)))
    for _ in range(max_steps):
        gram = sums[active, :-1, :-1]
        gradient = sums[active, :-1, -1]
        error = sums[active, -1, -1]
        scale = np.sqrt(np.einsum("nii->ni", gram).clip(0))
        blocked_by_bound = (np.abs(params[active]) >= bound) & (
            params[active] * gradient < 0
        )
        inv_scale = np.divide(
            1,
            scale,
            out=np.zeros_like(scale),
            where=free_mask[active] & ~blocked_by_bound & (scale > 0),
        )
        gradient = gradient * inv_scale
        done = ((gradient**2).max(axis=1, initial=0) <= tolerance * error) | (
            damping[active] > MAX_DAMPING
        )
        converged[active[done]] = True
        active, gram, gradient, error, inv_scale = (
            arr[~done] for arr in (active, gram, gradient, error, inv_scale)
        )
        if not active.size:
            break

        damped_gram = gram * inv_scale[:, :, None] * inv_scale[:, None, :] + damping[
            active, None, None
        ] * np.eye(num_params)
        step = -np.linalg.solve(damped_gram, gradient[:, :, None])[:, :, 0]
        trial_params = np.clip(params[active] + step * inv_scale, -bound, bound)
        trial_sums = gram_fn(active, trial_params)
        improved = np.isfinite(trial_sums).all(axis=(1, 2)) & (
            trial_sums[:, -1, -1] < error
        )
        params[active[improved]], sums[active[improved]] = (
            trial_params[improved],
            trial_sums[improved],
        )

        predicted_reduction = (step * (damping[active, None] * step - gradient)).sum(
            axis=1
        )
        gain_ratio = (
            np.where(improved, error - trial_sums[:, -1, -1], 0) / predicted_reduction
        )
        damping_factor = np.maximum(1 / 3, 1 - (2 * np.minimum(gain_ratio, 1) - 1) ** 3)
        damping[active] = np.maximum(
            damping[active] * np.where(improved, damping_factor, 4), 1e-12
        )
    return params, sums[:, -1, -1], converged
