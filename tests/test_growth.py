"""Test that boosted models are not repeatedly retrained from scratch on large tables."""

import numpy as np
from modelyard.models.boosting import Boosting, fit_with_early_stopping


def fitted_lengths(settings: Boosting, n_rows: int, losses: np.ndarray) -> list[int]:
    rounds = []
    _, loss_curve = fit_with_early_stopping(
        lambda n: rounds.append(n) or n,
        lambda n: losses[:n],
        settings,
        settings.rounds_on(n_rows),
    )
    assert loss_curve == fit_with_early_stopping(int, lambda n: losses[:n], settings)[1]
    return rounds


def test_large_table_with_decreasing_loss_is_fitted_once():
    settings = Boosting(learning_rate=0.5)
    assert fitted_lengths(settings, 3_000_000, -np.arange(500)) == [500]
    assert fitted_lengths(settings, 500, np.arange(500)) == [28]
