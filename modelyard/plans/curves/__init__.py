"""Curve fitting for noisy measurements: cleaning, nonlinear regression, residual diagnostics and extrapolation."""
