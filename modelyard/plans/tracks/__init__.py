"""Trajectory analysis for moving objects: similarity, outlier detection and route clustering."""
