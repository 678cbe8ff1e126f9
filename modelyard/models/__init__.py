"""Model fitting, tuning and explanation."""
