"""First-booking prediction for new users of a travel site: features, models and destination ranking."""
