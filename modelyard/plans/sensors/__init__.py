"""Classification of equipment operating modes from telemetry segments."""
