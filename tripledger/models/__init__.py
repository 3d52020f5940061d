"""Models trained on the trips table. Training excludes trips on or after a model's cutoff date."""
