"""Training, scoring and evaluation of the anomaly classifier and the other fleet models."""
