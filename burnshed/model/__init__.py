"""The debris-flow model: calibrated random forests and their validation."""
