"""Failure classifiers: training, persistence, cross-validation and the production model."""
