"""Estimation and prediction models trained on the catalog and the inventory."""
