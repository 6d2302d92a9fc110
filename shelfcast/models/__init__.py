"""Demand models trained with iterative distributed passes over the full training set."""
