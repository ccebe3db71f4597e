"""Fraud model training, persistence and evaluation."""
