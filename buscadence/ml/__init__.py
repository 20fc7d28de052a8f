"""Headway models: route-grouped data splits, fitted preprocessing, hyperparameter tuning and evaluation."""
