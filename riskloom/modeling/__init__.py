"""Feature encoding, classifiers, hyperparameter tuning and transaction scoring models."""
