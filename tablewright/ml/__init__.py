"""Learning: feature encoding, classifiers and tuning, evaluation."""
