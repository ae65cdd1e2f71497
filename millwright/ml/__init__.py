"""Failure prediction classifiers: labeled examples, training, evaluation and scoring."""
