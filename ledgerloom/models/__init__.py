"""Tree models trained with MLlib, their explanations and metrics, and the two classifiers."""
