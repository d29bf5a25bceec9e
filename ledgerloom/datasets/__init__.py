"""Machine-learning datasets at day, customer and product grain, with feature encoding, splitting and validation."""
