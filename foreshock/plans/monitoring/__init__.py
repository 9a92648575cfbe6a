"""Feature drift detection, live model evaluation and the model promotion gate."""
