"""Health checks for the sources, matrix, model, prediction log and stored artifacts, with a summary scorecard."""
