"""The feature matrix, which aligns all sources to trading days, and its audits."""
