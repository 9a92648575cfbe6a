"""Storage layer for tables, snapshots, models, progress checkpoints and the run log."""
