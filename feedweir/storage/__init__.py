"""Storage layer: snapshots, tables with atomic commits, and shared scratch space."""
