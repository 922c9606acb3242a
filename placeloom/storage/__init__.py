"""Storage on the cluster file system for intermediate results and incrementally updated tables."""
