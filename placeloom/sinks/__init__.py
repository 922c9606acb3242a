"""Output writers. Each output is a directory of part files written in parallel."""
