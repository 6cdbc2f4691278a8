"""Models trained on the shop's data. Each module provides DataFrame functions and a job that reads a data directory."""
