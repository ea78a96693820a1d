"""The feature table, the training view built on it, and statistics over both."""
