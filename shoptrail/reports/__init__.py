"""The three summary views and the business reports, built from the gold fact tables."""
