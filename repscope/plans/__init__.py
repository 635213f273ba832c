"""End-to-end compositions: collection, scoring and reporting runs."""
