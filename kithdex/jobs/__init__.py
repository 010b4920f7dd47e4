"""End-to-end batch jobs: validate input, quarantine bad records, transform and write output."""
