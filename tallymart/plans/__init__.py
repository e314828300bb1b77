"""The job catalog and the publishing pipeline."""
