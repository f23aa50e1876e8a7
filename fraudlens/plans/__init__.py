"""The bank's reports, checks and maintenance jobs, as DataFrame plans."""
