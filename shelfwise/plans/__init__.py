"""Jobs: loads, merges, audits and report runs that write tables."""
