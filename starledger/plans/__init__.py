"""Multi-step jobs that write data: loads, merges, extracts and exports."""
