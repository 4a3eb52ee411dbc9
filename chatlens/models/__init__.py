"""Models that are fitted on the cluster, saved, reloaded and applied to new rows."""
