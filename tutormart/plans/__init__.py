"""Multi-step jobs that persist their results to a warehouse."""
