"""Models trained on transaction features and latency metrics."""
