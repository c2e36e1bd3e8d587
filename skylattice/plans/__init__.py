"""How work is laid out on the cluster: checkpoints, task sizes, skew-proof joins and loops."""
