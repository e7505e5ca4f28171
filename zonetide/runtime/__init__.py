"""Sessions, shared storage and concurrent jobs: what the library needs from the cluster."""
