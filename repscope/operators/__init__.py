"""DataFrame -> DataFrame operators of the reputation workload."""
