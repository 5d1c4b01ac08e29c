"""DataFrame -> DataFrame steps of the quality and warehouse jobs."""
