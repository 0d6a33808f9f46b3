"""DataFrame -> DataFrame operators of the maintenance workflow."""
