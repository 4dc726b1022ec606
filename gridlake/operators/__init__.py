"""DataFrame -> DataFrame operators on grids, regions and panels."""
