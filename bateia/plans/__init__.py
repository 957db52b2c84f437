"""Jobs that load, build, publish and maintain the warehouse's tables."""
