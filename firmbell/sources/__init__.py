"""Read input tables and publish results atomically, so that an interrupted run is safe."""
