"""Multi-step jobs that build, refresh, publish and export stored marts."""
