"""streaming of tablescope."""
