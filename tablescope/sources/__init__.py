"""sources of tablescope."""
