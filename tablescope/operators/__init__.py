"""operators of tablescope."""
