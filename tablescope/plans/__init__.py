"""plans of tablescope."""
