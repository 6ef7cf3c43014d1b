"""Sketch-based approximations with known error bounds, for when exact computation is too expensive."""
