"""Approximate queries based on sketches and samples, with documented error bounds."""
