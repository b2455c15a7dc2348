"""Column expressions: time, paths, arrays, geometry and signal processing."""
