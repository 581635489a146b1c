"""The jobs, one module per subject; each returns a DataFrame."""
