"""Reports and jobs, one module per subject."""
