"""Reports, analytics, loaders and catalog jobs built from the operators."""
