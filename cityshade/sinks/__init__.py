"""Writers for files, versioned tables and catalog tables."""
