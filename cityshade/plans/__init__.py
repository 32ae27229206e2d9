"""DataFrame transformations for each job."""
