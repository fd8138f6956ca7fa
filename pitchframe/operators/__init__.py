"""DataFrame transformations used to compose the readers and jobs."""
