"""DataFrame-to-DataFrame transformations that do no file I/O of their own."""
