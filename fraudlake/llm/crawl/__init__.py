"""Read web archive (WARC) records and resolve revisits to their original responses."""
