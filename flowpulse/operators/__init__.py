"""DataFrame -> DataFrame operators.  They never collect, read the clock or call the network."""
