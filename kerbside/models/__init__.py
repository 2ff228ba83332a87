"""Models trained on the data stores. Parameters are tables, so they scale with the network."""
