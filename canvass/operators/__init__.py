"""DataFrame transformations. Inputs are used as is, with no implicit cleaning."""
