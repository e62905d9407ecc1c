"""Reports over a star model: each is a function from a model to a lazy DataFrame."""
