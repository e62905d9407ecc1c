"""Feed sources and the star-schema model."""
