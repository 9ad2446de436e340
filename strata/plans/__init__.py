"""Layer jobs and the vehicle flows built from them."""
